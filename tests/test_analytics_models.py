"""Clusters against a brute-force search, approximations against exact counts, models against their bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from podiumkit.operators import analytics, models
from podiumkit.plans import jobs


def brute_force_clusters(rows):
    """Union-find over ids sharing a lower-cased name and birth year."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for athlete_id, name, year in rows:
        if athlete_id is None:
            continue
        parent.setdefault(athlete_id, athlete_id)
        if name is not None and year is not None:
            by_key[(name.lower(), year)].add(athlete_id)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}


def test_approximate_distinct_counts_are_within_bounds(spark, medium):
    results = jobs.results_clean_of(spark, medium)
    exact = {(r.games_year, r.season): r.athletes for r in analytics.games_participation(results).collect()}
    approx = {
        (r.games_year, r.season): r.athletes_approx
        for r in analytics.approx_distinct_athletes_by_games(results).collect()
    }
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - v) <= 0.05 * v for k, v in exact.items()]
    assert sum(within) >= 0.95 * len(within)
    assert all(abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())


def rank_ok(values, v, q, tol=0.01):
    n = len(values)
    smaller = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and smaller <= (q + tol) * n and at_most >= (q - tol) * n


def test_approximate_quantiles_are_within_rank_bounds(spark, medium):
    master = jobs.master_of(spark, medium)
    heights = defaultdict(list)
    for r in master.filter(F.col("height_cm").isNotNull()).select("discipline", "height_cm").collect():
        heights[r.discipline].append(r.height_cm)
    for r in analytics.approx_height_quantiles_by_discipline(master).collect():
        values = heights[r.discipline]
        assert rank_ok(values, r.p10, 0.1) and rank_ok(values, r.p50, 0.5) and rank_ok(values, r.p90, 0.9)
    ages = defaultdict(list)
    for r in master.filter(F.col("age").isNotNull()).select("games_year", "season", "age").collect():
        ages[(r.games_year, r.season)].append(r.age)
    for r in analytics.approx_median_age_by_games(master).collect():
        values = ages[(r.games_year, r.season)]
        assert r.aged_entries == len(values)
        assert rank_ok(values, r.median_age, 0.5)


def test_medal_chance_is_calibrated_overall_and_per_discipline(spark, medium):
    scored = models.medalist_classifier(jobs.master_of(spark, medium)).cache()
    medal = (F.col("performance_result") == "Medalist").cast("double")
    overall = scored.agg(F.avg("medal_prob"), F.avg(medal), F.min("medal_prob"), F.max("medal_prob")).first()
    assert abs(overall[0] - overall[1]) <= 0.02
    assert 0.0 <= overall[2] and overall[3] <= 1.0
    assert scored.filter(F.col("medal_prob").isNull()).count() == 0
    per = scored.groupBy("discipline").agg(F.count(F.lit(1)).alias("n"), F.avg("medal_prob").alias("p"), F.avg(medal).alias("y"))
    for r in per.filter("n >= 1000").collect():
        assert abs(r.p - r.y) <= 0.05
    assert scored.count() == jobs.master_of(spark, medium).count()


def test_scoring_does_not_aggregate_the_training_rows_again(spark, small):
    plan = models.medalist_classifier(jobs.master_of(spark, small), max_iter=1)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert "BroadcastHashJoin [discipline_cat" in plan


def test_imputation_keeps_known_values_and_stays_in_range(spark, odd):
    athletes = jobs.athletes_clean_of(spark, odd)
    out = models.impute_measurements(athletes).cache()
    assert out.count() == athletes.count()
    assert out.filter(F.col("height_cm").isNull() | F.col("weight_kg").isNull()).count() == 0
    stats = {
        r.sex: r
        for r in athletes.groupBy("sex").agg(
            F.min("height_cm").alias("hl"),
            F.max("height_cm").alias("hh"),
            F.avg("height_cm").alias("hm"),
            F.min("weight_kg").alias("wl"),
            F.max("weight_kg").alias("wh"),
            F.avg("weight_kg").alias("wm"),
        ).collect()
    }
    everyone = athletes.agg(
        F.min("height_cm").alias("hl"), F.max("height_cm").alias("hh"), F.avg("height_cm").alias("hm"),
        F.min("weight_kg").alias("wl"), F.max("weight_kg").alias("wh"), F.avg("weight_kg").alias("wm"),
    ).first()
    for sex, s in stats.items():
        imputed = out.filter(F.col("sex").eqNullSafe(F.lit(sex)))
        h = imputed.filter("height_imputed").agg(F.min("height_cm"), F.max("height_cm"), F.avg("height_cm")).first()
        w = imputed.filter("weight_imputed").agg(F.min("weight_kg"), F.max("weight_kg"), F.avg("weight_kg")).first()
        peers = everyone if sex is None else s
        if h[0] is not None:
            assert peers.hl <= h[0] and h[1] <= peers.hh and abs(h[2] - peers.hm) <= 3
        if w[0] is not None:
            assert peers.wl <= w[0] and w[1] <= peers.wh and abs(w[2] - peers.wm) <= 4
    known = athletes.filter(F.col("height_cm").isNotNull()).count()
    assert out.filter(~F.col("height_imputed")).count() == known


def test_athletes_without_a_sex_are_compared_with_everyone(spark):
    rows = [(1, None, 150, None), (2, None, None, 90), (3, "Male", 190, None), (4, "Male", None, None), (5, "Other", None, None)]
    schema = "athlete_id bigint, sex string, height_cm int, weight_kg int"
    got = {r.athlete_id: tuple(r)[2:] for r in models.impute_measurements(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        1: (150, 90, False, True), 2: (170, 90, True, False), 3: (190, 90, False, True), 4: (190, 90, True, True), 5: (170, 90, True, True),
    }
    unknown = models.impute_measurements(spark.createDataFrame([(1, None, 150, None)], schema)).first()
    assert (unknown.weight_kg, unknown.weight_imputed) == (None, False)


def held_out_split(df, share_percent=20):
    """Rows split by a hash of their content: about ``share_percent`` percent held out."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(100))
    return df.filter(bucket >= share_percent), df.filter(bucket < share_percent)


def test_medal_chance_holds_on_rows_the_model_never_saw(spark, medium):
    master = jobs.master_of(spark, medium)
    train, test = held_out_split(master)
    scored = models.medalist_classifier(test, train_on=train)
    medal = (F.col("performance_result") == "Medalist").cast("double")
    got = scored.agg(F.avg("medal_prob"), F.avg(medal), F.count(F.lit(1))).first()
    assert got[2] == test.count()
    assert abs(got[0] - got[1]) <= 0.02


def test_imputed_heights_track_hidden_known_heights(spark, medium):
    athletes = jobs.athletes_clean_of(spark, medium).filter(F.col("height_cm").isNotNull())
    keep, hide = held_out_split(athletes)
    hidden = hide.withColumn("true_height", F.col("height_cm")).withColumn("height_cm", F.lit(None).cast("int"))
    both = keep.withColumn("true_height", F.col("height_cm")).unionByName(hidden)
    out = models.impute_measurements(both.drop("true_height"))
    truth = hidden.select("athlete_id", "true_height", "sex").dropDuplicates(["athlete_id"])
    joined = out.filter("height_imputed").dropDuplicates(["athlete_id"]).join(truth.drop("sex"), "athlete_id")
    by_sex = joined.groupBy("sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg("height_cm").alias("est"), F.avg("true_height").alias("true")
    )
    judged = [r for r in by_sex.collect() if r.n >= 30]
    assert judged
    for r in judged:
        assert abs(r.est - r.true) <= 3


def test_disciplines_enter_the_medal_model_as_one_figure(spark):
    """However many disciplines there are, the driver holds none of their names; rare ones stay near the average."""
    rows = [(f"d{i}", 1.0, 1.0) for i in range(50)] + [("big", 1.0, 100.0), ("big", 0.0, 900.0), ("none", 0.0, 950.0)]
    odds, average = models.discipline_odds(spark.createDataFrame(rows, "discipline_cat string, label double, weight double"))
    share = 150.5 / 2001
    assert math.isclose(average, math.log(share / (1 - share)))
    got = {r.discipline_cat: r.discipline_odds for r in odds.collect()}
    assert math.isclose(got["big"], math.log((100 + 10 * share) / (900 + 10 * (1 - share))))
    assert math.isclose(got["d7"], math.log((1 + 10 * share) / (10 * (1 - share)))) and got["none"] < average < got["d7"]
    assert not any("discipline_cat" in str(stage.extractParamMap()) for stage in models.medal_model().getStages())
