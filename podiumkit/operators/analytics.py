"""Descriptive analytics over cleaned results and the master table.

Exact distinct counts use Spark's distinct-aggregate rewrite, which first
groups by (key, value) with a partial aggregate and then counts, so neither a
big Games nor the shared id with a large share of all rows is pulled into a
single task.  The approximate variants use HyperLogLog++ sketches and
Greenwald-Khanna quantile summaries, which merge map-side in constant memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumkit import functions as X


def games_participation(results_clean: DataFrame) -> DataFrame:
    """Entries, exact distinct athlete ids and medal appearances per Games year and season."""
    return results_clean.groupBy("games_year", "season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("athlete_id").alias("athletes"),
        F.count("medal").alias("medals"),
    )


def approx_distinct_athletes_by_games(results_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athlete ids per Games year and season (HyperLogLog++, relative error ``rsd``)."""
    return results_clean.groupBy("games_year", "season").agg(
        F.approx_count_distinct("athlete_id", rsd).alias("athletes_approx")
    )


def event_programme_size(results_clean: DataFrame) -> DataFrame:
    """Distinct events, entries and gendered entries per Games year, season and discipline."""
    return results_clean.groupBy("games_year", "season", "discipline").agg(
        F.countDistinct("event").alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("gender").isin("Men", "Women")).alias("gendered_entries"),
    )


def athlete_career_summary(results: DataFrame, athletes: DataFrame | None = None) -> DataFrame:
    """One line per athlete id: entries, medals, points, first and last Games year, disciplines.

    With ``athletes``, an id that is listed several times counts its entries,
    medals and points as often, as in the master table.  Results are summed up
    per id before they meet the athletes, so an id with very many of them moves
    as a few rows.
    """
    careers = (
        results.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("points") > 0).alias("medals"),
            F.sum("points").cast("bigint").alias("total_points"),
            F.min("games_year").alias("first_games_year"),
            F.max("games_year").alias("last_games_year"),
            F.countDistinct("discipline").alias("disciplines"),
        )
    )
    if athletes is None:
        return careers
    listed = athletes.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("times"))
    times = F.coalesce("times", F.lit(1))
    counted = {name: F.col(name) * times for name in ("entries", "medals", "total_points")}
    return careers.join(listed, "athlete_id", "left").withColumns(counted).select(*careers.columns)


def medal_streaks(results_clean: DataFrame) -> DataFrame:
    """Each athlete's longest run of consecutive editions of one season with a medal at every one.

    Editions are the Games that occur in the results, so cancelled Games break
    no streak.  Of equal streaks the earlier one is taken, then the season
    first in order; single editions are no streak.
    """
    edition = ["season", "games_year"]
    held = results_clean.dropna(subset=edition)
    numbered = held.select(*edition).distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("season").orderBy("games_year"))
    )
    medals = held.filter((F.col("points") > 0) & F.col("athlete_id").isNotNull()).select("athlete_id", *edition).distinct()
    place = F.row_number().over(Window.partitionBy("athlete_id", "season").orderBy("games_year"))
    streaks = (
        medals.join(numbered, edition)
        .withColumn("run", F.col("number") - place)
        .groupBy("athlete_id", "season", "run")
        .agg(F.count(F.lit(1)).cast("int").alias("editions"), F.min("games_year").alias("first_year"), F.max("games_year").alias("last_year"))
        .filter("editions > 1")
    )
    best = F.min(F.struct((-F.col("editions")).alias("order"), "first_year", "season", "editions", "last_year")).alias("best")
    return streaks.groupBy("athlete_id").agg(best).select(
        "athlete_id", "best.season", "best.editions", "best.first_year", "best.last_year"
    )


def age_trend_by_discipline(master: DataFrame) -> DataFrame:
    """Entries with an age, their mean and exact median age, per discipline and decade."""
    decade = (F.col("games_year") - F.col("games_year") % 10).cast("int").alias("decade")
    return master.filter(F.col("age").isNotNull()).groupBy("discipline", decade).agg(
        F.count(F.lit(1)).alias("aged_entries"),
        X.rounded_mean(F.sum("age"), F.count("age")).alias("mean_age"),
        F.median("age").alias("median_age"),
    )


def age_stats_by_discipline(master: DataFrame) -> DataFrame:
    """Youngest, oldest and mean age at the Games per season and discipline."""
    return master.groupBy("season", "discipline").agg(
        F.count("age").alias("aged_entries"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        X.rounded_mean(F.sum("age"), F.count("age")).alias("mean_age"),
    )


def bmi_stats_by_discipline(master: DataFrame) -> DataFrame:
    """Mean BMI of medalists and non-medalists per discipline.

    The BMI values carry two decimals; they are summed as whole hundredths so
    the mean is rounded exactly.
    """
    return master.groupBy("discipline", "performance_result").agg(
        F.count("bmi").alias("bmi_entries"),
        X.rounded_ratio(F.sum(X.cents("bmi")), F.count("bmi") * F.lit(100)).alias("mean_bmi"),
    )


def lifespan_by_birth_decade(athletes_clean: DataFrame) -> DataFrame:
    """Lifespan of deceased athletes by decade of birth."""
    decade = (F.col("born_year") - F.pmod(F.col("born_year"), F.lit(10))).cast("int")
    return (
        athletes_clean.filter(F.col("lifespan_years").isNotNull())
        .groupBy(decade.alias("birth_decade"))
        .agg(
            F.count(F.lit(1)).alias("athletes"),
            F.min("lifespan_years").alias("min_lifespan"),
            F.max("lifespan_years").alias("max_lifespan"),
            X.rounded_mean(F.sum("lifespan_years"), F.count("lifespan_years")).alias("mean_lifespan"),
        )
    )


def approx_height_quantiles_by_discipline(master: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th height percentiles per discipline.

    Each value is a height of the group whose rank is within ``1/accuracy``
    of the requested fraction.
    """
    q = F.percentile_approx("height_cm", [0.1, 0.5, 0.9], accuracy)
    out = master.filter(F.col("height_cm").isNotNull()).groupBy("discipline").agg(q.alias("q"))
    return out.select("discipline", *[F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def approx_median_age_by_games(master: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median age and exact number of aged entries per Games year and season."""
    return (
        master.filter(F.col("age").isNotNull())
        .groupBy("games_year", "season")
        .agg(
            F.percentile_approx("age", 0.5, accuracy).alias("median_age"),
            F.count(F.lit(1)).alias("aged_entries"),
        )
    )


def athletes_by_birth_country(master: DataFrame) -> DataFrame:
    """Per birth country: athletes with an entry, entries, medal-winning entries and Games span.

    The NULL country (unknown birthplace) is a group of its own.
    """
    return (
        master.filter(F.col("athlete_id").isNotNull())
        .groupBy("country")
        .agg(
            F.countDistinct("athlete_id").alias("athletes"),
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("points") > 0).alias("medal_entries"),
            F.min("games_year").alias("first_games_year"),
            F.max("games_year").alias("last_games_year"),
        )
    )


def feed_health_by_hour(feed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of landing: deliveries, first arrivals, redeliveries, late and early arrivals.

    A message arrives with its earliest copy; every other copy, exact
    repeats included, is a redelivery.  Both sides are aggregates with one
    row per hour, joined on the hour.
    """
    hour = F.window("landed_at", "1 hour").start
    deliveries = feed.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("deliveries"))
    messages = feed.groupBy("msg_id").agg(
        F.min("landed_at").alias("arrived_at"), F.min_by("sent_at", "landed_at").alias("sent_at")
    )
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    arrivals = messages.groupBy(F.window("arrived_at", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > F.lit(late_after_seconds * 1_000_000)).alias("late_messages"),
        F.count_if(delay < 0).alias("early_messages"),
    )
    joined = deliveries.join(arrivals, "hour_start", "left")
    return joined.select(
        "hour_start",
        "deliveries",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        (F.col("deliveries") - F.coalesce("messages", F.lit(0))).alias("redelivered"),
        F.coalesce("late_messages", F.lit(0)).alias("late_messages"),
        F.coalesce("early_messages", F.lit(0)).alias("early_messages"),
    )


def athlete_retention(results_clean: DataFrame) -> DataFrame:
    """How many of the athletes who first compete at one Games take part in each later one of the season.

    An athlete's Games of a season are collected as one small set, so repeated
    rows change nothing and an id with very many results moves as one row.
    """
    taken = (
        results_clean.filter("athlete_id IS NOT NULL AND games_year IS NOT NULL AND season IS NOT NULL")
        .groupBy("season", "athlete_id")
        .agg(F.min("games_year").alias("debut_year"), F.collect_set("games_year").alias("years"))
    )
    counts = taken.select("season", "debut_year", F.explode("years").alias("games_year")).groupBy(
        "season", "debut_year", "games_year"
    ).agg(F.count(F.lit(1)).alias("athletes"))
    held = results_clean.select("season", "games_year").filter("games_year IS NOT NULL AND season IS NOT NULL").distinct()
    number = F.row_number().over(Window.partitionBy("season").orderBy("games_year"))
    numbered = held.withColumn("number", number)
    debuts = numbered.select("season", F.col("games_year").alias("debut_year"), F.col("number").alias("debut_number"))
    cohorts = counts.filter("games_year = debut_year").select("season", "debut_year", F.col("athletes").alias("cohort"))
    return (
        counts.join(numbered, ["season", "games_year"]).join(debuts, ["season", "debut_year"]).join(cohorts, ["season", "debut_year"])
        .select(
            "season", "debut_year", "games_year", (F.col("number") - F.col("debut_number")).alias("editions_later"), "cohort", "athletes",
            X.percentage("athletes", "cohort").alias("retention_pct"),
        )
    )


def country_medals_vs_expected(master: DataFrame) -> DataFrame:
    """Medals of each birth country beside those that its mix of disciplines and ages leads one to expect.

    A row is expected to be a medal as often as all rows of the same Games year,
    age group and discipline are.  Rows are counted per country first, so only one
    row per country and mix takes part in the comparison.
    """
    mix = ["games_year", "age_group", "discipline"]
    counts = master.groupBy(*mix, "country").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("points") > 0).alias("medals")
    )
    alike = Window.partitionBy(*mix)
    share = F.sum("medals").over(alike) / F.sum("entries").over(alike)
    return (
        counts.withColumn("expected", F.col("entries") * share)
        .groupBy("games_year", "country")
        .agg(F.sum("entries").alias("entries"), F.sum("medals").alias("medals"), F.sum("expected").alias("expected_medals"))
        .withColumn("medal_index", F.when(F.col("expected_medals") > 0, F.col("medals") / F.col("expected_medals")))
    )
