"""Learned estimates: the chance of a medal and missing physique values.

Both are fitted and applied with Spark.  The classifier is a Spark ML
pipeline: its logistic regression trains with distributed L-BFGS on the
master rows aggregated to distinct input combinations, and scores every row
after a join to its discipline's medal odds.  The imputation is a per-sex least-squares fit computed
from one aggregation of sums.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit.functions import patterns as P
from podiumkit.session import run_folder
from podiumkit.sources import files

# Inputs of the medal model with few values; a NULL is a category of its own.
# Height and weight enter as bands of BAND_WIDTH centimetres or kilograms.
CATEGORICAL = ("gender", "season", "age_group", "height_band", "weight_band")
BAND_WIDTH = 5
# Disciplines are free text without a bound on their number, so each enters as
# one figure: the log odds of a medal in it, as if this many average entries more
# had been seen.
PRIOR_ENTRIES = 10


def _model_inputs(master: DataFrame) -> DataFrame:
    """Master rows with every model input as text, NULL as its own marker, and the label."""
    bands = {
        "height_band": X.int_div(F.col("height_cm"), F.lit(BAND_WIDTH)),
        "weight_band": X.int_div(F.col("weight_kg"), F.lit(BAND_WIDTH)),
    }
    cols = [F.col(c) for c in master.columns]
    for c in ("discipline", *CATEGORICAL):
        value = bands.get(c, F.col(c))
        cols.append(F.coalesce(value.cast("string"), F.lit("<null>")).alias(f"{c}_cat"))
    cols.append((F.col("performance_result") == P.MEDALIST).cast("double").alias("label"))
    return master.select(*cols)


def training_rows(inputs: DataFrame) -> DataFrame:
    """Distinct input combinations with their medal and non-medal counts as two weighted rows.

    One partially aggregated pass over the master rows; the result is bounded
    by the number of category combinations, not by the number of rows, so the
    optimiser's many passes run over a small table.
    """
    cats = [f"{c}_cat" for c in ("discipline", *CATEGORICAL)]
    counts = inputs.groupBy(*cats).agg(
        F.sum("label").alias("medals"), F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        *cats,
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("medals").cast("double").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("rows") - F.col("medals")).cast("double").alias("weight")),
            )
        ).alias("w"),
    ).select(*cats, "w.label", "w.weight").filter(F.col("weight") > 0)


def discipline_odds(train: DataFrame) -> tuple[DataFrame, float]:
    """(discipline_cat, discipline_odds) of the training rows, and the log odds over all of them."""
    medals = F.sum(F.col("label") * F.col("weight"))
    total = train.agg(medals.alias("medals"), F.sum("weight").alias("rows")).first()
    share = ((total.medals or 0.0) + 0.5) / ((total.rows or 0.0) + 1.0)
    won = F.col("medals") + PRIOR_ENTRIES * share
    lost = F.col("rows") - F.col("medals") + PRIOR_ENTRIES * (1 - share)
    counts = train.groupBy("discipline_cat").agg(medals.alias("medals"), F.sum("weight").alias("rows"))
    return counts.select("discipline_cat", F.log(won / lost).alias("discipline_odds")), math.log(share / (1 - share))


def medal_model(max_iter: int = 100) -> Pipeline:
    """One-hot categories and the discipline's log odds into an unregularised, weighted logistic regression.

    Without regularisation the fitted probabilities sum to the number of
    medalists overall and within every category.
    """
    indexer = StringIndexer(
        inputCols=[f"{c}_cat" for c in CATEGORICAL],
        outputCols=[f"{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["discipline_odds", *(f"{c}_vec" for c in CATEGORICAL)], outputCol="features"
    )
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=0.0, tol=1e-7
    )
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def medalist_classifier(master: DataFrame, max_iter: int = 100, train_on: DataFrame | None = None) -> DataFrame:
    """Every master row with ``medal_prob``, the fitted chance that the entry is a medal.

    The model trains on the aggregated input combinations of ``train_on``
    (by default the master rows themselves), persisted while the optimiser
    makes its passes.  Scoring joins each row to its discipline's odds; a
    discipline that the training rows lack counts as an average one.  The odds
    are stored first: Spark then knows their size and need not shuffle the master
    rows by discipline while they are few, nor aggregate the training rows again.
    """
    inputs = _model_inputs(master)
    source = inputs if train_on is None else _model_inputs(train_on)
    counts = training_rows(source).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        computed, average = discipline_odds(counts)
        path = f"{run_folder(master.sparkSession, 'medalist_classifier')}/discipline_odds"
        files.write_parquet(computed, path)
        odds = files.read_parquet(master.sparkSession, path, computed.schema)
        with_odds = lambda rows: rows.join(odds, "discipline_cat", "left").fillna({"discipline_odds": average})
        train = with_odds(counts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fitted = medal_model(max_iter).fit(train)
        finally:
            train.unpersist()
    finally:
        counts.unpersist()
    scored = fitted.transform(with_odds(inputs))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*master.columns, prob.cast("double").alias("medal_prob"))


def _fit_by_sex(athletes: DataFrame, pairs: tuple[tuple[str, str], ...]) -> DataFrame:
    """Per sex (NULL is a group of its own): mean, range and least-squares line of each target
    on its predictor, plus everyone's mean and range, from additive sums.

    Everyone's figures are one row of numbers, aggregated once and used as
    literals, so the per-sex table is never gathered into one task however
    many distinct values the sex column holds.
    """
    sums = []
    for target, predictor in pairs:
        t, p = F.col(target).cast("double"), F.col(predictor).cast("double")
        both = F.col(target).isNotNull() & F.col(predictor).isNotNull()
        sums += [
            F.count(target).alias(f"{target}_k"),
            F.sum(t).alias(f"{target}_sum"),
            F.min(target).alias(f"{target}_low"),
            F.max(target).alias(f"{target}_high"),
            F.count(F.when(both, 1)).alias(f"{target}_n"),
            F.sum(F.when(both, p)).alias(f"{target}_sp"),
            F.sum(F.when(both, t)).alias(f"{target}_st"),
            F.sum(F.when(both, p * p)).alias(f"{target}_spp"),
            F.sum(F.when(both, p * t)).alias(f"{target}_spt"),
        ]
    per_sex = athletes.groupBy("sex").agg(*sums)
    everyone = per_sex.agg(
        *[
            agg
            for target, _ in pairs
            for agg in (
                (F.sum(f"{target}_sum") / F.sum(f"{target}_k")).alias(f"{target}_all_mean"),
                F.min(f"{target}_low").alias(f"{target}_all_low"),
                F.max(f"{target}_high").alias(f"{target}_all_high"),
            )
        ]
    ).first()
    out = [F.col("sex").alias("fit_sex")]
    for target, _ in pairs:
        k, total = F.col(f"{target}_k"), F.col(f"{target}_sum")
        n, sp, st, spp, spt = (F.col(f"{target}_{x}") for x in ("n", "sp", "st", "spp", "spt"))
        denom = n * spp - sp * sp
        slope = F.when(denom > 0, (n * spt - sp * st) / denom)
        out += [
            F.when(k > 0, total / k).alias(f"{target}_mean"),
            F.lit(everyone[f"{target}_all_mean"]).cast("double").alias(f"{target}_all_mean"),
            F.col(f"{target}_low"),
            F.col(f"{target}_high"),
            F.lit(everyone[f"{target}_all_low"]).cast("int").alias(f"{target}_all_low"),
            F.lit(everyone[f"{target}_all_high"]).cast("int").alias(f"{target}_all_high"),
            slope.alias(f"{target}_slope"),
            ((st - slope * sp) / n).alias(f"{target}_intercept"),
        ]
    return per_sex.select(*out)


def _estimate(target: str, predictor: str) -> Column:
    """Everyone's mean when the sex is NULL or has no known value; else the sex's line on the
    predictor, or its mean.  Rounded and kept within the range of the same athletes."""
    line = F.col(f"{target}_intercept") + F.col(f"{target}_slope") * F.col(predictor)
    use_all = F.col("sex").isNull() | F.col(f"{target}_low").isNull()
    guess = F.when(use_all, F.col(f"{target}_all_mean")).otherwise(F.coalesce(line, F.col(f"{target}_mean")))
    low = F.when(use_all, F.col(f"{target}_all_low")).otherwise(F.col(f"{target}_low"))
    high = F.when(use_all, F.col(f"{target}_all_high")).otherwise(F.col(f"{target}_high"))
    return F.least(F.greatest(F.round(guess), low), high).cast("int")


def impute_measurements(athletes_clean: DataFrame) -> DataFrame:
    """Cleaned athletes with missing height and weight replaced by estimates, and flags.

    A missing height is estimated from the weight with the sex's
    least-squares line when the weight is known and the sex has athletes of
    different weights with both values; otherwise it is the sex's mean height.  An
    athlete without a sex, or of one without any known height, gets everyone's
    mean.  Weight likewise.  Estimates are rounded and kept within the known
    values of the athletes compared with.  If no athlete has a known value, the
    column stays NULL and counts as not imputed.  The fitted figures are one
    small row per sex value, joined back on the sex with NULL matching NULL.
    """
    fits = _fit_by_sex(athletes_clean, (("height_cm", "weight_kg"), ("weight_kg", "height_cm")))
    joined = athletes_clean.join(fits, F.col("sex").eqNullSafe(F.col("fit_sex")), "left")
    return joined.select(
        "athlete_id",
        "sex",
        F.coalesce(F.col("height_cm"), _estimate("height_cm", "weight_kg")).alias("height_cm"),
        F.coalesce(F.col("weight_kg"), _estimate("weight_kg", "height_cm")).alias("weight_kg"),
        (F.col("height_cm").isNull() & F.col("height_cm_all_mean").isNotNull()).alias("height_imputed"),
        (F.col("weight_kg").isNull() & F.col("weight_kg_all_mean").isNotNull()).alias("weight_imputed"),
    )
