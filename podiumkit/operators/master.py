"""Joining results to athletes and deriving age, age group and BMI.

The athlete side grows with the data, so it is never broadcast.  Both sides are
shuffled by id and each task looks its results up in a hash table of its
athletes, so results are streamed and never sorted: a shared id that carries a
large share of all results takes no memory.  Adaptive execution
(``spark.sql.adaptive.skewJoin.enabled``) can still split such an id's results
across tasks.  NULL ids never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit import schemas


def join_athletes(
    results: DataFrame,
    athletes: DataFrame,
    how: str = "left",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Joins cleaned results to cleaned athletes on ``athlete_id``.

    ``columns`` limits the athlete side (the id is always used); a result
    matching k athlete rows appears k times.  With ``how='inner'`` the
    athlete's ``name`` is renamed ``athlete_name``.
    """
    side = athletes
    if columns is not None:
        side = athletes.select("athlete_id", *columns)
    if "name" in side.columns:
        side = side.withColumnRenamed("name", "athlete_name")
    return results.join(side.hint("shuffle_hash"), "athlete_id", how)


def with_age_columns(df: DataFrame) -> DataFrame:
    """Adds ``age`` at the Games, ``age_group`` and ``bmi``."""
    age = X.years_between("born_year", "games_year")
    return df.select(
        "*",
        age.alias("age"),
        X.age_group(age).alias("age_group"),
        X.bmi("weight_kg", "height_cm").alias("bmi"),
    )


def build_master(results_clean: DataFrame, athletes_clean: DataFrame, how: str = "left") -> DataFrame:
    """Every cleaned result with its athlete's physique, birth data, age, age group and BMI."""
    joined = join_athletes(results_clean, athletes_clean, how, schemas.MASTER_ATHLETE_COLUMNS)
    return with_age_columns(joined).select(*schemas.MASTER.fieldNames())


def join_inner(results_clean: DataFrame, athletes_clean: DataFrame) -> DataFrame:
    """Results with all athlete attributes; results without a known athlete are dropped."""
    return join_athletes(results_clean, athletes_clean, "inner")


def orphan_results(results_clean: DataFrame, athletes_clean: DataFrame) -> DataFrame:
    """Results that match no athlete, with ``reason`` 'no id' or 'unknown id'.

    A left anti join against the known ids: it keeps NULL ids and never
    multiplies rows.  Repeated ids stay in, so that nothing stands between the
    shuffle and the join and an id with very many results can be split.
    """
    known = athletes_clean.select("athlete_id").where(F.col("athlete_id").isNotNull())
    orphans = results_clean.join(known.hint("shuffle_hash"), "athlete_id", "left_anti")
    reason = F.when(F.col("athlete_id").isNull(), F.lit("no id")).otherwise(F.lit("unknown id"))
    return orphans.select(*results_clean.columns, reason.alias("reason"))


def gender_sex_mismatch(results_clean: DataFrame, athletes_clean: DataFrame) -> DataFrame:
    """Joined entries whose event gender contradicts the athlete's recorded sex."""
    joined = join_inner(results_clean, athletes_clean)
    wrong = ((F.col("gender") == "Men") & (F.col("sex") == "Female")) | (
        (F.col("gender") == "Women") & (F.col("sex") == "Male")
    )
    return joined.filter(wrong).select("athlete_id", "athlete_name", "sex", "gender", "event", "games_year")
