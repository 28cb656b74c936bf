"""Raw biographies and results to typed, cleaned tables.

Both cleanings are one ``filter`` plus one ``select`` of built-in expressions:
no shuffle, no Python, so they run as a single whole-stage-codegen scan and
scale linearly with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit import schemas


def valid_ids(df: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Rows whose id text is a valid 64-bit integer (spaces around it allowed)."""
    return df.filter(X.athlete_id(F.col(key)).isNotNull())


def malformed_ids(df: DataFrame, key: str = "athlete_id") -> DataFrame:
    """The complement of :func:`valid_ids`, NULL and empty ids included."""
    return df.filter(X.athlete_id(F.col(key)).isNull())


def clean_athletes_columns(name_separators: str = "•-", strict_location: bool = False) -> list:
    """The fourteen typed athlete columns as expressions over the raw biography columns."""
    born, died = F.col("born"), F.col("died")
    place = X.split_location(X.birth_location(born), strict=strict_location)
    born_year = X.first_year(born)
    death_year = X.first_year(died)
    return [
        X.athlete_id("athlete_id").alias("athlete_id"),
        X.clean_name("used_name", name_separators).alias("name"),
        F.col("sex"),
        F.col("noc"),
        X.height_cm("measurements").alias("height_cm"),
        X.weight_kg("measurements").alias("weight_kg"),
        X.life_date(born).alias("born_date"),
        X.life_date(died).alias("death_date"),
        born_year.alias("born_year"),
        death_year.alias("death_year"),
        place["city"].alias("city"),
        place["region"].alias("region"),
        place["country"].alias("country"),
        X.years_between(born_year, death_year).alias("lifespan_years"),
    ]


def clean_athletes(bios: DataFrame, name_separators: str = "•-", strict_location: bool = False) -> DataFrame:
    """Typed athlete rows from raw biographies with a valid id.

    Rows with a malformed or missing id are left out; :func:`quarantine_athletes`
    keeps them.  Repeated rows stay.
    """
    return valid_ids(bios).select(*clean_athletes_columns(name_separators, strict_location))


def quarantine_athletes(bios: DataFrame) -> DataFrame:
    """Raw biography rows whose id is missing or not an integer, all sixteen columns unchanged."""
    return malformed_ids(bios).select(*schemas.ATHLETE_BIOS.fieldNames())


def clean_results_columns(strict_season: bool = False, medal: str = "medal") -> list:
    """The eleven typed result columns as expressions over the raw result columns.

    ``medal`` names a column that already holds the normalised medal, when
    the caller has computed it in an earlier projection.
    """
    clean_medal = F.col(medal) if medal != "medal" else X.normalize_medal("medal")
    points = X.medal_points(clean_medal)
    return [
        X.athlete_id("athlete_id").alias("athlete_id"),
        X.clean_name("as_name", "-").alias("name"),
        X.gender("event").alias("gender"),
        X.discipline("discipline").alias("discipline"),
        X.event_name("event").alias("event"),
        clean_medal.alias("medal"),
        points.alias("points"),
        X.performance_result(points).alias("performance_result"),
        X.position("pos").alias("position"),
        X.games_year("games").alias("games_year"),
        X.season("games", strict=strict_season).alias("season"),
    ]


def with_clean_medal(results: DataFrame, name: str = "_clean_medal") -> DataFrame:
    """Adds the normalised medal as a column, so the points and the flag reuse it.

    Spark does not merge a projection into the next one when that would
    evaluate a costly expression more than once, so the medal is normalised
    once per row instead of once per branch of the points expression.
    """
    return results.select("*", X.normalize_medal("medal").alias(name))


def clean_results(results: DataFrame, strict_season: bool = False) -> DataFrame:
    """Typed results: one row per raw row, repeats too; a malformed id becomes NULL."""
    return with_clean_medal(results).select(*clean_results_columns(strict_season, "_clean_medal"))
