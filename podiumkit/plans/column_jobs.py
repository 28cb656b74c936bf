"""Each column expression applied over a whole raw or derived table, next to its input.

These jobs show one parsing step at a time: the input text and what it
becomes, for every row of the table, repeats included.  They are narrow
projections of one scan, so each runs as a single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumkit import functions as X
from podiumkit.operators import reports
from podiumkit.plans.jobs import athletes_clean_of, bios, master_of, results


def athlete_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used names with bullets and hyphens replaced by spaces."""
    return bios(spark, data_dir).select("used_name", X.clean_name("used_name").alias("name"))


def entry_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competed-as names with hyphens replaced by spaces."""
    return results(spark, data_dir).select("as_name", X.clean_name("as_name", "-").alias("name"))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height and weight found independently in the measurement text."""
    return bios(spark, data_dir).select(
        "measurements", X.height_cm("measurements").alias("height_cm"), X.weight_kg("measurements").alias("weight_kg")
    )


def life_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-month-year text of birth and death."""
    return bios(spark, data_dir).select(
        "born", "died", X.date_text("born").alias("born_date_text"), X.date_text("died").alias("death_date_text")
    )


def life_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth and death dates; NULL unless a real date with a full month name."""
    return bios(spark, data_dir).select(
        "born", "died", X.life_date("born").alias("born_date"), X.life_date("died").alias("death_date")
    )


def life_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth and death years: the first four digits in a row."""
    return bios(spark, data_dir).select(
        "born", "died", X.first_year("born").alias("born_year"), X.first_year("died").alias("death_year")
    )


def birth_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place part of the birth text."""
    return bios(spark, data_dir).select("born", X.birth_location("born").alias("birth_location"))


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, region and country of birth."""
    place = X.split_location(X.birth_location("born"))
    return bios(spark, data_dir).select(
        "born", place["city"].alias("city"), place["region"].alias("region"), place["country"].alias("country")
    )


def position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing positions without tie markers; other text is NULL."""
    return results(spark, data_dir).select("pos", X.position("pos").alias("position"))


def games_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games years, the start year of a span."""
    return results(spark, data_dir).select("games", X.games_year("games").alias("games_year"))


def season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season words of the Games labels."""
    return results(spark, data_dir).select("games", X.season("games").alias("season"))


def gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole word Men or Women of each event."""
    return results(spark, data_dir).select("event", X.gender("event").alias("gender"))


def discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disciplines with the qualifier replaced by a space."""
    return results(spark, data_dir).select("discipline", X.discipline("discipline").alias("clean_discipline"))


def event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names without the gender part."""
    return results(spark, data_dir).select("event", X.event_name("event").alias("event_name"))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw result column with the empty string turned into NULL."""
    raw = results(spark, data_dir)
    return raw.select(*[X.empty_to_null(c).alias(c) for c in raw.columns])


def normalize_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals stripped of outer white space and lower-cased."""
    return results(spark, data_dir).select("medal", X.normalize_medal("medal").alias("clean_medal"))


def medal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each medal text."""
    return results(spark, data_dir).select("medal", X.medal_points(X.normalize_medal("medal")).alias("points"))


def medalist_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medalist or non-Medalist for each medal text."""
    points = X.medal_points(X.normalize_medal("medal"))
    return results(spark, data_dir).select("medal", X.performance_result(points).alias("performance_result"))


def age_at_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games year minus birth year for every master row."""
    return master_of(spark, data_dir).select(
        "games_year", "born_year", X.years_between("born_year", "games_year").alias("age")
    )


def lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death year minus birth year for every cleaned athlete."""
    return athletes_clean_of(spark, data_dir).select(
        "born_year", "death_year", X.years_between("born_year", "death_year").alias("lifespan_years")
    )


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the age bin of every master row."""
    return master_of(spark, data_dir).select("age", X.age_bucket("age").alias("age_bucket"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-group label of every master row."""
    return master_of(spark, data_dir).select("age", X.age_group("age").alias("age_group"))


def bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass index of every cleaned athlete."""
    return athletes_clean_of(spark, data_dir).select(
        "height_cm", "weight_kg", X.bmi("weight_kg", "height_cm").alias("bmi")
    )


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal percentage of every year and age group."""
    counts = reports.podium_rate_by_age(master_of(spark, data_dir))
    return counts.select(
        "podium_appearances",
        "total_athletes",
        X.percentage("podium_appearances", "total_athletes").alias("appearance_pct"),
    )

