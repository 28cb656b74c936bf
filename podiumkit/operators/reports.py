"""Reports over the master table: points, podium rates, physique and medal tables.

Every report is one ``groupBy().agg()`` of built-in aggregates, which Spark
runs as a partial aggregate before the shuffle and a final one after it, so a
hot key (one shared id, one big Games) is combined map-side and never lands
whole in a single task.  NULL group keys form their own groups and are kept,
so totals reconcile with the master table; ``drop_null_keys=True`` drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit.functions import patterns as P


def _drop_null_keys(df: DataFrame, keys: Sequence[str], drop: bool) -> DataFrame:
    return df.dropna(subset=list(keys)) if drop else df


def for_year(df: DataFrame, year: int, column: str = "games_year") -> DataFrame:
    """Rows of one Games year."""
    return df.filter(F.col(column) == F.lit(year))


def year_total_points(master: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Total medal points per Games year and age group."""
    keys = ["games_year", "age_group"]
    out = master.groupBy(*keys).agg(F.sum("points").cast("bigint").alias("total_points"))
    return _drop_null_keys(out, keys, drop_null_keys)


def podium_rate(master: DataFrame, keys: Sequence[str], drop_null_keys: bool = False) -> DataFrame:
    """Entries with an id, medal appearances and their percentage per group.

    ``total_athletes`` counts rows with a non-NULL id (entries, not people);
    ``podium_appearances`` counts rows with a non-NULL medal, unknown medal text
    included, so the rate may exceed 100 when medals stand on rows without id.
    """
    out = master.groupBy(*keys).agg(
        F.count("athlete_id").alias("total_athletes"),
        F.count("medal").alias("podium_appearances"),
    )
    out = out.withColumn("appearance_pct", X.percentage("podium_appearances", "total_athletes"))
    return _drop_null_keys(out, keys, drop_null_keys)


def podium_rate_by_age(master: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Podium rate per Games year and age group."""
    return podium_rate(master, ["games_year", "age_group"], drop_null_keys)


def podium_rate_by_country(master: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Podium rate per Games year, birth country and age group."""
    return podium_rate(master, ["games_year", "country", "age_group"], drop_null_keys)


def podium_rate_by_discipline(master: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Podium rate per Games year, age group and discipline."""
    return podium_rate(master, ["games_year", "age_group", "discipline"], drop_null_keys)


def physical_stats(master: DataFrame, digits: int | None = 2, drop_null_keys: bool = False) -> DataFrame:
    """Mean and sample standard deviation of height and weight per year, discipline and flag.

    NULLs are skipped per column; a mean of no value is NULL and a deviation
    of fewer than two values is NULL.  With two digits all figures are rounded
    exactly from integer sums; ``digits=None`` leaves every figure unrounded.
    """
    keys = ["games_year", "discipline", "performance_result"]
    aggs = []
    for measure, prefix in (("height_cm", "height"), ("weight_kg", "weight")):
        if digits is None:
            mean = F.avg(measure)
            std = F.stddev_samp(measure)
        else:
            mean = X.rounded_mean(F.sum(measure), F.count(measure), digits)
            std = X.rounded_deviation(measure) if digits == 2 else F.round(F.stddev_samp(measure), digits)
        aggs += [mean.alias(f"{prefix}_mean"), std.alias(f"{prefix}_std")]
    out = master.groupBy(*keys).agg(*aggs)
    return _drop_null_keys(out, keys, drop_null_keys)


def medals_by_country(master: DataFrame, year: int = 2022) -> DataFrame:
    """Medal appearances per non-NULL birth country in one Games year."""
    rows = for_year(master, year).filter(F.col("country").isNotNull())
    return rows.groupBy("country").agg(F.count("medal").alias("medals"))


def top_k(df: DataFrame, by: str, k: int, tiebreak: str) -> DataFrame:
    """The k rows with the largest ``by``; ties go to the smaller ``tiebreak``.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end
    (``TakeOrderedAndProject``), so only k rows per partition move.  ``rank``
    is then numbered over those k rows alone.
    """
    order = [F.col(by).desc(), F.col(tiebreak).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries(master: DataFrame, year: int = 2022, k: int = 10) -> DataFrame:
    """The k birth countries with most medal appearances in one year, ties by country code."""
    return top_k(medals_by_country(master, year), "medals", k, "country").select("country", "medals", "rank")


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keeps rows of ``df`` whose key is in ``keys`` (a left semi join).

    ``keys`` must be small and bounded, such as a top-k list; it is broadcast.
    """
    return df.join(F.broadcast(keys), on, "left_semi").select(*df.columns)


def pivot_medals(podium_by_country: DataFrame, labels: Sequence[str] = P.AGE_LABELS + (P.UNKNOWN_AGE,)) -> DataFrame:
    """Country x age-group matrix of medal appearances.

    All labels are columns, for a stable schema; an absent pair is NULL and
    repeated pairs are summed.
    """
    return podium_by_country.groupBy("country").pivot("age_group", list(labels)).agg(F.sum("podium_appearances"))


def leading_countries(podium_by_country: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most medal appearances in a podium report, ties by country code."""
    known = podium_by_country.filter(F.col("country").isNotNull())
    medals = known.groupBy("country").agg(F.sum("podium_appearances").alias("medals"))
    return top_k(medals, "medals", k, "country").select("country")


def top_country_medal_matrix(podium_by_country: DataFrame, k: int = 10) -> DataFrame:
    """Medals by age group for the k countries with most medals in a podium report: the chart's data."""
    top = leading_countries(podium_by_country, k)
    return pivot_medals(restrict_to(podium_by_country, top, "country")).orderBy("country")


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders a report by its keys, ascending, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sorted_report(points: DataFrame) -> DataFrame:
    """The points report numbered in reading order: year, then age group, NULLs last.

    The numbering never sends the report through one task: rows are ranked
    within their year by a window partitioned by year, and each year's
    offset comes from the table of distinct years.  Games years are four
    digits, so that table has at most 10,001 rows (NULL included), a proven
    bound that makes it safe to number in one partition and to broadcast.
    """
    in_year = F.row_number().over(Window.partitionBy("games_year").orderBy(F.col("age_group").asc_nulls_last()))
    years = points.groupBy("games_year").agg(F.count(F.lit(1)).alias("rows_in_year"))
    year_order = Window.orderBy(F.col("games_year").asc_nulls_last())
    offsets = years.select(
        "games_year",
        (F.sum("rows_in_year").over(year_order) - F.col("rows_in_year")).alias("offset"),
    )
    ranked = points.withColumn("in_year", in_year)
    numbered = ranked.join(F.broadcast(offsets), ranked["games_year"].eqNullSafe(offsets["games_year"]))
    return numbered.select(
        (F.col("offset") + F.col("in_year")).cast("int").alias("ordinal"),
        ranked["games_year"],
        "age_group",
        "total_points",
    )


def medal_breakdown_by_country(master: DataFrame) -> DataFrame:
    """Gold, silver and bronze counts per Games year and birth country."""
    medal = F.col("medal")
    counts = [F.count_if(medal == name).alias(name) for name in ("gold", "silver", "bronze")]
    out = master.groupBy("games_year", "country").agg(*counts)
    return out.withColumn("total_medals", F.col("gold") + F.col("silver") + F.col("bronze"))


def country_points_by_year(master: DataFrame) -> DataFrame:
    """Medal points and medal-winning entries per Games year and birth country."""
    return master.groupBy("games_year", "country").agg(
        F.sum("points").cast("bigint").alias("total_points"),
        F.count_if(F.col("points") > 0).alias("medal_entries"),
    )
