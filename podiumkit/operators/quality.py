"""Audits, profiles and previews for data stewards.

Summaries are a single pass: one global aggregate of conditional counts,
combined partially in every task, then turned into one row per figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumkit.functions import patterns as P
from podiumkit.operators.cleaning import clean_athletes_columns, clean_results_columns, valid_ids


def pattern_violations(df: DataFrame, name: str, pattern: str, anchored: bool = True) -> DataFrame:
    """Rows whose text does not match ``pattern`` (at the start when anchored); NULL included."""
    regex = pattern if (not anchored or pattern.startswith("^")) else "^(?:" + pattern + ")"
    return df.filter(~F.coalesce(F.col(name).rlike(regex), F.lit(False)))


def audit_born_format(bios: DataFrame) -> DataFrame:
    """Biographies whose birth text does not start with a day, a word and a four-digit year."""
    return pattern_violations(bios, "born", P.BORN_FORMAT, anchored=True)


def audit_games_format(results: DataFrame) -> DataFrame:
    """Results whose Games text contains no year followed by two words."""
    return pattern_violations(results, "games", P.GAMES_FORMAT, anchored=False)


def unknown_age(master: DataFrame) -> DataFrame:
    """Master rows with no age at the Games: the age group ``Unknown``."""
    return master.filter(F.col("age").isNull())


def count_matching(df: DataFrame, name: str, text: str, alias: str = "matches") -> DataFrame:
    """One row: how many rows hold ``text`` in column ``name``; NULL is no match."""
    return df.agg(F.count_if(F.coalesce(F.col(name).contains(text), F.lit(False))).alias(alias))


def value_range(df: DataFrame, name: str, low: str = "min_value", high: str = "max_value") -> DataFrame:
    """One row: the smallest and largest non-NULL value of a column."""
    return df.agg(F.min(name).alias(low), F.max(name).alias(high))


def _stack(rows: Sequence[tuple[Column, ...]], names: Sequence[str]) -> Column:
    """Turns one wide row into several narrow ones: a generator over literal structs."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(row, names)]) for row in rows]))


def profile(df: DataFrame) -> DataFrame:
    """Name, short type name and non-null count of every column, in one scan."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [
        (F.lit(name), F.lit(dtype), F.col(f"c{i}").cast("bigint"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return counts.select(_stack(rows, ["column_name", "data_type", "non_null"]))


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def field_quality(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (field, source): rows whose raw source is present and rows whose field parsed.

    ``df`` holds the raw source columns under ``raw_<source>`` next to the
    parsed fields; ``failed`` is ``present - parsed``.
    """
    aggs = []
    for i, (field, source) in enumerate(fields):
        aggs.append(F.count_if(_present(F.col(f"raw_{source}"))).alias(f"p{i}"))
        aggs.append(F.count(F.col(field)).alias(f"k{i}"))
    counts = df.agg(*aggs)
    rows = [
        (F.lit(field), F.lit(source), F.col(f"p{i}"), F.col(f"k{i}"), F.col(f"p{i}") - F.col(f"k{i}"))
        for i, (field, source) in enumerate(fields)
    ]
    return counts.select(_stack(rows, ["field", "source", "present", "parsed", "failed"]))


RESULT_FIELDS = (
    ("athlete_id", "athlete_id"),
    ("gender", "event"),
    ("event", "event"),
    ("discipline", "discipline"),
    ("medal", "medal"),
    ("position", "pos"),
    ("games_year", "games"),
    ("season", "games"),
)

ATHLETE_FIELDS = (
    ("name", "used_name"),
    ("height_cm", "measurements"),
    ("weight_kg", "measurements"),
    ("born_date", "born"),
    ("born_year", "born"),
    ("city", "born"),
    ("region", "born"),
    ("country", "born"),
    ("death_date", "died"),
    ("death_year", "died"),
)


def results_quality_summary(results: DataFrame) -> DataFrame:
    """How many raw result values were present and how many of them parsed, per field."""
    sources = sorted({s for _, s in RESULT_FIELDS})
    both = results.select(*[F.col(s).alias(f"raw_{s}") for s in sources], *clean_results_columns())
    return field_quality(both, RESULT_FIELDS)


def athletes_quality_summary(bios: DataFrame) -> DataFrame:
    """The same over the biographies kept by the cleaning (valid id)."""
    sources = sorted({s for _, s in ATHLETE_FIELDS})
    both = valid_ids(bios).select(*[F.col(s).alias(f"raw_{s}") for s in sources], *clean_athletes_columns())
    return field_quality(both, ATHLETE_FIELDS)


def first_rows(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first n rows under an explicit total order (every column by default, NULLs first)."""
    cols = list(order) if order is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def last_rows(df: DataFrame, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """The last n rows under an ascending order with NULLs first, returned in that order."""
    cols = list(order) if order is not None else df.columns
    tail = df.orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(n)
    return tail.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and compares text exactly.  Most rows
    occur once, so counting them before the shuffle would only hold a task's whole
    input in memory; equal rows are brought together first.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def duplicate_athlete_ids(athletes_clean: DataFrame) -> DataFrame:
    """Ids listed in more than one cleaned biography, with total and distinct row counts.

    Two aggregations instead of ``countDistinct`` over the columns, because
    that would skip rows holding a NULL: identical rows are collapsed first
    (NULL equal to NULL), then counted per id.
    """
    distinct = athletes_clean.groupBy(*athletes_clean.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct.groupBy("athlete_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_id.filter(F.col("rows") > 1)


def audit_chronology(athletes_clean: DataFrame, results_clean: DataFrame) -> DataFrame:
    """Athlete ids whose years contradict each other or their results: athlete_id, problem, results.

    ``results`` counts the id's results that show the problem.  One biography that
    shows it is enough, so only the extremes of an id's birth and death years
    matter; results are counted per Games year before they meet them.
    """
    lives = athletes_clean.filter("athlete_id IS NOT NULL").groupBy("athlete_id").agg(
        F.min("born_year").alias("first_born"), F.max("born_year").alias("last_born"), F.min("death_year").alias("first_death"),
        F.coalesce(F.max(F.col("death_year") < F.col("born_year")), F.lit(False)).alias("reversed"),
    )
    entries = results_clean.filter("athlete_id IS NOT NULL").groupBy("athlete_id", "games_year").agg(F.count(F.lit(1)).alias("entries"))
    youngest, oldest = P.PLAUSIBLE_AGES
    found = {
        "too young": F.col("games_year") - F.col("last_born") < youngest,
        "too old": F.col("games_year") - F.col("first_born") > oldest,
        "after death": F.col("games_year") > F.col("first_death"),
    }
    count = lambda shown: F.coalesce(F.sum(F.when(shown, F.col("entries"))), F.lit(0))
    sums = lives.join(entries, "athlete_id", "left").groupBy("athlete_id").agg(
        F.max("reversed").alias("reversed"), F.coalesce(F.sum("entries"), F.lit(0)).alias("all"),
        *(count(shown).alias(problem) for problem, shown in found.items()),
    )
    problems = [F.struct(F.lit("died before birth").alias("problem"), F.col("all").alias("results"), F.col("reversed").alias("shown"))]
    problems += [F.struct(F.lit(p).alias("problem"), F.col(p).alias("results"), (F.col(p) > 0).alias("shown")) for p in found]
    return sums.select("athlete_id", F.inline(F.array(*problems))).filter("shown").drop("shown")
