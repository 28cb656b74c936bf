"""Drops lines that many pages of one site repeat, such as menus and notices.

A line's ratio is the number of pages of a site that contain it divided by the
site's number of pages.  Only counts are shuffled, never texts: each site's
boilerplate comes back as a short list of line fingerprints, at most the mean
number of lines of a page divided by the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm.tables import documents, small_side, stored

MAX_RATIO = 0.05
# The ratio decides at every size of a site, but a line on a single page repeats nothing.
MIN_PAGES = 2
# A line on more than this share of a site's pages belongs to its frame.
FRAME_RATIO = 0.9


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def repeated_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, line, ratio): fingerprints of the lines on more than ``max_ratio`` of a site's pages and on ``min_pages`` at least."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    lines = docs.filter(F.col("text").isNotNull()).select(F.col(site).alias("site"), F.explode(keys).alias("line"))
    pages = docs.groupBy(F.col(site).alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    return (
        lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("held_by"))
        .filter((F.col("held_by") >= min_pages) & (F.col("line") != _line_key(F.lit(""))))
        .join(pages, "site")
        .filter(F.col("held_by") > max_ratio * F.col("pages"))
        .select("site", "line", (F.col("held_by") / F.col("pages")).alias("ratio"))
    )


def boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): the repeated lines of each site as one list."""
    return repeated_lines(docs, site, max_ratio, min_pages).groupBy("site").agg(F.collect_list("line").alias("lines"))


def _other_lines(lines: str) -> Column:
    """The lines of ``text`` whose fingerprints are not in the column ``lines``."""
    return F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(lines, _line_key(line)))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``, and ``removed_lines``.

    A line repeated within a page counts once for it, white space around a line
    does not matter, and blank lines always stay.  All pages of a site count,
    those without text too.  Documents stay even if no line is left; NULL texts
    stay NULL, and documents with a NULL site are left as they are.  A column of
    ``docs`` named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    known = small_side(stored(boilerplate(docs, site, max_ratio, min_pages), "boilerplate").withColumnsRenamed(
        {"site": "_site", "lines": "_lines"}))
    found = docs.join(known, docs[site] == F.col("_site"), "left").withColumn(
        "_kept", F.when(F.col("_lines").isNotNull(), _other_lines("_lines")))
    return found.select(
        *[
            F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
            if name == "text" else F.col(f"`{name}`")
            for name in docs.columns
        ],
        F.coalesce(F.size(F.split("text", "\n")) - F.size("_kept"), F.lit(0)).alias("removed_lines"),
    )


def drop_frames(docs: DataFrame, site: str = "source") -> DataFrame:
    """``docs`` without boilerplate lines, but with every copied document still whole on one page at least.

    On most pages all boilerplate goes.  A page that is mostly repeated lines
    is either a short text in a long frame or one of many copies of a document,
    perhaps edited.  It loses only lines that belong to the frame: those that
    the other pages alone put over the ratio, and those on nearly every page of
    the site.  As such a site may also hold little but copies of one document,
    the first page that is mostly lines of the latter kind stays whole, and so
    does every page that would have no text left.
    """
    # Copies edited in different places leave some of their lines just under the ratio; half of it still finds these.
    repeated = stored(repeated_lines(docs, site, MAX_RATIO / 2), "repeated-lines")
    per_site = repeated.groupBy(F.col("site").alias("_site")).agg(
        F.collect_list("line").alias("_repeated"),
        F.collect_list(F.when(F.col("ratio") > MAX_RATIO, F.col("line"))).alias("_over"),
        F.collect_list(F.when(F.col("ratio") > FRAME_RATIO, F.col("line"))).alias("_everywhere"),
    )
    per_site = stored(per_site, "site-lines")
    mostly = lambda lines: F.coalesce(2 * F.length(F.array_join(_other_lines(lines), "\n")) < F.length("text"), F.lit(False))
    marked = stored(
        docs.join(small_side(per_site.select("_site", "_repeated", "_everywhere")), docs[site] == F.col("_site"), "left")
        .select(*docs.columns, mostly("_repeated").alias("_copied"), mostly("_everywhere").alias("_framed")),
        "marked-pages",
    )
    others = boilerplate(marked.withColumn("text", F.when(~F.col("_copied"), F.col("text"))), site)
    whole = marked.filter("_framed").groupBy(F.col(site).alias("_site")).agg(F.min("doc_id").alias("_whole"))
    lists = per_site.join(others.withColumnRenamed("site", "_site"), "_site", "left").join(whole, "_site", "left").select(
        "_site", "_over", "_whole", F.array_union("_everywhere", F.coalesce("lines", F.array().cast("array<bigint>"))).alias("_frame")
    )
    found = marked.join(small_side(stored(lists, "frame-lines")), marked[site] == F.col("_site"), "left").withColumn(
        "_lines", F.when(~F.col("_copied"), F.col("_over")).when(F.col("doc_id") == F.col("_whole"), None).otherwise(F.col("_frame")))
    rest = found.withColumn("_rest", F.array_join(_other_lines("_lines"), "\n"))
    text = F.when(F.btrim("_rest", F.lit(" \t\r\n")) != "", F.col("_rest")).otherwise(F.col("text"))
    return rest.withColumn("text", text).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a data folder without its source's boilerplate lines."""
    return drop_boilerplate(documents(spark, data_dir)).select("doc_id", "source", "removed_lines", "text")
