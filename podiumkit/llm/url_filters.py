"""Judges captured URLs by the block-list entries in force when they were fetched.

A list changes over time: entries are added and taken off on given dates.  The
dated changes of each entry become validity intervals, and every capture is
joined to the intervals that hold its fetch time, under its host, the host's
parent domains and the folders of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumkit.llm.tables import small_side, stored


def list_intervals(changes: DataFrame) -> DataFrame:
    """(entry, since, until) from ``entry``, ``listed`` and ``changed_at``; ``until`` is NULL while in force.

    ``listed`` says whether the entry was put on the list or taken off.  Entries
    are compared in lower case.  Of changes at the same moment the listing wins;
    repeated listings extend one another.  Rows with a NULL are ignored.
    """
    moments = changes.dropna(subset=["entry", "listed", "changed_at"]).groupBy(
        F.lower("entry").alias("entry"), "changed_at"
    ).agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("entry").orderBy("changed_at")
    turns = moments.withColumn("before", F.lag("listed", 1, False).over(later)).filter("listed != before")
    return (
        turns.withColumn("until", F.lead("changed_at").over(later)).filter("listed")
        .select("entry", F.col("changed_at").alias("since"), "until")
    )


def entries_for(url: Column) -> Column:
    """All entries that would cover a URL: host, parent domains, and host with each leading part of the path."""
    bare = F.regexp_replace(F.lower(url), r"^\s*([a-z][a-z0-9+.-]*:)?//([^/?#@]*@)?|[?#].*$", "")
    parts = F.split(bare, "/")
    host = F.regexp_replace(F.element_at(parts, 1), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    folders = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(parts, 2, i - 1), "/")),
    )
    return F.array_distinct(F.concat(domains, folders))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the most specific entry in force at ``fetched_at``.

    An entry counts from its listing (included) to its removal (excluded).  A
    capture with a NULL or empty URL or without a fetch time is not blocked;
    repeated captures are judged alike.  Columns of ``captures`` with these names
    are replaced.
    """
    captures = captures.drop("blocked", "blocked_by")
    intervals = small_side(stored(list_intervals(changes), "url-intervals"))
    asked = captures.select("url", "fetched_at").dropna().distinct()
    keys = asked.select("url", "fetched_at", F.explode(entries_for(F.col("url"))).alias("entry")).filter("entry != ''")
    hits = (
        keys.join(intervals, "entry")
        .filter("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("entry").alias("length"), "entry")).alias("_hit"))
    )
    return captures.join(hits, ["url", "fetched_at"], "left").select(
        *[captures[name] if name not in ("url", "fetched_at") else F.col(name) for name in captures.columns],
        F.col("_hit").isNotNull().alias("blocked"), F.col("_hit.entry").alias("blocked_by"),
    )
