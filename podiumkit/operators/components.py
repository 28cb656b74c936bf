"""Connected components of a graph held as a table of links.

Alternates two steps until the links no longer change: every node tells its
larger neighbours the smallest id it knows (large star), then tells its
smaller ones (small star).  Both keep the components whole and turn each into
a star around its smallest id, in a number of rounds that grows with the
logarithm of the longest chain, whatever the order of its ids.  A node with
many links costs one row per link: minima are partially aggregated, and
adaptive execution can split its rows in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumkit.session import ensure_checkpoint_dir


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest neighbour of each ``node`` or the node itself."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lowest, "node").withColumn("low", F.least("node", "low"))


def _links(node, other) -> list:
    return [node.alias("node"), other.alias("other")]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a link, component being the smallest node reachable.

    ``links`` holds two columns of node ids of one orderable type.  Rows with a
    NULL are ignored, repeats and self links are harmless; a node that has only
    a self link is not returned.  The links of each round are checkpointed to
    the shared checkpoint folder, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left, right = (F.col(f"`{name}`") for name in links.columns)
    state = (
        links.filter(left != right)
        .select(*_links(F.greatest(left, right), F.least(left, right)))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = state.unionByName(state.select(*_links(F.col("other"), F.col("node"))))
        large = (
            _toward_minimum(both)
            .filter("other > node")
            .select(*_links(F.col("other"), F.col("low")))
            .distinct()
        )
        small = _toward_minimum(large)
        state = (
            small.filter("other > low")
            .select(*_links(F.col("other"), F.col("low")))
            .unionByName(small.select(*_links(F.col("node"), F.col("low"))))
            .distinct()
            .checkpoint()
        )
        now = state.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if now == seen:
            return state.select("node", F.col("other").alias("component"))
        seen = now
