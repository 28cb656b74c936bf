"""Adding the live feed's results to the historical archive, each message once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.session import run_folder
from podiumkit.sources import files

COLUMNS = schemas.RESULT_COLUMNS


def _same_result(left: DataFrame, right: DataFrame) -> Column:
    """All eight result columns equal as text, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in COLUMNS])


def message_results(feed: DataFrame) -> DataFrame:
    """One raw result row per message of the feed, late ones too: the content of its earliest delivery."""
    first = F.min(F.struct("landed_at", "sent_at", *COLUMNS)).alias("first")
    return feed.groupBy("msg_id").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in COLUMNS))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table under the shared checkpoint folder and reads it back, so that Spark knows its size."""
    path = f"{run_folder(df.sparkSession, 'archive')}/{name}"
    files.write_parquet(df, path)
    return files.read_parquet(df.sparkSession, path, df.schema)


def new_results(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed's results that the archive does not hold yet; messages with equal content each give a row.

    Archive and feed first meet by a hash of the eight columns alone, so whole
    archive rows are never shuffled to be compared.  Only rows whose hash occurs on
    both sides are compared in full, which decides.
    """
    row_hash = F.xxhash64(*COLUMNS).alias("row_hash")
    messages = _stored(message_results(feed), "messages")
    shared = _stored(
        archive.select(row_hash).join(messages.select(row_hash), "row_hash", "left_semi").distinct(), "shared_hashes"
    )
    held = archive.select(*COLUMNS, row_hash).join(shared, "row_hash", "left_semi").select(*COLUMNS).distinct()
    held = _stored(held, "held")
    return messages.join(held, _same_result(messages, held), "left_anti")


def extended_archive(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """The archive with the feed's new results, all values raw.  Extending it by the same feed again adds nothing."""
    return archive.select(*COLUMNS).unionByName(new_results(archive, feed))
