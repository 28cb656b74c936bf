"""Tables that operators write for their own later steps, and joins to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from podiumkit.session import run_folder
from podiumkit.sources.files import read_parquet, table_path

# Rows of a few numbers each that may be sent to every executor (tens of MB).
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return read_parquet(spark, table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared checkpoint folder and reads it back.

    Later steps then start from files that outlive any executor instead of
    computing the table again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a table of a few short columns for broadcast if it has at most ``max_rows`` rows.

    Each item of a list column counts as a row more, so long lists aren't taken
    for a small table.  The rows are counted first; a larger table is returned
    as it is, and Spark then joins it by shuffling.  Give it a table that is
    cheap to count, such as a stored one.
    """
    lists = [F.col(field.name) for field in df.schema if isinstance(field.dataType, ArrayType)]
    items = sum((F.when(items.isNotNull(), F.size(items)).otherwise(0) for items in lists), F.lit(1))
    rows = df.agg(F.sum(items)).first()[0] if lists else df.count()
    return F.broadcast(df) if (rows or 0) <= max_rows else df
