"""Prepares a document corpus for training, in five stages.

Each stage is a function of (session, documents, data folder) and works on all
documents that the one before it kept.  ``run`` writes every stage's result to
the shared checkpoint folder and reads it back, so a lost executor or a failed
stage never costs the finished ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit.llm import decontamination, language_id, line_dedup, near_dedup, pieces
from podiumkit.llm.tables import documents, small_side, stored
from podiumkit.sources.files import read_parquet, table_path

# A text whose best language has a smaller share of the likelihood is no clear case of any.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language; ``lang`` stays as it was.

    If no document names its language, none can be learnt, and all documents stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    # The other columns travel together, so that none is taken for a result.
    others = [name for name in docs.columns if name != "text"]
    found = language_id.identify(docs.select("text", F.struct(*others).alias("row")), model)
    clear = found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return clear.select("text", "row.*").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines out that a source repeats all over; every document stays.

    Copies of a document repeat its lines too.  They keep them, and the next
    stage keeps one copy.
    """
    cut = line_dedup.drop_frames(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    copies = stored(near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id"), "pipeline-copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    items = read_parquet(spark, table_path(data_dir, "benchmark"))
    leaking = stored(decontamination.leaks(docs, items).select("doc_id").distinct(), "pipeline-leaks")
    return docs.join(small_side(leaking), "doc_id", "left_anti").select(*docs.columns)


def in_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text and whether they decode to exactly this text.

    The model lies in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs, model_file), model_file)
    return decoded.withColumn("lossless", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("near dedup", one_of_each),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding", in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
