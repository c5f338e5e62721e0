"""Cleaning a corpus for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, secrets are redacted, and what is left is encoded
as pieces. Every stage works on all that the one before it kept; its result is
written to the folder the cluster shares, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskweave.llm import decontamination, near_dedup, piece_encoding, secret_scan, toxicity
from riskweave.llm.jobs import piece_model
from riskweave.llm.stored import stored
from riskweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, base_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    return near_dedup.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = decontamination.benchmark_hits(F.col("text"), read_table(spark, base_dir, "benchmark"))
    return docs.where(hits["n_hit"] == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with the values of secrets replaced in their texts."""
    return docs.withColumn("text", secret_scan.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    pieces = piece_encoding.encoded(spark, F.col("text"), piece_model())
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), "pieces.ids", "pieces.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
