"""Runnable text jobs, each ``(spark, base_dir) -> DataFrame`` over the stored tables.

The operators return texts, spans and ids; these jobs reduce them to one
comparable row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskweave.llm import decontamination, host_reputation, language_id, near_dedup, page_quality, paragraph_dedup, piece_encoding, rule_ledger, secret_scan, suffix_dedup, token_alignment, toxicity, word_encoding
from riskweave.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def byte_model(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_MODEL), encoding="utf-8") as file:
        return file.read()


def _decimal(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def _held_out() -> Column:
    """Whether a document is kept from every training run, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    documents = read_table(spark, base_dir, "documents")
    model = language_id.fit(documents.where(~_held_out()))
    found = documents.select("doc_id", _held_out().alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    documents = read_table(spark, base_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, base_dir, "labels").where(~_held_out()))
    scores = toxicity.scored(documents, model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    ledger = rule_ledger.ledger(read_table(spark, base_dir, "documents"))
    failed = F.col("failed")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.accepted(failed, "base")).alias("base_failed"),
        rule_ledger.accepted(failed, "v1").alias("kept"),
        "failed",
    )


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    hits = decontamination.benchmark_hits(F.col("text"), read_table(spark, base_dir, "benchmark"))
    found = read_table(spark, base_dir, "documents").select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit",
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take each page: by rules, else by the quality of all pages of its host."""
    pages = read_table(spark, base_dir, "pages")
    return host_reputation.judge_urls(pages, page_quality.page_outcomes(pages))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, and all spans."""
    found = read_table(spark, base_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("spans"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and decoded text."""
    pieces = piece_encoding.encoded(spark, F.col("text"), piece_model())
    return read_table(spark, base_dir, "documents").select("doc_id", pieces.alias("pieces")).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def encode_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document under the byte-level model, and digests of its ids and decoded text."""
    model = byte_model()
    ids = word_encoding.encoded(spark, F.col("text"), model)
    tokens = read_table(spark, base_dir, "documents").select("doc_id", ids.alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_decimal(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(word_encoding.decoded(spark, F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def align_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how usual its links are."""
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = ["doc_id", "n_a", "n_b", "n_groups", digest]
    counts = token_alignment.link_counts(read_table(spark, base_dir, "documents"), F.col("text"), byte_model(), piece_model(), kept)
    return counts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_repeated_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents whose paragraphs nearly repeat in other documents."""
    return paragraph_dedup.repeated_paragraphs(read_table(spark, base_dir, "documents"))


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat word for word."""
    return suffix_dedup.repeated_passages(read_table(spark, base_dir, "documents"))
