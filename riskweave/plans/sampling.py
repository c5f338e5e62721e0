"""Class balancing, sampling and splitting jobs over the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import sampling
from riskweave.plans.features import labelled_features
from riskweave.schemas import WIRE_FIELDS
from riskweave.sources.tables import read_table

SEED = 42


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class (0, 1, other) and the minority-to-majority ratio."""
    return sampling.class_count_frame(labelled_features(spark, base_dir))


def undersample_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fraud row plus a keyed-hash share of non-fraud rows of about the fraud count."""
    return sampling.undersample_by_hash(labelled_features(spark, base_dir), seed=SEED)


def undersample_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fraud row plus a seeded Bernoulli sample of non-fraud rows at n1 / n0."""
    return sampling.undersample_random(labelled_features(spark, base_dir), seed=SEED)


def split_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced rows split about 80/20 by a keyed hash of the transaction id."""
    balanced = sampling.undersample_by_hash(labelled_features(spark, base_dir), seed=SEED)
    return balanced.select("txn_id", "label", sampling.hash_part("txn_id", 0.8, SEED).alias("part"))


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced rows split with weights 0.8 / 0.2 and seed 42 (one draw per row)."""
    balanced = sampling.undersample_by_hash(labelled_features(spark, base_dir), seed=SEED)
    return balanced.select("txn_id", "label", sampling.random_part(0.8, SEED).alias("part"))


def bernoulli_sample(spark: SparkSession, base_dir: str, fraction: float = 0.05) -> DataFrame:
    """A seeded 5% Bernoulli sample of the labelled history."""
    return sampling.bernoulli_sample(read_table(spark, base_dir, "txn_log"), fraction, SEED)


def fraud_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_log").where(F.col("isFraud") == 1).select("txn_id", *WIRE_FIELDS)


def fraud_rows_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any 100 fraud rows, unordered, as a sample for replay."""
    return sampling.any_rows(fraud_rows(spark, base_dir), 100)


def draw_audit_sample(spark: SparkSession, base_dir: str, size: int = 200) -> DataFrame:
    """Transactions of each type for a manual audit, large amounts being likelier; the same ones on every run.

    Case and surrounding spaces don't tell types apart.
    """
    kind = F.translate(F.trim("type"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    log = read_table(spark, base_dir, "txn_log").withColumn("type", kind)
    drawn = sampling.weighted_sample(log, F.col("type"), size, seed=SEED)
    return drawn.select("txn_id", "type", "draw", "amount", "isFraud")
