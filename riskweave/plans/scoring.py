"""Batch scoring with the stored model (fitted feature stages and forest)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.features import from_to
from riskweave.operators import account_risk, comparison, daily_drift, metrics, reports
from riskweave.operators.forest import FrozenModel
from riskweave.session import new_run_dir
from riskweave.sources.tables import read_table


def stored_model(spark: SparkSession, base_dir: str, forest: str = "forest_nodes") -> FrozenModel:
    """The fitted feature stages of ``model_params`` with a stored forest;
    ``live_forest`` is the one now in service."""
    return FrozenModel.from_tables(read_table(spark, base_dir, "model_params"), read_table(spark, base_dir, forest))


def scored_history(spark: SparkSession, base_dir: str, keep: tuple = ("txn_id",)) -> DataFrame:
    return stored_model(spark, base_dir).score(read_table(spark, base_dir, "txn_log"), keep=list(keep))


def batch_score_frozen_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-1 probability and prediction for every assemblable transaction."""
    return scored_history(spark, base_dir).select("txn_id", "fraud_probability", "fraud_prediction")


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of fraud probabilities by tenths with true frauds per bucket."""
    return reports.score_distribution(scored_history(spark, base_dir, keep=("txn_id", "isFraud")))


def risk_by_type_and_fromto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean probability and predicted frauds per type and sender-recipient kind."""
    scored = scored_history(spark, base_dir, keep=("txn_id", "type", from_to().alias("fromTo")))
    return reports.risk_by_type_and_from_to(scored)


def model_vs_flag_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the stored model and the existing flag agree on fraud, per type
    and sender-recipient kind."""
    scored = scored_history(spark, base_dir, keep=("txn_id", "type", from_to().alias("fromTo"), "isFlaggedFraud"))
    return reports.model_flag_agreement(scored)


def choose_alert_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of the live model from which alerts pay off best, at the real fraud rate."""
    scored = stored_model(spark, base_dir, "live_forest").score(read_table(spark, base_dir, "txn_log"), keep=["isFraud"])
    return metrics.best_threshold(scored, "isFraud", "fraud_probability")


def compare_fraud_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the live model, the frozen model or the existing flag finds fraud best, and how surely."""
    known = read_table(spark, base_dir, "txn_log").where(F.col("isFraud").isin(0, 1) & F.col("isFlaggedFraud").isin(0, 1))
    frozen = stored_model(spark, base_dir).score(known, keep=["*"]).withColumnRenamed("fraud_prediction", "frozen").drop("fraud_probability")
    both = stored_model(spark, base_dir, "live_forest").score(frozen, keep=["txn_id", "isFraud", F.col("isFlaggedFraud").alias("flag"), "frozen"])
    rows = both.withColumnRenamed("fraud_prediction", "live").dropDuplicates(["txn_id"])
    return comparison.compare_detectors(rows, "isFraud", ["live", "frozen", "flag"])


def account_fraud_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's risk from its own frauds and those of the accounts it deals with."""
    return account_risk.account_risk(read_table(spark, base_dir, "txn_log"))


def daily_feature_drift(spark: SparkSession, base_dir: str, summaries: str | None = None) -> DataFrame:
    """Per day, how far each feature of the history has moved from the week before.

    Adds the log's days to the ``summaries`` folder, a new one by default, and
    compares the days stored there.
    """
    path = summaries or new_run_dir(spark, "summaries")
    daily_drift.summarise_days(read_table(spark, base_dir, "txn_log")).write.mode("append").parquet(path)
    return daily_drift.daily_drift(spark.read.schema(daily_drift.SUMMARY_SCHEMA).parquet(path))
