"""Reports over the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import metrics, reports
from riskweave.sources.tables import read_table


def _txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_log")


def fraud_by_type_and_fromto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, frauds, flags and amount per type and sender-recipient kind."""
    return reports.fraud_by_type_and_from_to(_txn(spark, base_dir))


def fraud_by_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and fraud rate per hour of day."""
    return reports.fraud_by_hour_of_day(_txn(spark, base_dir))


def volume_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume, value and frauds over the month."""
    return reports.volume_by_step(_txn(spark, base_dir))


def flag_rule_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the existing flag catches and misses, per type."""
    return reports.flag_rule_by_type(_txn(spark, base_dir))


def recipient_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient: rows, frauds, distinct senders and money received."""
    return reports.recipient_exposure(_txn(spark, base_dir))


def sender_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender: rows, frauds, flags, servable rows and active steps."""
    return reports.sender_activity(_txn(spark, base_dir))


def sender_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender and hour: transactions and amount, and over the 24 hours ending there."""
    return reports.sender_velocity(_txn(spark, base_dir))


def velocity_fraud_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by the sender's 24-hour transaction count, in power-of-two bands."""
    return reports.velocity_fraud_rate(_txn(spark, base_dir))


def top_fraud_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 recipients receiving the most frauds, with their fraud money."""
    return reports.top_fraud_recipients(_txn(spark, base_dir), 20)


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (isFraud, isFlaggedFraud) pair, the flag read as a prediction."""
    return metrics.confusion_counts(_txn(spark, base_dir), "isFraud", "isFlaggedFraud")


def flag_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the existing flag as a fraud classifier."""
    txn = _txn(spark, base_dir).select(
        F.col("isFraud").cast("double").alias("label"), F.col("isFlaggedFraud").cast("double").alias("prediction")
    )
    return metrics.binary_metrics(txn).select("n", "accuracy", "f1")
