"""Feature jobs over the labelled history (``txn_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import encoding, history, transactions
from riskweave.operators.encoding import FittedFeatures
from riskweave.sources.tables import read_table

TRAINING_COLUMNS = (
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "fromTo",
    "HourOfDay",
    "label",
)


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions.training_features(read_table(spark, base_dir, "txn_log")).select(*TRAINING_COLUMNS)


def training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled transaction with fromTo, HourOfDay and a numeric label."""
    return labelled_features(spark, base_dir)


def serving_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions as the stream sees them: unknown sender-recipient kinds dropped."""
    txn = read_table(spark, base_dir, "txn_log")
    return transactions.serving_features(txn).select("txn_id", "type", "amount", "step", "fromTo", "HourOfDay")


def wire_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten wire fields of every labelled transaction."""
    return transactions.wire_projection(read_table(spark, base_dir, "txn_log"))


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-ranked indexes of type and fromTo with the unknown bucket."""
    return encoding.category_index(read_table(spark, base_dir, "txn_log"))


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit both indexes on the history, then one-hot encode every row."""
    txn = read_table(spark, base_dir, "txn_log")
    fitted = encoding.fit_category_labels(txn)
    return encoding.one_hot(txn, fitted)


def model_features(spark: SparkSession, base_dir: str) -> FittedFeatures:
    return FittedFeatures.from_params(read_table(spark, base_dir, "model_params"))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature vector of every assemblable row under the stored model's labels."""
    txn = read_table(spark, base_dir, "txn_log")
    return encoding.assemble_features(txn, model_features(spark, base_dir))


def invalid_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows assembly drops, with the first bad column and the bad count."""
    return transactions.invalid_number_rows(read_table(spark, base_dir, "txn_log"))


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-slot minimum and maximum of the assembled vectors (the scaler's fit)."""
    fitted = model_features(spark, base_dir)
    assembled = encoding.assemble_features(read_table(spark, base_dir, "txn_log"), fitted)
    return encoding.slot_range_frame(assembled, fitted)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the min-max scaler on the assembled vectors and rescale them."""
    fitted = model_features(spark, base_dir)
    assembled = encoding.assemble_features(read_table(spark, base_dir, "txn_log"), fitted)
    lo, hi = encoding.slot_ranges(assembled, fitted.width)
    return encoding.minmax_scale(assembled, fitted.with_ranges(lo, hi))


def account_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of both accounts before each transaction took place."""
    return history.account_history(read_table(spark, base_dir, "txn_log"))
