"""Jobs over the raw message log (``wire_messages``) as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import calibration, drift, explanation, history, messages, reports
from riskweave.operators.encoding import FittedFeatures
from riskweave.operators.transactions import add_serving_columns, serving_features
from riskweave.plans.scoring import stored_model
from riskweave.session import new_run_dir
from riskweave.sources.tables import read_table
from riskweave.schemas import WIRE_FIELDS


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wire_messages")


def classified_messages(spark: SparkSession, base_dir: str, keep=("msg_id",)) -> DataFrame:
    decoded = messages.decode_messages(_messages(spark, base_dir), keep=list(keep))
    return messages.with_drop_reason(add_serving_columns(decoded))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded into the ten typed wire fields."""
    return messages.decode_messages(_messages(spark, base_dir)).select("msg_id", *WIRE_FIELDS)


def unscorable_messages(spark: SparkSession, base_dir: str, side_table: str | None = None) -> DataFrame:
    """Messages the scoring job drops, with the first reason that applies.

    The quarantined messages are also written, raw bytes included, to a side
    table (a Parquet folder), so no message vanishes silently.
    """
    dropped = (
        classified_messages(spark, base_dir, keep=("msg_id", "value"))
        .where(F.col("reason").isNotNull())
        .select("msg_id", "reason", "value")
    )
    path = side_table or new_run_dir(spark, "quarantine")
    dropped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("msg_id", "reason")


def rescue_dropped_messages(spark: SparkSession, base_dir: str, side_table: str | None = None) -> DataFrame:
    """Scores of the messages that the scoring job drops only for their spelling.

    Every dropped message is kept in a side table (a Parquet folder) with its raw
    value, its fields after the repair and the reason why it still cannot be
    scored; those without a reason are scored by the live model.
    """
    dropped = classified_messages(spark, base_dir, keep=("msg_id", "value")).where(F.col("reason").isNotNull()).select("msg_id", "value")
    repaired = messages.with_drop_reason(add_serving_columns(messages.repair_messages(dropped, keep=("msg_id", "value"))))
    path = side_table or new_run_dir(spark, "repaired")
    repaired.write.mode("overwrite").parquet(path)
    rescued = spark.read.schema(repaired.schema).parquet(path).where(F.col("reason").isNull())
    scored = stored_model(spark, base_dir, "live_forest").score(rescued, keep=["msg_id", "type", "amount"])
    return scored.select("msg_id", "type", "amount", "fraud_prediction", "fraud_probability")


def drop_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per partition and reason, 'scored' for kept ones."""
    return reports.drop_reason_counts(classified_messages(spark, base_dir, keep=("msg_id", "partition_no")))


def unseen_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and fromTo values in the stream outside the stored model's labels."""
    fitted = FittedFeatures.from_params(read_table(spark, base_dir, "model_params"))
    decoded = messages.decode_messages(_messages(spark, base_dir))
    return reports.unseen_category_counts(
        decoded.where(~messages.undecodable()), fitted.type_labels, fitted.from_to_labels
    )


def out_of_range_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream values outside the scaler's training range, per numeric slot."""
    fitted = FittedFeatures.from_params(read_table(spark, base_dir, "model_params"))
    decoded = messages.decode_messages(_messages(spark, base_dir))
    return reports.out_of_range_features(decoded, fitted.lo, fitted.hi)


def late_message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: decodable messages, late ones and the largest lag in hours."""
    decoded = messages.decode_messages(_messages(spark, base_dir), keep=("msg_id", "broker_ts"))
    return reports.late_message_counts(decoded)


def scored_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages scored in batch exactly as the scoring stream scores them."""
    features = serving_features(messages.decode_messages(_messages(spark, base_dir)))
    return stored_model(spark, base_dir).score(features, keep=["msg_id", "type", "amount"])


def score_by_arrival_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC arrival day: scored messages, predicted frauds and mean
    probability from the stored model, to watch the stream's scores drift."""
    decoded = messages.decode_messages(_messages(spark, base_dir), keep=("msg_id", "broker_ts"))
    scored = stored_model(spark, base_dir).score(serving_features(decoded), keep=["msg_id", "broker_ts"])
    return reports.score_by_day(scored)


def encode_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The output record of every scorable message."""
    return messages.encode_predictions(scored_messages(spark, base_dir))


def encode_rows_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled transaction as one JSON-lines record, nulls omitted."""
    return messages.encode_rows(read_table(spark, base_dir, "txn_log"))


def publish_records(spark: SparkSession, base_dir: str, sink: str | None = None) -> DataFrame:
    """Publish the fraud rows as keyless UTF-8 JSON messages of the wire fields.

    Writes to a folder sink with a ``value`` column (the stand-in for the
    topic; see ``sources.topics.publish_to_kafka`` for a broker) and returns
    what was published.
    """
    frauds = read_table(spark, base_dir, "txn_log").where(F.col("isFraud") == 1)
    path = sink or new_run_dir(spark, "published")
    messages.wire_message_values(frauds).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("msg_key", "value")


def resend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: messages and exact re-sends of earlier messages."""
    return reports.resend_counts(_messages(spark, base_dir))


def recipient_score_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the recipients that most of the live model's predicted frauds go to."""
    decoded = messages.decode_messages(_messages(spark, base_dir), keep=("broker_ts",))
    scored = stored_model(spark, base_dir, "live_forest").score(serving_features(decoded), keep=["broker_ts", "nameDest"])
    return reports.predicted_fraud_recipients(scored)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, how far the stream has moved from the labelled history."""
    decoded = messages.decode_messages(_messages(spark, base_dir), keep=())
    stream = add_serving_columns(decoded.where(~messages.undecodable()))
    return drift.feature_drift(add_serving_columns(read_table(spark, base_dir, "txn_log")), stream)


def fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first message of every transaction that the live model scores as fraud, with all fields it was scored by."""
    decoded = serving_features(messages.decode_messages(_messages(spark, base_dir), keep=("msg_id", "value")))
    fields = ("msg_id", *WIRE_FIELDS, "fromTo", "HourOfDay")
    scored = stored_model(spark, base_dir, "live_forest").score(decoded, keep=[F.sha2("value", 256).alias("digest"), *fields])
    frauds = scored.where(F.col("fraud_prediction") == 1.0)
    return frauds.groupBy("digest").agg(F.min_by(F.struct(*fields), "msg_id").alias("first")).select("first.*")


def explain_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each feature raised or lowered the probability of every alert."""
    found = explanation.explain(stored_model(spark, base_dir, "live_forest"), fraud_alerts(spark, base_dir), keep=["msg_id"])
    return found.withColumn("contribution", F.round("contribution", 6))


def enrich_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert with the known past of both accounts."""
    alerts = fraud_alerts(spark, base_dir).select("msg_id", "step", "nameOrig", "nameDest", "amount")
    known = history.with_past(alerts, *history.transactions_once(read_table(spark, base_dir, "txn_log")))
    return known.select("msg_id", "nameOrig", "nameDest", "amount", *history.PAST_COUNTS, "last_fraud_step")


def calibrate_stream_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real chances of fraud and expected losses for the scores of the stream, learned from the labelled history."""
    model = stored_model(spark, base_dir, "live_forest")
    chances = calibration.fit_chances(model.score(read_table(spark, base_dir, "txn_log"), keep=["isFraud"]))
    scored = model.score(serving_features(messages.decode_messages(_messages(spark, base_dir))), keep=["msg_id", "amount"])
    return calibration.with_chances(scored, chances).select("msg_id", "fraud_probability", "fraud_chance", "expected_loss")
