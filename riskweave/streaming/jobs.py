"""Streaming jobs built from the same DataFrame functions as the batch jobs.

Every job but the alerts and the recipients' hours is stateless and append-only:
each message is decoded and scored on its own, so the plans are narrow (no shuffle, no state store) and a
micro-batch scales with the partitions of the source. Progress lives in a
checkpoint per sink; a restart resumes after the last committed batch, and
a file sink commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskweave.operators import model as trained
from riskweave.operators.forest import FrozenModel
from riskweave.operators.messages import decode_messages, encode_predictions, with_drop_reason
from riskweave.operators.reports import HOUR_MICROS, MONTH_START_MICROS, arrival_lag
from riskweave.operators.transactions import add_serving_columns, serving_features

SCORED_COLUMNS = ("msg_id", "type", "amount", "fraud_prediction", "fraud_probability")


def decoded_stream(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Decode the ``value`` bytes of a message stream into the wire fields."""
    return decode_messages(messages, keep=keep)


def serving_stream(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Decoded messages with serving features; unknown sender-recipient kinds dropped."""
    return serving_features(decoded_stream(messages, keep))


def score_stream(
    messages: DataFrame,
    model: FrozenModel | PipelineModel,
    keep: Sequence[str] = ("msg_id",),
    fields: Sequence[str] = ("type", "amount"),
) -> DataFrame:
    """Decode, derive serving features and score: one row per scorable message
    with ``keep``, the decoded ``fields``, fraud_prediction and fraud_probability."""
    features = serving_stream(messages, keep)
    if isinstance(model, FrozenModel):
        scored = model.score(features, keep=[*keep, *fields])
    else:
        scored = trained.score(model, features)
    return scored.select(*keep, *fields, "fraud_prediction", "fraud_probability")


def output_records(scored: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """The output topic's values: JSON of type, amount, prediction and probability."""
    return encode_predictions(scored, keep=keep)


def quarantine_stream(messages: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Messages the scoring job cannot score, with the reason and the raw bytes."""
    decoded = decode_messages(messages, keep=[*keep, "value"])
    classified = with_drop_reason(add_serving_columns(decoded))
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason", "value")


def start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
    query_name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start an append-mode query into a file sink. With ``available_now`` it
    processes what is there (in as many batches as the source limits allow)
    and stops; otherwise it runs until stopped."""
    writer = df.writeStream.format(fmt).outputMode("append").options(**(options or {})).option("checkpointLocation", checkpoint).option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Process everything currently available, then stop; raises on failure."""
    query = start(df, path, checkpoint, fmt=fmt, available_now=True, options=options)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


ALERT_FIELDS = ("nameOrig", "nameDest", "type", "amount")


def start_alerts(messages: DataFrame, model: FrozenModel | PipelineModel, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Raise one alert per transaction scored as fraud, however often it is re-sent.

    Messages with the same bytes are one transaction; the first to arrive
    (smallest ``msg_id``) raises the alert. The state store remembers a digest
    of every transaction that did, so a batch costs what its own frauds cost,
    however many alerts there are already, and a restart forgets none. Read the
    alerts with :func:`read_alerts`.
    """
    hashed = messages.withColumn("digest", F.sha2("value", 256))
    scored = score_stream(hashed, model, keep=("msg_id", "digest"), fields=ALERT_FIELDS)
    frauds = scored.where(F.col("fraud_prediction") == 1.0).drop("fraud_prediction")
    columns = ["msg_id", *ALERT_FIELDS, "fraud_probability"]

    def raise_once(key: tuple, copies: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = min((c.nsmallest(1, "msg_id") for c in copies), key=lambda c: c["msg_id"].iloc[0])
        if not state.exists:
            state.update((int(first["msg_id"].iloc[0]),))
            yield first[columns]

    alerts = frauds.groupBy("digest").applyInPandasWithState(
        raise_once, frauds.select(*columns).schema, "msg_id long", "append", GroupStateTimeout.NoTimeout
    )
    return start(alerts, path, checkpoint, available_now=available_now)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that :func:`start_alerts` has raised below ``path``."""
    return spark.read.parquet(path).select("msg_id", *ALERT_FIELDS, "fraud_probability")


HOUR_MS = HOUR_MICROS // 1000
_HOUR_COUNTS = "step int, nameDest string, n_messages long, n_fraud long, fraud_amount double, n_too_late long"


def recipient_hours(
    messages: DataFrame, model: FrozenModel | PipelineModel, max_lag: int = 24, buckets: int = 4, disorder: str = "24 hours"
) -> DataFrame:
    """New messages and predicted frauds per hour and recipient, batch by batch.

    A message belongs to the hour of its ``step``. It is too late if it arrives
    more than ``max_lag`` hours after it; other messages with the same bytes
    count once. An hour's state, the digests of its messages, is dropped once
    arrival times have passed its limit by ``disorder``, the most by which
    messages may come out of order. Only arrival times move that clock, so a
    message from the future makes no other one late. An hour's messages are
    dealt over ``buckets`` states by digest, whoever receives them. Sum the rows
    with :func:`read_recipient_hours`.
    """
    dated = messages.withWatermark("broker_ts", disorder).withColumn("digest", F.md5("value"))
    scored = score_stream(dated, model, keep=("broker_ts", "digest"), fields=("step", "nameDest", "amount"))
    too_late = (arrival_lag() > max_lag).alias("too_late")
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")

    def count_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows, step = pd.concat(list(batches)), key[1]
        if not key[0]:
            # Digests are 32 characters long each.
            (known,) = state.get if state.exists else ("",)
            seen = {known[i : i + 32] for i in range(0, len(known), 32)}
            rows = rows.drop_duplicates("digest")
            rows = rows[~rows["digest"].isin(seen)]
            state.update((known + "".join(rows["digest"]),))
            closes = MONTH_START_MICROS // 1000 + (int(step) + max_lag) * HOUR_MS
            state.setTimeoutTimestamp(max(closes, state.getCurrentWatermarkMs() + 1))
        if len(rows):
            fraud = rows["fraud_prediction"] == 1.0
            counted = pd.DataFrame({"nameDest": rows["nameDest"], "n": 1, "n_fraud": fraud.astype(int), "fraud_amount": rows["amount"].where(fraud, 0.0)})
            found = counted.groupby("nameDest", as_index=False).sum()
            n = found.pop("n")
            if key[0]:
                found = found.assign(n_fraud=0, fraud_amount=0.0)
            yield found.assign(step=step, n_messages=0 if key[0] else n, n_too_late=n if key[0] else 0)[_COUNTED]

    grouped = scored.select("*", too_late, bucket).groupBy("too_late", "step", "bucket")
    return grouped.applyInPandasWithState(count_new, _HOUR_COUNTS, "digests string", "append", GroupStateTimeout.EventTimeTimeout)


_COUNTED = [field.split()[0] for field in _HOUR_COUNTS.split(", ")]


def read_recipient_hours(spark: SparkSession, path: str) -> DataFrame:
    """One row per hour and recipient from the rows of :func:`recipient_hours` written below ``path``."""
    return spark.read.parquet(path).groupBy("step", "nameDest").agg(*(F.sum(c).alias(c) for c in _COUNTED[2:]))


def start_offsets(messages: DataFrame) -> DataFrame:
    """Latest offset per topic partition: one row per partition."""
    return messages.groupBy("partition_no").agg(F.max("msg_offset").alias("start_after"))


def from_position(
    stream: DataFrame, landed: DataFrame, state_dir: str, starting: str = "latest"
) -> DataFrame:
    """Apply a start position to a message-folder stream, as a topic source does.

    ``earliest`` reads everything. ``latest`` skips the messages already
    landed at the first start: their last offset per partition is recorded
    once in ``state_dir`` (next to the query's checkpoint), and later
    restarts reuse that record, so after the first start the checkpoint
    alone decides what is read. The record has one row per topic partition
    and becomes a filter that the scan applies itself.
    """
    if starting == "earliest":
        return stream
    if starting != "latest":
        raise ValueError(f"unknown start position {starting!r}")
    spark = stream.sparkSession
    marker = f"{state_dir}/start_offsets"
    try:
        offsets = spark.read.parquet(marker)
    except AnalysisException:
        start_offsets(landed).write.mode("errorifexists").parquet(marker)
        offsets = spark.read.parquet(marker)
    for r in offsets.where(F.col("start_after").isNotNull()).collect():
        stream = stream.where(~F.col("partition_no").eqNullSafe(F.lit(r["partition_no"])) | (F.col("msg_offset") > r["start_after"]))
    return stream


def start_kafka_scoring(
    spark,
    model: FrozenModel | PipelineModel,
    bootstrap_servers: str,
    input_topic: str,
    output_topic: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    starting_offsets: str = "latest",
    source_options: dict[str, str] | None = None,
    sink_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """The scoring job on a broker: input topic in, one JSON value per
    scorable message out, running until stopped.

    The model is loaded by the caller once, before the start. With
    ``quarantine_path`` a second query on the same source writes the
    unscorable messages, with reason and raw bytes, under its own checkpoint.
    ``starting_offsets`` applies to the first start only. The two option
    dictionaries go to the connector as they are, such as security settings or
    ``maxOffsetsPerTrigger``, which bounds a batch when starting at earliest.
    """
    from riskweave.sources.topics import kafka_writer, read_kafka_stream

    messages = read_kafka_stream(spark, bootstrap_servers, input_topic, starting_offsets, **(source_options or {}))
    position = ("partition_no", "msg_offset")
    records = output_records(score_stream(messages, model, keep=position), keep=())
    queries = [kafka_writer(records, bootstrap_servers, output_topic, f"{checkpoint}/scored", **(sink_options or {})).start()]
    if quarantine_path:
        side = quarantine_stream(messages, keep=position)
        queries.append(start(side, quarantine_path, f"{checkpoint}/quarantine"))
    return queries
