"""Streaming jobs run over the stored message log and exported lines.

Each function reads its table as a file stream, runs the job until the
available input is processed (``availableNow``), with a checkpoint and a
file sink in a fresh folder below the shared work folder, and returns the
sink's contents. A deployment runs the same jobs on Kafka with
``sources.topics`` and a trigger that runs until stopped.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import model as forest_model
from riskweave.plans.replay import replay_messages, replay_to_folder
from riskweave.plans.scoring import stored_model
from riskweave.plans.training import train
from riskweave.functions.json_codec import record_to_json
from riskweave.schemas import MESSAGE_SCHEMA, OUTPUT_FIELDS, WIRE_FIELDS
from riskweave.session import new_run_dir
from riskweave.sources.tables import read_table, table_stream_path
from riskweave.sources.topics import read_message_folder_stream
from riskweave.streaming import jobs
from riskweave.operators.forest import FrozenModel


log = logging.getLogger(__name__)


def message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored message log as a stream source."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(table_stream_path(base_dir, "wire_messages"))


def line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported lines as a stream source."""
    schema = read_table(spark, base_dir, "replay_lines").schema
    return spark.readStream.schema(schema).parquet(table_stream_path(base_dir, "replay_lines"))


def _run(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    jobs.run_available(df, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def scored_with_values(messages: DataFrame, model: FrozenModel | PipelineModel) -> DataFrame:
    """Scored messages plus ``value``, the JSON record the output topic carries."""
    scored = jobs.score_stream(messages, model)
    return scored.withColumn("value", record_to_json(*OUTPUT_FIELDS, doubles=("amount",)))


def stream_decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded wire fields of every message, from the message stream."""
    return _run(spark, jobs.decoded_stream(message_stream(spark, base_dir)), "decode").select("msg_id", *WIRE_FIELDS)


def stream_serving_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving features of the decoded stream; unknown sender-recipient kinds dropped."""
    df = jobs.serving_stream(message_stream(spark, base_dir)).select(
        "msg_id", "step", "type", "amount", "fromTo", "HourOfDay"
    )
    return _run(spark, df, "serving")


def score_transaction_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring job with the stored model: one prediction per scorable message.

    The model is loaded once before the stream starts; each record is also
    written as its JSON output value.
    """
    model = stored_model(spark, base_dir)
    out = _run(spark, scored_with_values(message_stream(spark, base_dir), model), "score")
    return out.select(*jobs.SCORED_COLUMNS)


def stream_encode_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The output topic's values for every scorable message."""
    model = stored_model(spark, base_dir)
    scored = jobs.score_stream(message_stream(spark, base_dir), model)
    return _run(spark, jobs.output_records(scored), "encode")


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscorable messages routed to a side sink with their raw bytes and reason.

    The scored output and the quarantine run as two queries on one source,
    each with its own checkpoint.
    """
    model = stored_model(spark, base_dir)
    run = new_run_dir(spark, "quarantine")
    scored = scored_with_values(message_stream(spark, base_dir), model)
    side = jobs.quarantine_stream(message_stream(spark, base_dir))
    q1 = jobs.start(scored, f"{run}/scored", f"{run}/checkpoint-scored", available_now=True)
    q2 = jobs.start(side, f"{run}/quarantine", f"{run}/checkpoint-quarantine", available_now=True)
    for q in (q1, q2):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return spark.read.parquet(f"{run}/quarantine").select("msg_id", "reason", "value")


def score_stream_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring job with a model the training job fitted and saved.

    The model is fitted on the labelled history, saved, and loaded once
    before the stream starts.
    """
    run = train(spark, read_table(spark, base_dir, "txn_log"))
    path = f"{new_run_dir(spark, 'trained')}/model"
    forest_model.save(run.model, path)
    model = forest_model.load(path)
    out = _run(spark, scored_with_values(message_stream(spark, base_dir), model), "score-trained")
    return out.select(*jobs.SCORED_COLUMNS)


def stream_recipient_hours(spark: SparkSession, base_dir: str, max_lag: int = 24) -> DataFrame:
    """Per hour and recipient: messages, predicted frauds and messages too late to count."""
    run = new_run_dir(spark, "recipient-hours")
    hours = jobs.recipient_hours(message_stream(spark, base_dir), stored_model(spark, base_dir, "live_forest"), max_lag)
    jobs.run_available(hours, f"{run}/out", f"{run}/checkpoint")
    return jobs.read_recipient_hours(spark, f"{run}/out")


def stream_replay_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish exported lines as messages as they arrive; bad lines are skipped."""
    return _run(spark, replay_messages(line_stream(spark, base_dir)), "replay").select("line_id", "value")


def replay_and_score(
    spark: SparkSession,
    base_dir: str,
    starting: str = "earliest",
    max_messages_per_batch: int | None = None,
    source_options: dict[str, str] | None = None,
    sink_options: dict[str, str] | None = None,
) -> DataFrame:
    """The whole demonstration: publish the exported lines to an input topic,
    score that topic with the live model, write JSON records to the output topic.

    Both topics are message folders. Lines that are not one JSON object never
    reach the input; their number is logged. With ``max_messages_per_batch``
    the topic is written in files of that many messages, and a batch takes one.
    """
    run = new_run_dir(spark, "replay-and-score")
    numbered = read_table(spark, base_dir, "replay_lines").withColumns(
        {"partition_no": F.spark_partition_id(), "msg_offset": F.monotonically_increasing_id()}
    )
    replayed = replay_to_folder(numbered, f"{run}/input", keep=("partition_no", "msg_offset"), max_messages_per_file=max_messages_per_batch or 0)
    log.info("published the accepted lines and skipped %d", replayed.skipped)
    topic = read_message_folder_stream(spark, f"{run}/input", 1 if max_messages_per_batch else None, **(source_options or {}))
    messages = jobs.from_position(topic, replayed.published, f"{run}/position", starting)
    scored = scored_with_values(messages, stored_model(spark, base_dir, "live_forest"))
    jobs.run_available(scored.select("value", *OUTPUT_FIELDS), f"{run}/output", f"{run}/checkpoint", options=sink_options)
    return spark.read.parquet(f"{run}/output").select(*OUTPUT_FIELDS)
