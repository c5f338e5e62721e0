"""Message topics: Kafka when the connector is on the classpath, and a folder
of landed messages as a stand-in with the same ``value`` column.

Only ``value`` is read from the input topic and only ``value`` is written to
the output topic. The Kafka source and sink need the
``spark-sql-kafka-0-10`` package matching the Spark version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskweave.schemas import MESSAGE_SCHEMA


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **extra: str) -> dict:
    """Options of the Kafka stream source. ``startingOffsets`` applies to the
    first start only; a restart resumes from the checkpoint."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting_offsets}
    opts.update(extra)
    return opts


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    opts.update(extra)
    return opts


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> DataFrame:
    """The input topic as a stream of (msg_key, value, partition_no, msg_offset, broker_ts)."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topic, starting_offsets, **extra)).load()
    return raw.select(
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("topic"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
    )


def kafka_writer(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, **extra: str) -> DataStreamWriter:
    """A stream writer to the output topic: ``value`` only, no key."""
    return (
        df.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .options(**kafka_sink_options(bootstrap_servers, topic, **extra))
        .option("checkpointLocation", checkpoint)
    )


def publish_to_kafka(df: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Publish a table's ``value`` column (and ``key`` when present) to a topic in one batch."""
    cols = [c for c in ("key", "value") if c in df.columns]
    df.select(*cols).write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic, **extra)).save()


def read_message_folder_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, **extra: str
) -> DataFrame:
    """Landed messages (Parquet with the message schema) as a stream.

    The folder stand-in for a topic: files that appear in it are new
    messages. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**extra)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_messages(df: DataFrame, path: str) -> None:
    """Append messages to a landing folder (one new set of files per call)."""
    df.write.mode("append").parquet(path)
