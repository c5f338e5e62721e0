"""Streams give the batch result, across micro-batches and restarts."""

from pyspark.sql import functions as F

from riskweave.operators.messages import decode_messages
from riskweave.plans.messages import scored_messages
from riskweave.plans.scoring import stored_model
from riskweave.plans.streams import score_transaction_stream, stream_quarantine
from riskweave.schemas import WIRE_FIELDS
from riskweave.session import new_run_dir
from riskweave.sources.tables import read_table
from riskweave.sources.topics import land_messages, read_message_folder_stream
from riskweave.streaming import jobs


def test_stream_scores_equal_batch_scores(spark, sf_dir):
    stream = score_transaction_stream(spark, sf_dir)
    batch = scored_messages(spark, sf_dir).select(*jobs.SCORED_COLUMNS)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_restart_reads_only_new_messages(spark, sf_dir):
    log = read_table(spark, sf_dir, "wire_messages")
    model = stored_model(spark, sf_dir)
    run = new_run_dir(spark, "restart-test")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    mid = log.approxQuantile("msg_id", [0.5], 0.0)[0]
    land_messages(log.where(F.col("msg_id") < mid), landing)
    jobs.run_available(jobs.score_stream(read_message_folder_stream(spark, landing), model), out, ckpt)
    first = spark.read.parquet(out).count()
    land_messages(log.where(F.col("msg_id") >= mid), landing)
    jobs.run_available(jobs.score_stream(read_message_folder_stream(spark, landing), model), out, ckpt)
    both = spark.read.parquet(out)
    batch = scored_messages(spark, sf_dir).select(*jobs.SCORED_COLUMNS)
    assert 0 < first < both.count()
    assert both.count() == batch.count()
    assert both.groupBy("msg_id").count().where("count > 1").count() == 0
    assert both.exceptAll(batch).count() == 0


def test_latest_position_skips_landed_messages(spark, sf_dir):
    log = read_table(spark, sf_dir, "wire_messages")
    run = new_run_dir(spark, "latest-test")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    cut = log.approxQuantile("msg_id", [0.3], 0.0)[0]
    land_messages(log.where(F.col("msg_id") <= cut), landing)

    def once():
        stream = jobs.from_position(read_message_folder_stream(spark, landing), spark.read.parquet(landing), ckpt + "-pos")
        jobs.run_available(jobs.decoded_stream(stream), out, ckpt)

    once()
    land_messages(log.where(F.col("msg_id") > cut), landing)
    once()
    got = spark.read.parquet(out)
    assert got.where(F.col("msg_id") <= cut).count() == 0
    assert got.count() == log.where(F.col("msg_id") > cut).count()


def test_stream_decode_in_several_batches(spark, sf_dir):
    log = read_table(spark, sf_dir, "wire_messages")
    run = new_run_dir(spark, "batches-test")
    landing = f"{run}/landing"
    for k in range(4):
        land_messages(log.where(F.col("msg_id") % 4 == k).coalesce(1), landing)
    q = jobs.start(
        jobs.decoded_stream(read_message_folder_stream(spark, landing, max_files_per_trigger=1)),
        f"{run}/out",
        f"{run}/ckpt",
        available_now=True,
    )
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = spark.read.parquet(f"{run}/out").select("msg_id", *WIRE_FIELDS)
    want = decode_messages(log).select("msg_id", *WIRE_FIELDS)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_quarantine_stream_lists_raw_bytes(spark, sf_dir):
    q = stream_quarantine(spark, sf_dir)
    log = read_table(spark, sf_dir, "wire_messages").select("msg_id", F.col("value").alias("raw"))
    joined = q.join(log, "msg_id")
    assert joined.where(~F.col("value").eqNullSafe(F.col("raw"))).count() == 0
    assert set(r["reason"] for r in q.select("reason").distinct().collect()) <= {"undecodable", "no_from_to", "bad_number"}


def test_kafka_options_follow_the_job_settings():
    from riskweave.sources.topics import kafka_sink_options, kafka_source_options

    src = kafka_source_options("broker:9092", "raw", "latest")
    assert src == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "raw", "startingOffsets": "latest"}
    assert kafka_sink_options("broker:9092", "scored") == {"kafka.bootstrap.servers": "broker:9092", "topic": "scored"}


def test_output_records_carry_value_only(spark, sf_dir):
    from riskweave.plans.streams import message_stream

    scored = jobs.score_stream(message_stream(spark, sf_dir), stored_model(spark, sf_dir), keep=("partition_no", "msg_offset"))
    assert jobs.output_records(scored, keep=()).columns == ["value"]
