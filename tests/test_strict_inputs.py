"""Inputs that look acceptable to a lenient reader, and plans that must stay lazy."""

import pytest
from pyspark.sql import functions as F

from riskweave.functions.json_codec import decode_object
from riskweave.schemas import LABELLED_SCHEMA, WIRE_SCHEMA
from riskweave.sources import labelled_csv, topics
from riskweave.streaming import jobs
from riskweave.operators import reports

# Deliberately broken lines, made up for the tests.
LINES = {
    '{"step":1}': None, '{"step":1},{"b":2}] garbage }': "invalid", "{'step':1}": "invalid", "42,1]": "invalid", "42,0] junk": "invalid",
    "'x'": "invalid", "42": "not_object", '"x"': "not_object", '[{"step":1}]': "not_object", "null": "not_object", "": "blank", "NaN": "invalid",
}


@pytest.mark.parametrize("value", ['"Infinity"', '"NaN"', '"-INF"', '"12.5"'])
def test_quoted_numbers_are_null_alone(spark, value):
    frame = spark.createDataFrame([(f'{{"step":3, "amount" : {value}}}',)], "line string")
    row = frame.select(decode_object("line", WIRE_SCHEMA).alias("d")).first()["d"]
    assert (row["step"], row["amount"]) == (3, None)


def history(spark, **columns):
    values = {f.name: None for f in LABELLED_SCHEMA.fields} | {"txn_id": 1, "isFraud": 1}
    rows = [tuple((values | dict(zip(columns, row))).values()) for row in zip(*columns.values())]
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    rows = history(spark, txn_id=[1, 2, 3], type=["", None, " padded "])
    labelled_csv.write_labelled_csv(rows, str(tmp_path / "csv"))
    got = labelled_csv.read_labelled_csv(spark, str(tmp_path / "csv"))
    assert sorted((r["txn_id"], r["type"], r["amount"]) for r in got.collect()) == [(1, "", None), (2, None, None), (3, " padded ", None)]
    with pytest.raises(Exception, match="line break"):
        labelled_csv.write_labelled_csv(history(spark, type=["a\nb"]), str(tmp_path / "broken"))


def test_unknown_accounts_have_no_velocity_and_no_rank(spark):
    rows = history(spark, nameOrig=[None] * 20 + ["C1", "C1", "C2"], step=[1] * 22 + [None], nameDest=[None] * 20 + ["M1", "M1", "M2"])
    bands = {r["velocity_band"]: r["n"] for r in reports.velocity_fraud_rate(rows).collect()}
    assert bands == {None: 21, 2: 2}
    assert [r["nameOrig"] for r in reports.sender_velocity(rows).collect()] == ["C1"]
    assert [r["nameDest"] for r in reports.top_fraud_recipients(rows).collect()] == ["M1", "M2"]


def test_decoding_a_deduplicated_table_starts_no_job(spark):
    from riskweave.functions.json_codec import decode_column

    lines = spark.createDataFrame([('{"step":1}',)] * 3, "line string").dropDuplicates()
    spark.sparkContext.setJobGroup("building", "plans only")
    decode_column(lines, F.col("line"), WIRE_SCHEMA, [])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_connector_options_reach_source_and_sink(monkeypatch):
    seen = {}

    class Writer:
        def start(self):
            return "query"

    monkeypatch.setattr(topics, "read_kafka_stream", lambda *a, **options: seen.update(source=options))
    monkeypatch.setattr(topics, "kafka_writer", lambda *a, **options: seen.update(sink=options) or Writer())
    monkeypatch.setattr(jobs, "score_stream", lambda *a, **k: None)
    monkeypatch.setattr(jobs, "output_records", lambda *a, **k: None)
    jobs.start_kafka_scoring(None, None, "b", "in", "out", "c", source_options={"maxOffsetsPerTrigger": "10"}, sink_options={"kafka.acks": "all"})
    assert seen == {"source": {"maxOffsetsPerTrigger": "10"}, "sink": {"kafka.acks": "all"}}
