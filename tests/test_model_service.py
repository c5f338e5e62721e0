"""Jobs around the model in service, against plain Python versions of their results."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.operators import metrics, reports
from riskweave.operators.drift import feature_drift
from riskweave.operators.messages import decode_messages
from riskweave.operators.transactions import add_serving_columns, serving_features
from riskweave.plans import release, streams
from riskweave.plans.scoring import stored_model
from riskweave.schemas import CATEGORICAL_FEATURES, LABELLED_SCHEMA, NUMERIC_FEATURES
from riskweave.session import new_run_dir
from riskweave.sources.daily_history import load_daily_history
from riskweave.sources.tables import read_table
from riskweave.sources.topics import land_messages, read_message_folder_stream
from riskweave.streaming import jobs


@pytest.mark.parametrize(
    "rows",
    [
        [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0), (0.95, None), (0.1, 0)],
        [(0.3000001, 1), (0.3000002, 0), (0.2, 1)],
        [(0.5, 0), (0.2, 0)],
        [(0.5, 1)],
        [],
    ],
)
def test_best_threshold_equals_trying_every_one(spark, rows):
    got = metrics.best_threshold(spark.createDataFrame(rows, "p double, y int"), "y", "p").first()
    known = [(round(p, 6), y) for p, y in rows if y is not None]
    frauds, others = [p for p, y in known if y], [p for p, y in known if not y]
    assert (got["n"], got["n_fraud"]) == (len(known), len(frauds))
    if frauds and others:
        assert got["auc"] == pytest.approx(sum((f > o) + (f == o) / 2 for f in frauds for o in others) / len(frauds) / len(others))
    else:
        assert got["auc"] is None
    if not frauds:
        assert list(got)[3:] == [None] * 5
        return
    tried = []
    for t in {p for p, _ in known}:
        flagged, caught = sum(p >= t for p, _ in known), sum(p >= t for p in frauds)
        tried.append((2 * caught / (flagged + len(frauds)), t, flagged, caught / flagged, caught / len(frauds)))
    f1, *rest = max(tried)
    assert list(got)[3:] == pytest.approx([*rest, f1])


def test_drift_equals_comparing_all_values(spark):
    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    schema = ", ".join(f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in names)

    def rows(seed, n):
        odd = [None, math.nan, math.inf, -1.0, 0.0]
        return [
            tuple(odd[(i + j) % 5] if (i * seed + j) % 3 == 0 else float((i * i * seed + j) % 17) for j in range(7))
            + (["A", "a", " A", None][(i * seed) % 4], None if i % seed else "CC")
            for i in range(n)
        ]

    history, stream = rows(2, 60), rows(5, 41)
    got = {r["feature"]: r for r in feature_drift(spark.createDataFrame(history, schema), spark.createDataFrame(stream, schema)).collect()}
    assert set(got) == set(names)
    for j, name in enumerate(names):
        h, s = [r[j] for r in history], [r[j] for r in stream]
        if name in CATEGORICAL_FEATURES:
            want = sum(abs(h.count(v) / len(h) - s.count(v) / len(s)) for v in {*h, *s}) / 2
        else:
            h, s = ([v for v in side if v is not None and not math.isnan(v)] for side in (h, s))
            want = max(abs(sum(v <= x for v in h) / len(h) - sum(v <= x for v in s) / len(s)) for x in {*h, *s})
        assert (got[name]["n_history"], got[name]["n_stream"]) == (len(h), len(s))
        assert got[name]["distance"] == pytest.approx(want)


def test_drift_without_a_stream_is_unknown(spark, small_dir):
    history = add_serving_columns(read_table(spark, small_dir, "txn_log"))
    assert {(r["n_stream"], r["distance"]) for r in feature_drift(history, history.limit(0)).collect()} == {(0, None)}


def test_daily_history_does_not_depend_on_how_it_is_loaded(spark, small_dir):
    log = read_table(spark, small_dir, "txn_log")
    at_once, in_pieces = new_run_dir(spark, "history"), new_run_dir(spark, "history")
    whole = load_daily_history(log, at_once)

    def files():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(at_once) for f in names if f.endswith(".parquet"))

    first = files()
    load_daily_history(log, at_once)
    assert files() == first
    for remainder in (2, 0, 1):
        # Neighbouring pieces overlap, so copies of a transaction fall in both.
        pieces = load_daily_history(log.where(F.col("txn_id") % 3 >= remainder), in_pieces)
    key = lambda df: Counter(map(repr, df.collect()))
    assert key(whole) == key(pieces)
    assert whole.count() == log.select("txn_id").distinct().count()
    assert key(whole.drop("day")) == key(log.select(*LABELLED_SCHEMA.fieldNames()).dropDuplicates(["txn_id"]))
    assert whole.where("not (day <=> cast(floor((step - 1) / 24) + 1 as int))").count() == 0


def test_top_recipients_of_each_day(spark):
    rows = [(d, name, float((d + i) % 3 > 0)) for d in (1, 2) for i, name in enumerate("ABCDEab" * 5 + "AAB")]
    scored = spark.createDataFrame(rows, "d int, nameDest string, fraud_prediction double").withColumn("broker_ts", F.timestamp_seconds(F.col("d") * 86400))
    got = [tuple(r)[1:] + (r["day"].day - 1,) for r in reports.predicted_fraud_recipients(scored, k=4).orderBy("day", "rank").collect()]
    want = []
    for d in (1, 2):
        counts = Counter(name for day, name, p in rows if day == d and p == 1.0)
        total = so_far = 0
        total = sum(counts.values())
        for rank, (name, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:4], 1):
            so_far += n
            want.append((rank, name, n, n / total, so_far / total, d))
    assert got == want


def test_resent_messages_raise_one_alert_across_restarts(spark, small_dir):
    log = read_table(spark, small_dir, "wire_messages")
    model = stored_model(spark, small_dir, "live_forest")
    scored = model.score(serving_features(decode_messages(log, keep=("msg_id", "value"))), keep=["msg_id", "value"])
    first = defaultdict(list)
    for r in scored.where("fraud_prediction = 1").collect():
        first[bytes(r["value"])].append(r["msg_id"])
    want = sorted(min(ids) for ids in first.values())
    assert want
    # The whole log arrives again at the end, as after a resend of everything.
    again = log.withColumn("msg_id", F.col("msg_id") + 10**9)
    run = new_run_dir(spark, "alerts")
    middle = want[len(want) // 2]
    for part in (log.where(F.col("msg_id") < middle), log.where(F.col("msg_id") >= middle), again):
        land_messages(part, f"{run}/in")
        query = jobs.start_alerts(read_message_folder_stream(spark, f"{run}/in"), model, f"{run}/out", f"{run}/ck", available_now=True)
        query.awaitTermination()
    assert sorted(r["msg_id"] for r in jobs.read_alerts(spark, f"{run}/out").collect()) == want


def test_release_only_of_a_better_model(spark, sf_dir):
    path = new_run_dir(spark, "release")
    rows = {r["model"]: r for r in release.retrain_and_release(spark, sf_dir, path).collect()}
    assert rows["new"]["n_scored"] == rows["live"]["n_scored"] > 0
    assert rows["new"]["released"] == (rows["new"]["f1"] > rows["live"]["f1"]) != rows["live"]["released"]
    assert os.path.exists(path) == rows["new"]["released"]
    assert min(r[m] for r in rows.values() for m in ("f1", "accuracy")) >= 0.8


def test_depth_is_chosen_by_f1(spark, sf_dir):
    path = new_run_dir(spark, "depth")
    rows = release.tune_forest_depth(spark, sf_dir, path, depths=(2, 4)).collect()
    assert [r["max_depth"] for r in rows if r["chosen"]] == [max(rows, key=lambda r: (r["f1"], -r["max_depth"]))["max_depth"]]
    assert len({r["n_scored"] for r in rows}) == 1 and min(r["f1"] for r in rows) >= 0.8
    assert os.path.exists(path)


def test_backtest_covers_every_week_but_the_first(spark, small_dir):
    txn = read_table(spark, small_dir, "txn_log").where("isFraud in (0, 1) and step is not null")
    weeks = sorted(r[0] for r in txn.selectExpr("cast(floor((step - 1) / 168) + 1 as int)").distinct().collect())
    rows = release.backtest_by_week(spark, small_dir).collect()
    assert [r["week"] for r in rows] == weeks[1:]
    assert all(a["n_train"] <= b["n_train"] for a, b in zip(rows, rows[1:]))
