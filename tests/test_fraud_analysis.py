"""Judging models, alerts and accounts, against plain Python versions of the results."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import calibration, comparison, daily_drift, explanation, history
from riskweave.operators.forest import Forest, Node
from riskweave.operators.messages import decode_messages
from riskweave.operators.reports import arrival_lag
from riskweave.operators.transactions import add_serving_columns, serving_features
from riskweave.plans import messages, release, sampling
from riskweave.plans.scoring import stored_model
from riskweave.session import new_run_dir
from riskweave.sources import model_versions
from riskweave.sources.tables import read_table
from riskweave.sources.topics import land_messages, read_message_folder_stream
from riskweave.streaming import jobs

# Made-up transactions: copies, an account dealing with itself, missing names, steps and labels.
LOG = [
    (1, 5, "A", "B", 0), (2, 6, "A", "B", 1), (3, 6, "A", "B", 0), (3, 6, "A", "B", 0), (4, 9, "B", "A", 0), (5, 9, "a", "B", 0),
    (6, None, "A", "B", 1), (7, 7, None, "B", 1), (8, 8, "C", "C", 1), (9, 9, "C", None, 0), (10, 10, "D", "E", 0), (11, 11, "A", "B", None),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, "txn_id long, step int, nameOrig string, nameDest string, isFraud int").repartition(3)


def test_account_history_looks_back_only(log):
    once = {r[0]: r for r in LOG}.values()
    want = {}
    for i, step, orig, dest, _ in once:
        past = [r for r in once if step is not None and r[1] is not None and r[1] < step]
        counts = [sum(r[2] == orig for r in past), sum(r[3] == dest for r in past), sum(r[3] == dest and r[4] == 1 for r in past), sum(r[2:4] == (orig, dest) for r in past)]
        lacks = [orig is None, dest is None, dest is None, orig is None or dest is None]
        want[i] = [None if step is None or missing else n for n, missing in zip(counts, lacks)]
    assert {r[0]: list(r)[1:] for r in history.account_history(log).collect()} == want


def test_alerts_keep_accounts_without_a_past(spark, log):
    asked = spark.createDataFrame([(1, 9, "A", "B"), (2, 3, "new", "B"), (3, 20, "new", "C")], "msg_id long, step int, nameOrig string, nameDest string")
    rows = {r["msg_id"]: r for r in history.with_past(asked, log.dropDuplicates(["txn_id"])).collect()}
    got = {i: tuple(r[c] for c in (*history.PAST_COUNTS, "last_fraud_step")) for i, r in rows.items()}
    assert got == {1: (3, 4, 2, 3, 7), 2: (0, 0, 0, 0, None), 3: (0, 1, 1, 0, 8)}


def test_history_is_worked_on_in_parts_of_bounded_size(spark, log, monkeypatch):
    whole = sorted(map(tuple, history.account_history(log).collect()))
    monkeypatch.setattr(history, "_ROWS_PER_PARTITION", 2)
    parts = history.account_history(log)
    assert parts.rdd.getNumPartitions() == len(LOG) // 2 and sorted(map(tuple, parts.collect())) == whole


def test_history_is_added_in_parts_of_bounded_size(spark, log, monkeypatch):
    monkeypatch.setattr(history, "_ROWS_PER_PARTITION", 1)
    asked = spark.createDataFrame([(3, "x"), (3, "y"), (9, "z"), (99, "not in the log")], "txn_id long, note string")
    counts = {r["txn_id"]: tuple(r)[1:] for r in history.account_history(log).collect()}
    added = history.with_account_history(asked, log)
    assert added.rdd.getNumPartitions() == len(LOG)
    assert sorted(map(tuple, added.collect())) == [(3, "x", *counts[3]), (3, "y", *counts[3]), (9, "z", *counts[9])]


def test_redrawn_counts_equal_redrawn_rows(spark):
    rng = np.random.default_rng(3)
    truth = rng.random(400) < 0.2
    rows = np.column_stack([truth, np.where(rng.random(400) < 0.8, truth, ~truth), np.where(rng.random(400) < 0.7, truth, ~truth)]).astype(int)
    table = spark.createDataFrame([tuple(map(int, r)) for r in rows], "y int, good int, poor int")
    got = comparison.compare_detectors(table, "y", ["poor", "good"]).first()

    def f1(part, c):
        return 2 * (part[:, 0] * part[:, c]).sum() / max(1, part[:, 0].sum() + part[:, c].sum())

    drawn = [rows[rng.integers(0, 400, 400)] for _ in range(4000)]
    low, high = np.quantile([f1(d, 2) - f1(d, 1) for d in drawn], [0.025, 0.975])
    assert (got["detector_a"], got["f1_a"], got["f1_b"]) == ("good", pytest.approx(f1(rows, 1)), pytest.approx(f1(rows, 2)))
    assert abs(got["low"] - low) < (high - low) / 10 and abs(got["high"] - high) < (high - low) / 10
    assert got["better"] == ("poor" if low > 0 else "good" if high < 0 else None)
    assert comparison.compare_detectors(table.limit(0), "y", ["poor", "good"]).first()["better"] is None


def test_chances_are_the_closest_rising_function(spark):
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 12, 150) / 20
    labels = (rng.random(150) < scores).astype(int)
    rows = [(float(s), int(y), 10.0) for s, y in zip(scores, labels)] + [(0.3, None, 1.0)]
    table = spark.createDataFrame(rows, "fraud_probability double, isFraud int, amount double")
    blocks = []
    for s in sorted(set(scores)):
        blocks.append([[s], labels[scores == s].sum(), (scores == s).sum()])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    points = [(s, y / n) for members, y, n in blocks for s in members]
    asked = spark.createDataFrame([(p, 0, 2.0) for p in (0.0, 0.125, 0.31, 0.55, 0.9)], table.schema)
    got = calibration.with_chances(asked, calibration.fit_chances(table)).collect()
    for r in got:
        want = np.interp(r["fraud_probability"], *zip(*points))
        assert r["fraud_chance"] == pytest.approx(want) and r["expected_loss"] == pytest.approx(2 * want)
    assert calibration.fit_chances(table.where("isFraud > 1")) is None
    assert calibration.with_chances(asked, None).first()["expected_loss"] is None


def test_contributions_equal_all_orders():
    tests = {0: (0, 0.5), 1: (1, 0.3), 2: (2, None), 4: (0, 0.2), 5: (3, 0.6)}
    children = {0: (1, 2), 1: (3, 4), 2: (5, 6), 4: (7, 8), 5: (9, 10)}
    tree = {i: Node(*children.get(i, (-1, -1)), *tests.get(i, (-1, None)), i / 10, float(i + 1)) for i in range(11)}
    forest, feature_of = Forest((tree,)), [0, 1, 2, 2]

    def expected(node, known, row):
        if node.is_leaf:
            return node.share
        left, right = tree[node.left], tree[node.right]
        if feature_of[node.feature] in known:
            return expected(left if node.threshold is not None and row[node.feature] <= node.threshold else right, known, row)
        return (left.weight * expected(left, known, row) + right.weight * expected(right, known, row)) / (left.weight + right.weight)

    rows = [(0.1, 0.1, 0.0, 0.9), (0.4, 0.9, 0.1, 0.1), (0.9, 0.5, 0.5, 0.5), (math.nan, 0.0, math.nan, math.nan)]
    got = explanation.shapley_values(explanation.leaf_conditions(forest, feature_of), list(np.array(rows).T), 3, 1).T
    for row, contributions in zip(rows, got):
        want = np.zeros(3)
        for order in itertools.permutations(range(3)):
            for k, f in enumerate(order):
                want[f] += (expected(tree[0], order[: k + 1], row) - expected(tree[0], order[:k], row)) / 6
        assert contributions == pytest.approx(want)
    assert explanation.expected_score(forest) == pytest.approx(expected(tree[0], (), rows[0]))


def test_contributions_add_up_to_the_probability(spark, sf_dir):
    model = stored_model(spark, sf_dir, "live_forest")
    alerts = messages.fraud_alerts(spark, sf_dir)
    probability = {r["msg_id"]: r["fraud_probability"] for r in model.score(alerts, keep=["msg_id"]).collect()}
    sums = defaultdict(float)
    for r in explanation.explain(model, alerts, keep=["msg_id"]).collect():
        sums[r["msg_id"]] += r["contribution"]
    start = explanation.expected_score(model.forest)
    assert sums and sums == pytest.approx({i: p - start for i, p in probability.items()})


def test_daily_drift_from_summaries_is_close_and_adds_up(spark, small_dir):
    log = read_table(spark, small_dir, "txn_log")
    whole, parts = new_run_dir(spark, "summaries"), new_run_dir(spark, "summaries")
    daily_drift.summarise_days(log).write.parquet(whole)
    for k in range(2):
        daily_drift.summarise_days(log.where(F.col("txn_id") % 2 == k)).write.mode("append").parquet(parts)
    got, pieced = ({(r["day"], r["feature"]): r for r in daily_drift.daily_drift(spark.read.parquet(p)).collect()} for p in (whole, parts))
    rows = add_serving_columns(log.where("step is not null")).collect()
    for (day, feature), r in got.items():
        sides = ([], [])
        for row in rows:
            d, v = (row["step"] - 1) // 24 + 1, row[feature]
            used = feature in ("type", "fromTo") or (v is not None and not math.isnan(v))
            if used and day - 7 <= d <= day:
                sides[d < day].append(v)
        assert (r["n_day"], r["n_before"]) == tuple(map(len, sides)) == (pieced[day, feature]["n_day"], pieced[day, feature]["n_before"])
        if not all(sides):
            assert r["distance"] is None
            continue
        if feature in ("type", "fromTo"):
            counts = [Counter(s) for s in sides]
            want = sum(abs(counts[0][v] / len(sides[0]) - counts[1][v] / len(sides[1])) for v in {*sides[0], *sides[1]}) / 2
        else:
            points = np.unique(np.array(sides[0] + sides[1], float))
            shares = [np.searchsorted(np.sort(np.array(s, float)), points, "right") / len(s) for s in sides]
            want = np.abs(shares[0] - shares[1]).max()
        assert abs(r["distance"] - want) < 0.004 and abs(pieced[day, feature]["distance"] - want) < 0.004
    assert {f for _, f in got} == {*daily_drift.NUMBERS, "type", "fromTo"}


def test_audit_sample_takes_the_shortest_waits(spark, small_dir):
    strata = defaultdict(dict)
    for r in read_table(spark, small_dir, "txn_log").collect():
        if r["amount"] is not None and 0 < r["amount"] < math.inf:
            u = (int(hashlib.md5(f"audit:42:{r['txn_id']}".encode()).hexdigest()[:8], 16) + 1) / 2**32
            strata[r["type"] and r["type"].strip(" ").upper()][r["txn_id"]] = -math.log(u) / r["amount"]
    want = {(i, kind, k) for kind, waits in strata.items() for k, i in enumerate(sorted(waits, key=lambda i: (waits[i], i))[:20], 1)}
    assert {tuple(r)[:3] for r in sampling.draw_audit_sample(spark, small_dir, size=20).collect()} == want


def test_broken_releases_never_serve(spark):
    root = new_run_dir(spark, "versions")

    def save(path, fail=False):
        spark.range(3).write.parquet(f"{path}/part")
        if fail:
            raise OSError("made-up failure half-way")

    with pytest.raises(OSError):
        model_versions.release(spark, root, "first", lambda p: save(p, fail=True))
    assert model_versions.in_service(spark, root) is None
    one = model_versions.release(spark, root, "one", save)
    two = model_versions.release(spark, root, "two", save)
    with pytest.raises(OSError):
        model_versions.release(spark, root, "three", lambda p: save(p, fail=True))
    assert model_versions.in_service(spark, root) == two
    assert model_versions.roll_back(spark, root) == one == model_versions.in_service(spark, root)
    with pytest.raises(ValueError):
        model_versions.roll_back(spark, root)
    assert spark.read.parquet(f"{two.path}/part").count() == 3


def test_release_drill_serves_whole_models(spark, small_dir):
    rows = release.release_and_roll_back(spark, small_dir).collect()
    assert [r["model"] for r in rows] == ["frozen", "live", "live", "frozen", "live"]
    assert len({tuple(r)[1:] for r in rows}) == 2


def test_recipient_hours_count_once_across_restarts(spark, small_dir):
    log = read_table(spark, small_dir, "wire_messages")
    model = stored_model(spark, small_dir, "live_forest")
    decoded = serving_features(decode_messages(log, keep=("msg_id", "value", "broker_ts")))
    scored = model.score(decoded, keep=["msg_id", "value", "step", "nameDest", "amount", arrival_lag().alias("lag")]).collect()
    want, seen = defaultdict(lambda: [0, 0, 0.0, 0]), set()
    for r in scored:
        cell, value = want[r["step"], r["nameDest"]], bytes(r["value"])
        if r["lag"] > 24:
            cell[3] += 1
        elif value not in seen:
            seen.add(value)
            cell[0] += 1
            cell[1] += r["fraud_prediction"] == 1.0
            cell[2] += r["amount"] if r["fraud_prediction"] == 1.0 else 0.0
    run, cut = new_run_dir(spark, "hours"), sorted(r["msg_id"] for r in scored)[len(scored) // 2]
    for part in (log.where(F.col("msg_id") < cut), log.where(F.col("msg_id") >= cut)):
        land_messages(part, f"{run}/in")
        hours = jobs.recipient_hours(read_message_folder_stream(spark, f"{run}/in"), model, buckets=1)
        jobs.run_available(hours, f"{run}/out", f"{run}/checkpoint")
    got = {(r["step"], r["nameDest"]): list(r)[2:] for r in jobs.read_recipient_hours(spark, f"{run}/out").collect()}
    assert got == {k: [a, b, pytest.approx(c), d] for k, (a, b, c, d) in want.items()}
    assert any(r[3] for r in want.values()) and sum(r[0] for r in want.values()) < len(scored)


def test_history_model_is_judged_on_the_same_rows(spark, sf_dir):
    rows = {r["model"]: r for r in release.train_with_account_history(spark, sf_dir).collect()}
    assert set(rows) == {"plain", "history"} and rows["plain"]["n_scored"] == rows["history"]["n_scored"] > 0
    assert rows["history"]["chosen"] == (rows["history"]["f1"] > rows["plain"]["f1"]) != rows["plain"]["chosen"]
    assert min(r[m] for r in rows.values() for m in ("f1", "accuracy")) >= 0.8
