"""Laws of the jobs that have no exact SQL statement."""

import json
import math

import pytest
from pyspark.sql import functions as F

from riskweave.operators import model as forest_model
from riskweave.plans import messages, sampling, training
from riskweave.schemas import WIRE_FIELDS
from riskweave.session import new_run_dir
from riskweave.sources.labelled_csv import read_labelled_csv
from riskweave.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    return training.train(spark, read_table(spark, sf_dir, "txn_log"))


def test_training_quality_and_split(trained):
    m = training.evaluate(trained).first()
    assert m["n_train"] + m["n_test"] == trained.split.count()
    assert m["f1"] >= 0.80 and m["accuracy"] >= 0.80
    assert trained.train.join(trained.test, "txn_id").count() == 0


def test_forest_export_laws(spark, trained):
    nodes = forest_model.forest_node_table(spark, trained.model, new_run_dir(spark, "forest-test"))
    rows = nodes.collect()
    assert len({r["tree_id"] for r in rows}) == 100
    by = {(r["tree_id"], r["node_id"]): r for r in rows}
    width = len(trained.model.stages[-1].featureImportances)
    for r in rows:
        if r["left_child"] >= 0:
            left, right = by[(r["tree_id"], r["left_child"])], by[(r["tree_id"], r["right_child"])]
            for k in range(2):
                assert abs(r["impurity_stats"][k] - left["impurity_stats"][k] - right["impurity_stats"][k]) < 1e-9
            assert 0 <= r["feature_index"] < width
        heavier = 1.0 if r["impurity_stats"][1] > r["impurity_stats"][0] else 0.0
        assert r["prediction"] == heavier or r["impurity_stats"][0] == r["impurity_stats"][1]


def test_saved_model_scores_identically(spark, sf_dir, trained):
    path = new_run_dir(spark, "model-test") + "/model"
    forest_model.save(trained.model, path)
    forest_model.save(trained.model, path)
    reloaded = forest_model.load(path)
    rows = read_table(spark, sf_dir, "txn_log").limit(2000)
    from riskweave.operators.transactions import training_features

    a = forest_model.score(trained.model, training_features(rows)).select("txn_id", "fraud_probability").collect()
    b = forest_model.score(reloaded, training_features(rows)).select("txn_id", "fraud_probability").collect()
    assert sorted(a) == sorted(b)
    for r in a:
        assert 0.0 <= r["fraud_probability"] <= 1.0


def test_single_class_is_refused(spark):
    # Made-up history with no fraud rows at all.
    df = spark.createDataFrame(
        [(i, 1, "TRANSFER", 1.0, "C1", 1.0, 0.0, "C2", 0.0, 1.0, 0, 0) for i in range(20)],
        "txn_id long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int",
    )
    with pytest.raises(ValueError):
        training.train(spark, df)


def test_quarantine_plus_scored_is_everything(spark, sf_dir):
    dropped = messages.unscorable_messages(spark, sf_dir).count()
    scored = messages.scored_messages(spark, sf_dir).count()
    assert dropped + scored == read_table(spark, sf_dir, "wire_messages").count()


def test_csv_with_wrong_header_is_refused(spark, sf_dir):
    path = new_run_dir(spark, "csv-test")
    txn = read_table(spark, sf_dir, "txn_log").limit(10)
    cols = txn.columns
    txn.select(*reversed(cols)).write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_labelled_csv(spark, path).collect()


def test_sampling_laws(spark, sf_dir):
    n = read_table(spark, sf_dir, "txn_log").count()
    k = sampling.bernoulli_sample(spark, sf_dir).count()
    assert abs(k - 0.05 * n) <= 5 * math.sqrt(0.05 * 0.95 * n) + 5
    any100 = sampling.fraud_rows_any(spark, sf_dir)
    assert any100.count() == 100
    assert any100.join(read_table(spark, sf_dir, "txn_log").where("isFraud = 1"), "txn_id", "left_anti").count() == 0


def test_publish_records_decode_back(spark, sf_dir):
    from riskweave.operators.messages import decode_messages

    pub = messages.publish_records(spark, sf_dir).withColumn("msg_id", F.monotonically_increasing_id())
    assert pub.where("msg_key IS NOT NULL").count() == 0
    decoded = decode_messages(pub, keep=("msg_id",))
    frauds = read_table(spark, sf_dir, "txn_log").where("isFraud = 1").select(*WIRE_FIELDS)
    assert decoded.select(*WIRE_FIELDS).exceptAll(frauds).count() == 0


def test_feature_importance_sums_to_one(spark, trained):
    rows = forest_model.feature_importance(spark, trained.model).collect()
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert rows[0]["name"] == "step"


def test_encoded_rows_decode_back_to_the_table(spark, sf_dir):
    from riskweave.schemas import LABELLED_SCHEMA

    txn = read_table(spark, sf_dir, "txn_log")
    encoded = messages.encode_rows_json(spark, sf_dir)
    back = encoded.select(F.from_json("json", LABELLED_SCHEMA).alias("r")).select("r.*")
    assert back.count() == txn.count()
    assert back.exceptAll(txn.select(*LABELLED_SCHEMA.names)).count() == 0


def test_stream_output_values_decode_to_the_scores(spark, sf_dir):
    from riskweave.plans.streams import stream_encode_output

    values = stream_encode_output(spark, sf_dir)
    schema = "type string, amount double, fraud_prediction double, fraud_probability double"
    back = values.select("msg_id", F.from_json("value", schema).alias("v")).select("msg_id", "v.*")
    scored = messages.scored_messages(spark, sf_dir).select("msg_id", "type", "amount", "fraud_prediction", "fraud_probability")
    assert back.count() == scored.count()
    assert back.exceptAll(scored).count() == 0


def test_trained_scoring_plan_is_jvm_only_and_parses_once(spark, sf_dir, trained):
    from riskweave.streaming import jobs

    scored = jobs.score_stream(read_table(spark, sf_dir, "wire_messages"), trained.model)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Python" not in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_training_from_csv_files(spark, small_dir):
    from riskweave.sources.labelled_csv import write_labelled_csv

    run = new_run_dir(spark, "csv-train-test")
    write_labelled_csv(read_table(spark, small_dir, "txn_log"), f"{run}/csv")
    metrics = training.train_from_csv(spark, f"{run}/csv", f"{run}/model", f"{run}/sample").first()
    assert metrics["n_class1"] > 0 and metrics["n_train"] > 0
    assert 0.0 <= metrics["f1"] <= 1.0
    assert forest_model.load(f"{run}/model") is not None
    assert spark.read.text(f"{run}/sample").count() == min(100, metrics["n_class1"])


def test_training_is_repeatable(spark, sf_dir, trained):
    again = training.train(spark, read_table(spark, sf_dir, "txn_log"))
    a = forest_model.forest_node_table(spark, trained.model, new_run_dir(spark, "forest-a"))
    b = forest_model.forest_node_table(spark, again.model, new_run_dir(spark, "forest-b"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
