import math

from pyspark.sql import functions as F

from riskweave.operators import sampling
from riskweave.operators.metrics import binary_metrics, full_confusion


def _labelled(spark, n0, n1):
    rows = [(i, 0.0) for i in range(n0)] + [(100000 + i, 1.0) for i in range(n1)]
    return spark.createDataFrame(rows, "txn_id long, label double")


def test_balancing_cases(spark):
    df = _labelled(spark, 900, 100)
    out = sampling.undersample_by_hash(df)
    n1 = out.where("label = 1").count()
    n0 = out.where("label = 0").count()
    assert n1 == 100 and abs(n0 - 100) <= 5 * math.sqrt(100) + 5
    assert sampling.undersample_by_hash(_labelled(spark, 100, 100)).count() == 200
    assert sampling.undersample_by_hash(_labelled(spark, 100, 0)).count() == 100
    assert sampling.undersample_by_hash(_labelled(spark, 0, 100)).count() == 100
    assert sampling.undersample_by_hash(_labelled(spark, 100, 150)).count() == 250
    assert sampling.undersample_random(_labelled(spark, 100, 150)).count() == 250


def test_other_labels_are_dropped_and_counted(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, None), (4, 2.0)], "txn_id long, label double")
    c = sampling.class_counts(df)
    assert (c.n0, c.n1, c.n_other, c.ratio) == (1, 1, 2, 1.0)
    assert sorted(r[0] for r in sampling.undersample_by_hash(df).select("txn_id").collect()) == [1, 2]


def test_hash_split_is_repeatable_and_copies_stay_together(spark):
    df = spark.createDataFrame([(i % 500, 0.0) for i in range(1000)], "txn_id long, label double")
    a = df.select("txn_id", sampling.hash_part().alias("p"))
    b = df.repartition(7).select("txn_id", sampling.hash_part().alias("p"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("txn_id").agg(F.countDistinct("p").alias("k")).where("k > 1").count() == 0
    share = a.where("p = 'train'").count() / 1000
    assert 0.7 < share < 0.9


def test_random_split_parts_are_disjoint_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "txn_id")
    parts = df.withColumn("part", sampling.random_part()).groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in parts}
    assert counts["train"] + counts["test"] == 2000
    assert abs(counts["train"] - 1600) <= 5 * math.sqrt(0.16 * 2000) + 5


def test_weighted_f1_and_accuracy(spark):
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] * 1 + [(1.0, 1.0)] * 2
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = binary_metrics(df).first()
    assert m["n"] == 10
    assert abs(m["accuracy"] - 0.7) < 1e-12
    assert abs(m["f1"] - 0.709890) < 1e-6
    cells = {(r["label"], r["prediction"]): r["n"] for r in full_confusion(df).collect()}
    assert cells == {(0.0, 0.0): 5, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_native_random_split_on_a_table(spark):
    df = spark.range(3000).withColumnRenamed("id", "txn_id")
    train, test = sampling.random_split_frames(df)
    assert train.count() + test.count() == 3000
    assert train.join(test, "txn_id").count() == 0
