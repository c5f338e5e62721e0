from pyspark.sql import functions as F

from riskweave.operators.encoding import (
    FittedFeatures,
    category_index,
    fit_category_labels,
    index_of,
    one_hot_slots,
    scale_slot,
    slot_ranges,
)


def test_index_and_one_hot_follow_frequency_then_value(spark):
    vals = ["b", "b", "a", "a", "c", None]
    df = spark.createDataFrame([(v, "C1", "C2") for v in vals], "type string, nameOrig string, nameDest string")
    idx = {(r["feature"], r["value"]): (r["freq"], r["idx"]) for r in category_index(df).collect()}
    assert idx[("type", "a")] == (2, 0)
    assert idx[("type", "b")] == (2, 1)
    assert idx[("type", "c")] == (1, 2)
    assert idx[("type", None)] == (1, 3)
    assert idx[("fromTo", "CC")] == (6, 0)
    assert idx[("fromTo", None)] == (0, 1)
    fitted = fit_category_labels(df)
    assert fitted.type_labels == ("a", "b", "c")
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "t string")
    got = probe.select(index_of("t", fitted.type_labels).alias("i"), F.array(*one_hot_slots("t", fitted.type_labels)).alias("v")).collect()
    assert [r["i"] for r in got] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert [r["v"] for r in got] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_minmax_scaling_is_unclamped_and_constant_slots_are_half(spark):
    fit = spark.createDataFrame([([0.0, 7.0],), ([10.0, 7.0],)], "features array<double>")
    lo, hi = slot_ranges(fit, 2)
    assert (lo, hi) == ([0.0, 7.0], [10.0, 7.0])
    probe = spark.createDataFrame([(5.0, 7.0), (20.0, 9.0), (-10.0, 0.0)], "a double, b double")
    got = probe.select(scale_slot(F.col("a"), lo[0], hi[0]), scale_slot(F.col("b"), lo[1], hi[1])).collect()
    assert [tuple(r) for r in got] == [(0.5, 0.5), (2.0, 0.5), (-1.0, 0.5)]


def test_missing_bound_gives_null_slot(spark):
    got = spark.range(1).select(scale_slot(F.lit(3.0), None, 1.0)).first()[0]
    assert got is None


def test_fitted_features_width():
    f = FittedFeatures(("A", "B"), ("CC",))
    assert f.width == 10
    assert f.default_slot_names()[-1] == "fromTo=CC"
