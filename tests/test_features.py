from pyspark.sql import functions as F

from riskweave.functions.features import bad_number_count, first_bad_number, from_to, hour_of_day, label_of
from riskweave.operators.transactions import serving_features, training_features


def test_from_to_is_case_sensitive_containment(spark):
    # Made-up account names covering each containment case.
    rows = [
        ("C1", "C2", 1, "CC", 1),
        ("C1", "M2", 24, "CM", 0),
        ("M1", "C2", 25, "MC", 1),
        ("M1", "M2", -1, "MM", -1),
        ("MC1", "M2", 0, "CM", 0),
        ("9C", "MC2", 47, "CC", 23),
        ("c1", "C2", 1, None, 1),
        ("X1", "C2", 1, None, 1),
        (None, "C2", 1, None, 1),
        ("\uff231", "C2", 1, None, 1),  # a full-width C does not count
    ]
    df = spark.createDataFrame(rows, "o string, d string, step int, want string, hour int")
    got = df.select(from_to("o", "d").alias("k"), "want", hour_of_day("step").alias("h"), "hour").collect()
    for r in got:
        assert r["k"] == r["want"]
        assert r["h"] == r["hour"]


def test_training_keeps_unknown_kinds_and_serving_drops_them(spark):
    # Made-up transactions: an unknown kind, a fraud, and a null step and label.
    df = spark.createDataFrame(
        [(1, 1, "c1", "C2", 0), (2, 2, "C1", "C2", 1), (3, None, "C1", "M2", None)],
        "txn_id long, step int, nameOrig string, nameDest string, isFraud int",
    )
    train = training_features(df)
    assert "isFraud" not in train.columns
    assert train.count() == 3
    labels = {r["txn_id"]: r["label"] for r in train.collect()}
    assert labels == {1: 0.0, 2: 1.0, 3: None}
    serve = serving_features(df)
    assert sorted(r["txn_id"] for r in serve.collect()) == [2, 3]
    assert [r["HourOfDay"] for r in serve.orderBy("txn_id").collect()] == [2, None]


def test_label_cast_never_fails(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(label_of("v")).collect()] == [1.0, None, None]


def test_bad_number_reporting(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(1, 1.0, 1.0, 1.0, 1.0, 1.0), (None, nan, 1.0, 1.0, 1.0, None), (1, inf, 1.0, 1.0, nan, 1.0)],
        "step int, amount double, oldbalanceOrg double, newbalanceOrig double, newbalanceDest double, oldbalanceDest double",
    )
    got = df.select(first_bad_number().alias("c"), bad_number_count().alias("n")).collect()
    assert [(r["c"], r["n"]) for r in got] == [(None, 0), ("step", 3), ("newbalanceDest", 1)]


def test_hour_of_day_keeps_sign(spark):
    df = spark.range(1).select(F.lit(-25).alias("step"))
    assert df.select(hour_of_day()).first()[0] == -1


def _kind(o, d):
    if o is None or d is None:
        return None
    for a, b in (("C", "C"), ("C", "M"), ("M", "C"), ("M", "M")):
        if a in o and b in d:
            return a + b
    return None


def test_from_to_matches_plain_containment(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.one_of(st.none(), st.text(alphabet="CMcmX1 \uff23", max_size=4))

    @settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(names, names), min_size=30, max_size=60))
    def check(pairs):
        df = spark.createDataFrame(pairs, "o string, d string")
        got = [r[0] for r in df.select(from_to("o", "d")).collect()]
        assert got == [_kind(o, d) for o, d in pairs]

    check()
