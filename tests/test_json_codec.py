import json

from pyspark.sql import functions as F

from riskweave.functions.json_codec import json_line_reason, normalize_json_text
from riskweave.operators.messages import decode_messages, encode_predictions
from riskweave.schemas import WIRE_FIELDS

# Made-up wire messages for decoding tests.
BASE = {
    "step": 25,
    "type": "TRANSFER",
    "amount": 250.5,
    "nameOrig": "C1",
    "oldbalanceOrg": 250.5,
    "newbalanceOrig": 0.0,
    "nameDest": "C2",
    "oldbalanceDest": 10.0,
    "newbalanceDest": 260.5,
    "isFlaggedFraud": 0,
}


def _msg(**change):
    d = dict(BASE)
    for k, v in change.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def _decode(spark, texts):
    rows = [(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_id long, value binary")
    return {r["msg_id"]: r for r in decode_messages(df).collect()}


def test_decoding_rules(spark):
    texts = [
        _msg(),
        _msg(extra="x" * 50),
        _msg(type=...),
        _msg(isFlaggedFraud=...),
        _msg(step="25"),
        _msg(step=1.5),
        _msg(step=3000000000),
        _msg(amount="250.5"),
        _msg(type=12),
        "  " + _msg() + "\n",
        _msg()[:-5],
        "plain text",
        "42",
        "[" + _msg() + "]",
        "",
        None,
        _msg() + " trailing",
        _msg().replace('"step"', '"Step"'),
        _msg().replace("250.5,", "NaN,", 1),
    ]
    got = _decode(spark, texts)
    assert got[0]["step"] == 25 and got[0]["amount"] == 250.5
    assert got[1]["nameDest"] == "C2"
    assert got[2]["type"] is None and got[2]["step"] == 25
    assert got[3]["isFlaggedFraud"] is None
    for i in (4, 5, 6):
        assert got[i]["step"] is None and got[i]["amount"] == 250.5
    assert got[7]["amount"] is None and got[7]["step"] == 25
    assert got[8]["type"] == "12"
    assert got[9]["step"] == 25
    for i in (10, 11, 12, 13, 14, 15, 16):
        assert all(got[i][f] is None for f in WIRE_FIELDS), i
    assert got[17]["step"] is None and got[17]["type"] == "TRANSFER"
    assert got[18]["amount"] != got[18]["amount"]  # NaN


def test_json_line_reasons(spark):
    lines = [
        ("\ufeff" + _msg(), None),
        (_msg() + "\r", None),
        ("", "blank"),
        ("   ", "blank"),
        ("42", "not_object"),
        ("[" + _msg() + "]", "not_object"),
        ('"x"', "not_object"),
        ("null", "not_object"),
        ("true", "not_object"),
        ("NaN", "invalid"),
        (_msg()[:-3], "invalid"),
        (_msg() + " trailing", "invalid"),
        (_msg() + _msg(), "invalid"),
        (_msg() + "]", "invalid"),
        ("42]", "invalid"),
        (_msg() + "]x[" + _msg(), "invalid"),
        (_msg() + "," + _msg(), "invalid"),
    ]
    df = spark.createDataFrame(lines, "line string, want string")
    got = df.select(json_line_reason(normalize_json_text("line")).alias("r"), "want", "line").collect()
    for r in got:
        assert r["r"] == r["want"], r["line"]


def test_output_record_omits_nulls_and_reads_back(spark):
    df = spark.createDataFrame(
        [(1, "TRANSFER", 1e7, 1.0, 0.75), (2, None, 5.5, 0.0, 0.125)],
        "msg_id long, type string, amount double, fraud_prediction double, fraud_probability double",
    )
    out = {r["msg_id"]: r["value"] for r in encode_predictions(df).collect()}
    assert list(json.loads(out[1])) == ["type", "amount", "fraud_prediction", "fraud_probability"]
    assert json.loads(out[1])["amount"] == 1e7
    assert "type" not in json.loads(out[2])
    back = encode_predictions(df).select(
        F.from_json("value", "type string, amount double, fraud_prediction double, fraud_probability double").alias("d")
    )
    assert sorted((tuple(r["d"]) for r in back.collect()), key=repr) == sorted((tuple(r)[1:] for r in df.collect()), key=repr)


def test_rows_encode_nan_as_a_bare_token(spark):
    from riskweave.operators.messages import encode_rows

    nan, inf = float("nan"), float("inf")
    # Made-up rows: a NaN amount, an infinite balance and a text that looks like a NaN field.
    df = spark.createDataFrame(
        [(1, nan, inf, 'x","amount":"NaN'), (2, 1.5, -inf, None)], "txn_id long, amount double, bal double, note string"
    )
    out = {r["txn_id"]: r["json"] for r in encode_rows(df).collect()}
    one = json.loads(out[1])
    assert one["amount"] != one["amount"] and one["bal"] == inf
    assert one["note"] == 'x","amount":"NaN'
    two = json.loads(out[2])
    assert two == {"txn_id": 2, "amount": 1.5, "bal": -inf}
