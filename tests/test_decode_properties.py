"""Property test: decoding agrees with a plain-Python reading of the rules."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskweave.operators.messages import decode_messages
from riskweave.schemas import WIRE_FIELDS

INTS = ("step", "isFlaggedFraud")
DOUBLES = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TEXTS = ("type", "nameOrig", "nameDest")

int_values = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40), st.booleans(), st.none(), st.text(max_size=3),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
double_values = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False), st.integers(min_value=-(2**50), max_value=2**50),
    st.none(), st.sampled_from(["NaN", "12.5", "x"]), st.booleans(),
)
text_values = st.one_of(st.text(max_size=6), st.none(), st.integers(min_value=-999, max_value=999), st.booleans())


@st.composite
def messages(draw):
    obj = {}
    for f in WIRE_FIELDS:
        if draw(st.booleans()):
            continue  # the field is missing
        pool = int_values if f in INTS else double_values if f in DOUBLES else text_values
        obj[f] = draw(pool)
    if draw(st.booleans()):
        obj["extra"] = draw(st.text(max_size=5))
    return obj


def expected(obj):
    out = {}
    for f in WIRE_FIELDS:
        v = obj.get(f)
        if f in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out[f] = v if ok else None
        elif f in DOUBLES:
            if isinstance(v, bool) or v is None:
                out[f] = None
            elif isinstance(v, (int, float)):
                out[f] = float(v)
            else:
                out[f] = None  # a quoted number is no number
        else:
            if v is None:
                out[f] = None
            elif isinstance(v, bool):
                out[f] = "true" if v else "false"
            else:
                out[f] = str(v)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(messages(), min_size=20, max_size=40))
def test_decoding_matches_the_rules(spark, objs):
    # Made-up messages drawn from the wire field kinds.
    rows = [(i, json.dumps(o).encode("utf-8")) for i, o in enumerate(objs)]
    df = spark.createDataFrame(rows, "msg_id long, value binary")
    got = {r["msg_id"]: r.asDict() for r in decode_messages(df).collect()}
    for i, o in enumerate(objs):
        want = expected(o)
        for f in WIRE_FIELDS:
            assert same(got[i][f], want[f]), (o, f, got[i][f], want[f])


def _strict_reason(line):
    """Plain-Python classification: blank, not_object, invalid or None (accepted)."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip(" \t\n\r\x0b\x0c")
    if not text:
        return "blank"

    def reject(token):
        raise ValueError(token)

    try:
        value = json.loads(text, parse_constant=reject)
    except ValueError:
        return "invalid"
    return None if isinstance(value, dict) else "not_object"


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(alphabet="ab ", max_size=3),
              st.floats(allow_nan=False, allow_infinity=False, width=32)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(alphabet="xyz", max_size=2), inner, max_size=3)),
    max_leaves=6,
)


@st.composite
def lines(draw):
    text = json.dumps(draw(json_values))
    tail = draw(st.sampled_from(["", "", " x", "]", "}", ",0", " {}", "\r", "  "]))
    head = draw(st.sampled_from(["", "", " ", "\ufeff", "NaN"]))
    if draw(st.booleans()):
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    return head + text + tail


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=30, max_size=60))
def test_line_reasons_match_strict_json(spark, texts):
    from riskweave.functions.json_codec import json_line_reason, normalize_json_text

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, line string")
    got = {r["i"]: r["reason"] for r in df.select("i", json_line_reason(normalize_json_text("line")).alias("reason")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _strict_reason(t), repr(t)
