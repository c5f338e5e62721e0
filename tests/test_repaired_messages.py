"""Messages that are dropped for their spelling, repaired and scored."""

import json

from pyspark.sql import functions as F

from riskweave.operators.messages import repair_messages
from riskweave.plans import messages, release
from riskweave.schemas import WIRE_FIELDS

# A made-up transaction and wrong spellings of it.
GOOD = {
    "step": 7, "type": "TRANSFER", "amount": 12.5, "nameOrig": "C1", "oldbalanceOrg": 100.0, "newbalanceOrig": 87.5,
    "nameDest": "C2", "oldbalanceDest": 0.0, "newbalanceDest": 12.5, "isFlaggedFraud": 0,
}


def spelt(**changes):
    return json.dumps({k: v for k, v in (GOOD | changes).items() if v is not ...})


REPAIRED = [
    json.dumps(GOOD), f"[{json.dumps(GOOD)}]", f" [ {json.dumps(GOOD)}\n] ", spelt(amount="12.5"), spelt(amount="125e-1", step="7"),
    spelt(amount=..., AMOUNT=12.5), spelt(nameOrig=..., NAMEORIG="C1", amount=..., Amount="12.5"), spelt(extra=[1, {"amount": 3}]),
    "[" + json.dumps({k.upper(): str(v) for k, v in GOOD.items()}) + "]", spelt(Amount=99),
]
LEFT_NULL = [
    spelt(amount=" 12.5"), spelt(amount="012.5"), spelt(amount="12.5\n"), spelt(amount="NaN"), spelt(amount=True), spelt(amount=[12.5]),
    spelt(amount=..., Amount=12.5, AMOUNT=12.5), spelt(amount=None, Amount=12.5), spelt(amount=...),
]
NOTHING = [None, "", "[]", f"[{json.dumps(GOOD)},1]", f"[{json.dumps(GOOD)}", f"[[{json.dumps(GOOD)}]]", json.dumps(GOOD) + "x", spelt(amount=float("nan")), "5"]


def test_repairs_are_exact(spark):
    texts = [*REPAIRED, *LEFT_NULL, *NOTHING]
    rows = spark.createDataFrame([(i, None if t is None else t.encode()) for i, t in enumerate(texts)], "msg_id long, value binary")
    got = {r["msg_id"]: {f: r[f] for f in WIRE_FIELDS} for r in repair_messages(rows).collect()}
    expected = [GOOD] * len(REPAIRED) + [GOOD | {"amount": None}] * len(LEFT_NULL) + [dict.fromkeys(WIRE_FIELDS)] * len(NOTHING)
    assert [(texts[i], got[i]) for i in range(len(texts))] == list(zip(texts, expected))
    twice = spark.createDataFrame([(1, b'{"amount":1,"amount":2}')], "msg_id long, value binary")
    assert repair_messages(twice).first()["amount"] == 2.0


def test_rescued_messages_were_dropped_and_the_rest_is_kept(spark, sf_dir, tmp_path):
    side = str(tmp_path / "side")
    rescued = messages.rescue_dropped_messages(spark, sf_dir, side)
    dropped = messages.unscorable_messages(spark, sf_dir, str(tmp_path / "dropped"))
    kept = spark.read.parquet(side)
    assert rescued.join(dropped, "msg_id", "left_anti").count() == 0
    assert kept.count() == dropped.count() == rescued.count() + kept.where("reason is not null").count()
    assert kept.where("value is not null").count() > 0


def test_backtest_trains_on_the_balanced_rows_of_earlier_weeks(spark, small_dir):
    """The number of training rows equals a fresh selection for each week."""
    from riskweave.operators import sampling
    from riskweave.plans.features import labelled_features

    known = labelled_features(spark, small_dir).where("label in (0, 1) and step is not null")
    for row in release.backtest_by_week(spark, small_dir).collect():
        earlier = known.where((F.floor((F.col("step") - 1) / 168) + 1) < row["week"])
        assert row["n_train"] == sampling.undersample_by_hash(earlier, seed=release.SEED).count()
