import random

from riskweave.operators.encoding import FittedFeatures
from riskweave.operators.forest import Forest, FrozenModel


def _random_tree(rng, width, depth):
    nodes = []

    def grow(d):
        nid = len(nodes)
        nodes.append(None)
        if d == depth or rng.random() < 0.2:
            nodes[nid] = (nid, [rng.randint(0, 9) + 0.5, rng.randint(0, 9) + 0.5], -1, -1, -1, None)
        else:
            left = grow(d + 1)
            right = grow(d + 1)
            nodes[nid] = (nid, [1.0, 1.0], left, right, rng.randrange(width), rng.random())
        return nid

    grow(0)
    return nodes


def _walk(tree, x):
    n = tree[0]
    while n[2] >= 0:
        n = tree[n[2]] if x[n[4]] <= n[5] else tree[n[3]]
    return n[1][1] / sum(n[1])


def test_frozen_forest_matches_a_brute_force_walk(spark):
    rng = random.Random(7)
    width = 7 + 2 + 1
    trees = [_random_tree(rng, width, 4) for _ in range(12)]
    node_rows = [(t, *n) for t, tree in enumerate(trees) for n in tree]
    nodes = spark.createDataFrame(
        node_rows,
        "tree_id int, node_id int, impurity_stats array<double>, left_child int, right_child int, feature_index int, threshold double",
    )
    forest = Forest.from_node_table(nodes)
    assert forest.size == 12 and forest.depth() <= 4
    lo = [0.0] * width
    hi = [1.0] * width
    hi[0] = 24.0
    fitted = FittedFeatures(("A", "B"), ("CC",), tuple(lo), tuple(hi))
    model = FrozenModel(fitted, forest)
    txns = []
    for i in range(300):
        step = rng.randint(-5, 30)
        txns.append(
            (i, step, rng.choice(["A", "B", "z", None]), rng.random(), rng.random(), rng.random(), rng.random(),
             rng.random(), rng.choice(["C1", "M1", "c1"]), rng.choice(["C2", "M2"]))
        )
    txns.append((999, None, "A", 0.1, 0.1, 0.1, 0.1, 0.1, "C1", "C2"))  # dropped: no step
    df = spark.createDataFrame(
        txns,
        "txn_id long, step int, type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
        "newbalanceDest double, oldbalanceDest double, nameOrig string, nameDest string",
    )
    got = {r["txn_id"]: (r["fraud_probability"], r["fraud_prediction"]) for r in model.score(df, ["txn_id"]).collect()}
    assert 999 not in got and len(got) == 300
    for t in txns[:-1]:
        i, step, typ, amount, ob_o, nb_o, nb_d, ob_d, orig, dest = t
        kind = "CC" if ("C" in orig and "C" in dest) else None
        raw = [step, amount, ob_o, nb_o, nb_d, ob_d, float(step % 24 if step >= 0 else -((-step) % 24))]
        raw += [1.0 if typ == "A" else 0.0, 1.0 if typ == "B" else 0.0, 1.0 if kind == "CC" else 0.0]
        x = [(v - a) / (b - a) for v, a, b in zip(raw, lo, hi)]
        want = sum(_walk(tree, x) for tree in trees) / len(trees)
        assert abs(got[i][0] - want) < 1e-12
        assert got[i][1] == (1.0 if want > 0.5 else 0.0)


def test_scoring_plan_is_narrow(spark, sf_dir):
    from riskweave.plans.scoring import batch_score_frozen_model

    plan = batch_score_frozen_model(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
