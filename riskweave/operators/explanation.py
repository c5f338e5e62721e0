"""How much each feature raised or lowered a transaction's fraud probability.

A contribution is a Shapley value: the mean change of the expected score when
the feature becomes known, over all orders in which features can become known.
An unknown feature sends a transaction down both branches of its tests, in
proportion to the training rows there. A leaf then counts for the product of
one factor per feature on its path, so its share of every contribution follows
from the sums of such products by number of known features. No order and no
set of features is tried out.
"""

from __future__ import annotations

from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.encoding import FittedFeatures, feature_slots, scaled_slots
from riskweave.operators.forest import Forest, FrozenModel
from riskweave.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


class Condition(NamedTuple):
    """What a leaf's path asks of one feature: tests as (slot, threshold, left), and
    the share of training rows that pass them all."""

    feature: int
    tests: tuple[tuple[int, float, bool], ...]
    share: float


def slot_features(fitted: FittedFeatures) -> list[int]:
    """The feature that each vector slot belongs to; a category's slots are one feature."""
    n = len(NUMERIC_FEATURES)
    return [*range(n), *[n] * len(fitted.type_labels), *[n + 1] * len(fitted.from_to_labels)]


def leaf_conditions(forest: Forest, feature_of: list[int]) -> list[tuple[float, list[Condition]]]:
    """The fraud share of every leaf, and the conditions on the way to it."""
    leaves = []
    for tree in forest.trees:
        stack = [(0, {})]
        while stack:
            number, path = stack.pop()
            node = tree[number]
            if node.is_leaf:
                leaves.append((node.share, [Condition(f, tests, share) for f, (tests, share) in path.items()]))
                continue
            threshold = float("nan") if node.threshold is None else node.threshold
            total = tree[node.left].weight + tree[node.right].weight
            for child, left in ((node.left, True), (node.right, False)):
                tests, share = path.get(feature_of[node.feature], ((), 1.0))
                part = tree[child].weight / total if total else 0.5
                stack.append((child, path | {feature_of[node.feature]: ((*tests, (node.feature, threshold, left)), share * part)}))
    return leaves


def shapley_values(leaves: list[tuple[float, list[Condition]]], slots: list[np.ndarray], n_features: int, n_trees: int) -> np.ndarray:
    """One row of contributions per feature, for all transactions of a batch."""
    out = np.zeros((n_features, len(slots[0])))
    for value, conditions in leaves:
        n = len(conditions)
        passed = [np.logical_and.reduce([(slots[s] <= t) == left for s, t, left in c.tests]).astype(float) for c in conditions]
        for i, own in enumerate(conditions):
            # Sums of the others' products, by how many of them are known.
            known = [np.ones(len(slots[0]))]
            for j, other in enumerate(conditions):
                if j != i:
                    known = [
                        (known[k] * other.share if k < len(known) else 0) + (known[k - 1] * passed[j] if k else 0) for k in range(len(known) + 1)
                    ]
            weights = [factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)]
            out[own.feature] += value * (passed[i] - own.share) * sum(w * k for w, k in zip(weights, known))
    return out / n_trees


def expected_score(forest: Forest) -> float:
    """The score of a transaction of which no feature is known."""
    leaves = leaf_conditions(forest, list(range(1 + max((n.feature for t in forest.trees for n in t.values()), default=0))))
    return sum(value * float(np.prod([c.share for c in conditions])) for value, conditions in leaves) / forest.size


def explain(model: FrozenModel, rows: DataFrame, keep: list[str | Column]) -> DataFrame:
    """``keep``, ``feature`` and ``contribution``: one row per row and feature.

    ``rows`` holds the fields a model scores. A row's contributions add up to its
    fraud probability minus :func:`expected_score`.
    """
    leaves, n_trees = leaf_conditions(model.forest, slot_features(model.features)), model.forest.size

    @F.pandas_udf("array<double>")
    def contributions(*slots: pd.Series) -> pd.Series:
        columns = [s.to_numpy(dtype=np.float64) for s in slots]
        return pd.Series(list(shapley_values(leaves, columns, len(FEATURES), n_trees).T))

    found = rows.select(*keep, contributions(*scaled_slots(feature_slots(model.features), model.features)).alias("contributions"))
    names = F.array(*map(F.lit, FEATURES))
    listed = F.inline(F.arrays_zip(names.alias("feature"), F.col("contributions").alias("contribution")))
    return found.select(*[c for c in found.columns if c != "contributions"], listed.alias("feature", "contribution"))
