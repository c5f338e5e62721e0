"""Scoring with a fitted random forest held as a node table.

A forest of depth-limited trees is a fixed-size model: at most
``2**(depth+1) - 1`` nodes per tree. It is read once on the driver (after a
size check) into per-tree node lists that travel with the task closure.
Scaling the feature slots is a projection of built-in expressions; the tree
walk runs in an Arrow-batched pandas UDF over numpy index arrays. There is no join and
no shuffle, and the same plan runs on a batch table and on a stream.

(A nested ``CASE WHEN`` per tree expresses the same walk in SQL, but a
100-tree forest outgrows the 64 KB method limit of code generation and falls
back to interpreted evaluation, which measured several times slower.)

Traversal: from node 0, go to ``left_child`` when the slot value is at most
``threshold``, else to ``right_child``, until a leaf. A NaN or null value,
or a missing threshold, compares false and goes right. The class-1 share of a leaf is
``stats[1] / (stats[0] + stats[1])``; the probability is the mean share over
the trees, summed in tree order, and the prediction is 1.0 when it exceeds 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.features import has_bad_number
from riskweave.operators.encoding import FittedFeatures, feature_slots, scaled_slots
from riskweave.schemas import CHECKED_NUMBERS

# A depth-30 tree (MLlib's limit) could in theory be huge; a scoring model is
# refused beyond this many nodes rather than pulled whole onto the driver.
MAX_FOREST_NODES = 2_000_000


@dataclass(frozen=True)
class Node:
    left: int
    right: int
    feature: int
    threshold: float | None
    share: float
    weight: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.left < 0 or self.feature < 0


@dataclass(frozen=True)
class Forest:
    """Trees as node maps, in ascending tree id."""

    trees: tuple[dict[int, Node], ...]

    @classmethod
    def from_node_table(cls, nodes: DataFrame) -> Forest:
        """Load a forest from a node table (tree_id, node_id, impurity_stats,
        left_child, right_child, feature_index, threshold), after checking
        that its size is that of a model rather than of data. Copies of a
        node row collapse into one node."""
        cols = ["tree_id", "node_id", "impurity_stats", "left_child", "right_child", "feature_index", "threshold"]
        rows = nodes.select(*cols).limit(MAX_FOREST_NODES + 1).collect()
        if len(rows) > MAX_FOREST_NODES:
            raise ValueError(f"forest has more than {MAX_FOREST_NODES} nodes")
        by_tree: dict[int, dict[int, Node]] = {}
        for r in rows:
            stats = list(r["impurity_stats"] or [])
            total = float(sum(stats))
            share = float(stats[1]) / total if len(stats) > 1 and total > 0 else 0.0
            by_tree.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                int(r["left_child"]),
                int(r["right_child"]),
                int(r["feature_index"]),
                None if r["threshold"] is None else float(r["threshold"]),
                share,
                total,
            )
        return cls(tuple(by_tree[t] for t in sorted(by_tree)))

    @property
    def size(self) -> int:
        return len(self.trees)

    def depth(self) -> int:
        """Longest root-to-leaf path, in splits."""
        best = 0
        for tree in self.trees:
            stack = [(0, 0)]
            while stack:
                nid, d = stack.pop()
                node = tree[nid]
                if node.is_leaf:
                    best = max(best, d)
                else:
                    stack += [(node.left, d + 1), (node.right, d + 1)]
        return best


def _threshold(node: Node) -> float:
    # A missing threshold compares false, like NaN: the row goes right.
    if node.is_leaf or node.threshold is None:
        return float("nan")
    return node.threshold


def forest_probability(forest: Forest):
    """A pandas UDF: scaled slot columns in, class-1 probability out.

    Each tree splits the batch's row indices node by node, so the work per
    tree level is one pass over the batch whatever the tree's width. The
    closure holds only plain lists, so executors need nothing of this
    package to run it.
    """
    if forest.size == 0:
        raise ValueError("forest has no trees")
    trees = [
        {
            nid: (-1 if n.is_leaf else n.feature, _threshold(n), n.left, n.right, n.share)
            for nid, n in tree.items()
        }
        for tree in forest.trees
    ]
    n_trees = float(len(trees))

    @F.pandas_udf(T.DoubleType())
    def probability(*slots: pd.Series) -> pd.Series:
        cols = [s.to_numpy(dtype=np.float64) for s in slots]
        n = len(cols[0])
        total = np.zeros(n)
        everyone = np.arange(n)
        for nodes in trees:
            stack = [(0, everyone)]
            while stack:
                nid, rows = stack.pop()
                if rows.size == 0:
                    continue
                feature, threshold, left, right, share = nodes[nid]
                if feature < 0:
                    total[rows] += share
                else:
                    go_left = cols[feature][rows] <= threshold
                    stack.append((left, rows[go_left]))
                    stack.append((right, rows[~go_left]))
        return pd.Series(total / n_trees)

    return probability


def prediction_of(probability: str | Column = "fraud_probability") -> Column:
    """1.0 when the class-1 probability exceeds 0.5, else 0.0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class FrozenModel:
    """Fitted feature stages plus a forest, applied as one narrow projection."""

    features: FittedFeatures
    forest: Forest

    @classmethod
    def from_tables(cls, params: DataFrame, nodes: DataFrame) -> FrozenModel:
        return cls(FittedFeatures.from_params(params), Forest.from_node_table(nodes))

    def score(self, df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
        """Score rows holding the wire fields.

        Rows with a null or NaN checked number are dropped (they cannot be
        assembled); a null fromTo is kept and scores with an all-zero block.
        Returns ``keep`` plus ``fraud_probability`` and ``fraud_prediction``.
        """
        valid = df.where(~has_bad_number(CHECKED_NUMBERS))
        scaled = scaled_slots(feature_slots(self.features), self.features)
        prob = forest_probability(self.forest)(*scaled)
        scored = valid.select(*keep, prob.alias("fraud_probability"))
        return scored.withColumn("fraud_prediction", prediction_of("fraud_probability"))
