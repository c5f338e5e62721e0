"""Telling whether one fraud detector is better than another, or just luckier."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 20_000
MAX_DETECTORS = 12


def compare_detectors(rows: DataFrame, truth: str, detectors: Sequence[str], draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """F1 of every two ``detectors``, and the middle 95% of its difference on redrawn rows.

    ``truth`` and the detectors' columns hold 0 or 1. A detector's F1 depends on
    how often each combination of these values occurs, and on nothing else. So
    the rows are counted once, and drawing as many rows with replacement comes
    down to drawing these few counts: the cost of a draw doesn't grow with the
    table. Both detectors of a pair are judged on the same draws.
    """
    if len(detectors) > MAX_DETECTORS:
        raise ValueError(f"at most {MAX_DETECTORS} detectors can be compared at once")
    names = sorted(detectors)
    cells = rows.groupBy(truth, *names).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = np.array([r["n"] for r in cells], np.int64)
    values = np.array([[r[c] for c in (truth, *names)] for r in cells], np.float64).reshape(len(cells), len(names) + 1)
    n = int(counts.sum())
    drawn = np.random.default_rng(seed).multinomial(n, counts / n, size=draws) if n else np.zeros((1, 0))

    def f1(times: np.ndarray, detector: int) -> np.ndarray:
        fraud, flagged = values[:, 0], values[:, detector + 1]
        total = times @ (fraud + flagged)
        return np.divide(2 * (times @ (fraud * flagged)), total, out=np.zeros(len(times)), where=total > 0)

    found = []
    for a, b in combinations(range(len(names)), 2):
        f1_a, f1_b = (float(f1(counts[None, :], d)[0]) for d in (a, b))
        low, high = map(float, np.quantile(f1(drawn, b) - f1(drawn, a), (0.025, 0.975)))
        better = names[b] if low > 0 else names[a] if high < 0 else None
        found.append((names[a], names[b], f1_a, f1_b, f1_b - f1_a, low, high, better))
    schema = "detector_a string, detector_b string, f1_a double, f1_b double, difference double, low double, high double, better string"
    return rows.sparkSession.createDataFrame(found, schema)
