"""Watching how the features of the history move from day to day, from summaries alone.

A day's summary has one row per feature and a size that doesn't grow with the
day: a number keeps its values at every thousandth of its distribution, a
category its counts in a fixed number of classes. Summaries add up, so a day
that arrives in parts has several rows, and a week is seven days' rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.features import is_bad_number
from riskweave.operators.transactions import add_serving_columns
from riskweave.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

#: Steps of a stored distribution. A distance is off by about one step at most.
GRID = 1000
#: Most category values that a summary can tell apart.
CLASSES = 1 << 20
DAYS_BEFORE = 7
NUMBERS = tuple(c for c in NUMERIC_FEATURES if c != "step")
SUMMARY_SCHEMA = "day int, feature string, n long, grid array<double>, classes array<struct<class: long, n: long>>"


def summarise_days(log: DataFrame) -> DataFrame:
    """A summary row for each day and feature of new transactions; rows without a step are left out.

    Nulls and NaN are values of no number; a null category is a value of its own.
    """
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int").alias("day")
    rows = add_serving_columns(log.where(F.col("step").isNotNull()))
    numbers = rows.select(day, F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMBERS))))
    steps = [i / GRID for i in range(GRID + 1)]
    grids = numbers.where(~is_bad_number("value")).groupBy("day", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", steps, GRID * 10).alias("grid"), F.lit(None).cast("array<struct<class: long, n: long>>").alias("classes")
    )
    category = [F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(CLASSES))).otherwise(-1).alias("class")) for c in CATEGORICAL_FEATURES]
    counted = rows.select(day, F.inline(F.array(*category))).groupBy("day", "feature", "class").agg(F.count(F.lit(1)).alias("n"))
    classes = counted.groupBy("day", "feature").agg(
        F.sum("n").alias("n"), F.lit(None).cast("array<double>").alias("grid"), F.collect_list(F.struct("class", "n")).alias("classes")
    )
    return grids.unionByName(classes)


def _distance(parts: list) -> float | None:
    """Distance between the parts of a day and those of the days before it."""
    sides = [[p for p in parts if p["earlier"] == side] for side in (False, True)]
    totals = [sum(p["n"] for p in side) for side in sides]
    if not all(totals):
        return None
    if parts[0]["grid"] is None:
        shares: dict[int, list[float]] = {}
        for k, side in enumerate(sides):
            for part in side:
                for c in part["classes"]:
                    shares.setdefault(c["class"], [0.0, 0.0])[k] += c["n"] / totals[k]
        return sum(abs(a - b) for a, b in shares.values()) / 2
    points = np.unique(np.concatenate([np.asarray(p["grid"]) for p in parts]))
    reached = []
    for side, total in zip(sides, totals):
        passed = sum(p["n"] * np.maximum(np.searchsorted(np.asarray(p["grid"]), points, "right") - 1, 0) for p in side)
        reached.append(passed / GRID / total)
    return float(np.abs(reached[0] - reached[1]).max())


def daily_drift(summaries: DataFrame) -> DataFrame:
    """Per day and feature, the distance from the seven days before, from summaries only.

    Numbers use the largest gap between the cumulative shares, off by 0.002 at
    most; categories half the summed gaps between the shares. ``n_day`` and
    ``n_before`` are exact; without values on one side the distance is null.
    """

    @F.pandas_udf("double")
    def distance(parts: pd.Series) -> pd.Series:
        return pd.Series([_distance(list(p)) for p in parts], dtype="float64")

    # Every summary serves its own day and the seven after it.
    serves = summaries.select(F.explode(F.sequence("day", F.col("day") + DAYS_BEFORE)).alias("for_day"), "*")
    part = F.struct((F.col("day") < F.col("for_day")).alias("earlier"), "n", "grid", "classes")
    n = {"n_day": F.col("day") == F.col("for_day"), "n_before": F.col("day") < F.col("for_day")}
    compared = serves.groupBy("for_day", "feature").agg(
        *(F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(name) for name, side in n.items()), F.collect_list(part).alias("parts")
    )
    found = compared.select(F.col("for_day").alias("day"), "feature", "n_day", "n_before", distance("parts").alias("distance"))
    features = F.array(*map(F.lit, (*NUMBERS, *CATEGORICAL_FEATURES)))
    every = summaries.select("day").distinct().select("day", F.explode(features).alias("feature"))
    return every.join(found, ["day", "feature"], "left").fillna(0, ["n_day", "n_before"])
