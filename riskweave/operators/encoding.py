"""The four feature stages as Spark expressions: frequency indexing, one-hot
encoding, vector assembly and min-max scaling.

Fitting a stage is an aggregation (category counts, slot minima and maxima)
whose result is a handful of numbers per slot; applying a fitted stage is a
projection of built-in expressions: narrow, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.features import from_to, has_bad_number, hour_of_day
from riskweave.schemas import CATEGORICAL_FEATURES, CHECKED_NUMBERS, NUMERIC_FEATURES

# Upper bound on fitted parameter rows collected to the driver. Stage
# parameters hold one row per category label or vector slot; a larger
# table is not a fitted model.
MAX_PARAM_ROWS = 100_000


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted feature stages: category labels in index order, slot ranges."""

    type_labels: tuple[str, ...]
    from_to_labels: tuple[str, ...]
    lo: tuple[float | None, ...] = ()
    hi: tuple[float | None, ...] = ()
    slot_names: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(NUMERIC_FEATURES) + len(self.type_labels) + len(self.from_to_labels)

    def default_slot_names(self) -> tuple[str, ...]:
        return (
            tuple(NUMERIC_FEATURES)
            + tuple(f"type={v}" for v in self.type_labels)
            + tuple(f"fromTo={v}" for v in self.from_to_labels)
        )

    def with_ranges(self, lo: Sequence[float], hi: Sequence[float]) -> FittedFeatures:
        return FittedFeatures(
            self.type_labels, self.from_to_labels, tuple(lo), tuple(hi), self.slot_names or self.default_slot_names()
        )

    @classmethod
    def from_params(cls, params: DataFrame) -> FittedFeatures:
        """Load fitted stages from a parameter table.

        ``params`` has columns stage ('type', 'fromTo' or 'scale'), slot,
        label, lo and hi: one row per category label and one per vector slot.
        """
        rows = params.select("stage", "slot", "label", "lo", "hi").limit(MAX_PARAM_ROWS + 1).collect()
        if len(rows) > MAX_PARAM_ROWS:
            raise ValueError("parameter table is larger than a fitted model can be")
        by_stage: dict[str, list] = {}
        for r in rows:
            by_stage.setdefault(r["stage"], []).append(r)
        types = tuple(r["label"] for r in sorted(by_stage.get("type", []), key=lambda r: r["slot"]))
        kinds = tuple(r["label"] for r in sorted(by_stage.get("fromTo", []), key=lambda r: r["slot"]))
        scale = sorted(by_stage.get("scale", []), key=lambda r: r["slot"])
        return cls(
            types,
            kinds,
            tuple(_number(r["lo"]) for r in scale),
            tuple(_number(r["hi"]) for r in scale),
            tuple(r["label"] for r in scale),
        )


def _number(x) -> float | None:
    return None if x is None else float(x)


# ---------------------------------------------------------------- indexing


def category_index(df: DataFrame) -> DataFrame:
    """Frequency-ranked indexes of ``type`` and ``fromTo``.

    One row per (feature, value) with value's row count ``freq`` and ``idx``:
    rank by count descending, ties by value ascending, minus one. One more
    row per feature has value null, the null count, and idx equal to the
    number of known values: the bucket for null and unseen values.

    The input is read once: a partial aggregation by (type, fromTo) reduces
    it to the distinct pairs, both features are counted from those, and a
    window over the few counted values ranks them.
    """
    pairs = df.groupBy(F.col("type"), from_to("nameOrig", "nameDest").alias("fromTo")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # A zero count per feature makes the null row exist even without nulls.
    zero = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in CATEGORICAL_FEATURES], "feature string, value string, n long"
    )
    per_value = (
        pairs.select(
            F.explode(
                F.array(
                    F.struct(F.lit("type").alias("feature"), F.col("type").alias("value"), "n"),
                    F.struct(F.lit("fromTo").alias("feature"), F.col("fromTo").alias("value"), "n"),
                )
            ).alias("p")
        )
        .select("p.*")
        .unionByName(zero)
        .groupBy("feature", "value")
        .agg(F.sum("n").cast("long").alias("freq"))
    )
    by_feature = Window.partitionBy("feature")
    ranked = by_feature.orderBy(F.col("value").isNull(), F.col("freq").desc(), F.col("value").asc())
    idx = F.when(F.col("value").isNull(), F.count("value").over(by_feature)).otherwise(
        F.row_number().over(ranked) - 1
    )
    return per_value.select("feature", "value", "freq", idx.cast("int").alias("idx"))


def fit_category_labels(df: DataFrame) -> FittedFeatures:
    """Fit both indexers; returns the labels of each in index order."""
    rows = category_index(df).where(F.col("value").isNotNull()).limit(MAX_PARAM_ROWS + 1).collect()
    if len(rows) > MAX_PARAM_ROWS:
        raise ValueError("too many distinct category values to index")
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in rows:
        labels[r["feature"]].append((r["idx"], r["value"]))
    return FittedFeatures(
        tuple(v for _, v in sorted(labels["type"])), tuple(v for _, v in sorted(labels["fromTo"]))
    )


def index_of(c: str | Column, labels: Sequence[str]) -> Column:
    """Index of the value among ``labels`` as a double; len(labels) when
    null or unseen. The match is exact: case and spaces count."""
    x = F.col(c) if isinstance(c, str) else c
    if not labels:
        return F.lit(0.0)
    out = F.when(x == F.lit(labels[0]), F.lit(0.0))
    for i, v in enumerate(labels[1:], start=1):
        out = out.when(x == F.lit(v), F.lit(float(i)))
    return out.otherwise(F.lit(float(len(labels))))


def one_hot_slots(c: str | Column, labels: Sequence[str]) -> list[Column]:
    """One 1.0/0.0 expression per label; an unknown value is all zeros."""
    x = F.col(c) if isinstance(c, str) else c
    return [F.when(x == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in labels]


def one_hot(df: DataFrame, fitted: FittedFeatures, key: str = "txn_id") -> DataFrame:
    """Each row's type and fromTo index and one-hot block."""
    kind = from_to("nameOrig", "nameDest")
    return df.select(
        F.col(key),
        index_of("type", fitted.type_labels).alias("type_idx"),
        index_of(kind, fitted.from_to_labels).alias("fromTo_idx"),
        F.array(*one_hot_slots("type", fitted.type_labels)).alias("type_ohe"),
        F.array(*one_hot_slots(kind, fitted.from_to_labels)).alias("fromTo_ohe"),
    )


# ---------------------------------------------------------------- assembly


def feature_slots(fitted: FittedFeatures) -> list[Column]:
    """The vector slots as double expressions over the raw columns:
    seven numbers, then the type block, then the fromTo block."""
    numeric = [F.col(c).cast("double") for c in CHECKED_NUMBERS]
    numeric.append(hour_of_day("step").cast("double"))
    kind = from_to("nameOrig", "nameDest")
    return numeric + one_hot_slots("type", fitted.type_labels) + one_hot_slots(kind, fitted.from_to_labels)


def assemble_features(df: DataFrame, fitted: FittedFeatures, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Assemble the feature vector as an array of doubles.

    Rows with a null or NaN checked number are dropped, as the assembler
    does; infinity passes. See ``invalid_number_rows`` for the dropped rows.
    """
    return df.where(~has_bad_number(CHECKED_NUMBERS)).select(
        *keep, F.array(*feature_slots(fitted)).alias("features")
    )


# ---------------------------------------------------------------- scaling


def slot_ranges(assembled: DataFrame, width: int, column: str = "features") -> tuple[list[float], list[float]]:
    """Fit the scaler: per-slot minimum and maximum in one aggregation."""
    v = F.col(column)
    aggs = []
    for i in range(width):
        aggs += [F.min(v[i]).alias(f"lo{i}"), F.max(v[i]).alias(f"hi{i}")]
    row = assembled.agg(*aggs).first()
    return [row[f"lo{i}"] for i in range(width)], [row[f"hi{i}"] for i in range(width)]


def slot_range_frame(assembled: DataFrame, fitted: FittedFeatures, column: str = "features") -> DataFrame:
    """Per-slot training minimum and maximum as rows (slot, name, lo, hi)."""
    v = F.col(column)
    width = fitted.width
    names = fitted.slot_names or fitted.default_slot_names()
    aggs = []
    for i in range(width):
        aggs += [F.min(v[i]).alias(f"lo{i}"), F.max(v[i]).alias(f"hi{i}")]
    wide = assembled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.lit(names[i]).alias("name"),
                F.col(f"lo{i}").alias("lo"),
                F.col(f"hi{i}").alias("hi"),
            )
            for i in range(width)
        ]
    )
    return wide.select(F.inline(rows))


def scale_slot(x: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``, or 0.5 when the slot was constant; unclamped.
    A missing bound makes the slot null, which every split sends right."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if lo == hi:
        return F.lit(0.5)
    return (x - F.lit(lo)) / F.lit(hi - lo)


def scaled_slots(slots: Sequence[Column], fitted: FittedFeatures) -> list[Column]:
    if len(fitted.lo) != len(slots):
        raise ValueError(f"scaler fitted on {len(fitted.lo)} slots, vector has {len(slots)}")
    return [scale_slot(x, lo, hi) for x, lo, hi in zip(slots, fitted.lo, fitted.hi)]


def minmax_scale(assembled: DataFrame, fitted: FittedFeatures, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Rescale assembled vectors to the fitted per-slot ranges."""
    v = F.col("features")
    slots = [v[i] for i in range(fitted.width)]
    return assembled.select(*keep, F.array(*scaled_slots(slots, fitted)).alias("scaled"))
