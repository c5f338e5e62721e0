"""Class balancing, sampling and train/test splitting.

Each operation comes in two forms: Spark's native seeded sampling, which is
what a user of ``sample``/``randomSplit`` expects, and a keyed-hash form
that selects the same rows on any partition layout and can be checked in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.hashing import TWO_POW_32, unit_hash


@dataclass(frozen=True)
class ClassCounts:
    n0: int
    n1: int
    n_other: int

    @property
    def ratio(self) -> float | None:
        """Minority-to-majority ratio n1 / n0, or None when a class is empty."""
        if self.n0 == 0 or self.n1 == 0:
            return None
        return self.n1 / self.n0

    @property
    def keep_fraction(self) -> float | None:
        """Share of class 0 to keep: the ratio capped at 1."""
        r = self.ratio
        return None if r is None else min(r, 1.0)


def class_count_frame(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: n0, n1, n_other (null or any other label) and ratio n1 / n0.

    A single aggregation with map-side partial counts, so it scales with
    the input and shuffles one row per partition.
    """
    lab = F.col(label)
    agg = df.agg(
        F.count_if(lab == 0).alias("n0"),
        F.count_if(lab == 1).alias("n1"),
        F.count_if(lab.isNull() | ((lab != 0) & (lab != 1))).alias("n_other"),
    )
    ratio = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.col("n1") / F.col("n0"))
    return agg.select("n0", "n1", "n_other", ratio.cast("double").alias("ratio"))


def class_counts(df: DataFrame, label: str = "label") -> ClassCounts:
    """Class counts as driver-side numbers (one tiny aggregate row)."""
    row = class_count_frame(df, label).first()
    return ClassCounts(int(row["n0"]), int(row["n1"]), int(row["n_other"]))


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isin(0.0, 1.0))


def undersample_by_hash(
    df: DataFrame,
    key: str = "txn_id",
    label: str = "label",
    seed: int = 42,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Keep every class-1 row and a keyed-hash share of class 0 of about n1.

    A class-0 row stays when ``unit_hash('balance:<seed>:', key)`` is below
    ``min(n1 / n0, 1)``. With an empty class, every row labelled 0 or 1
    stays. Rows with another or a null label are dropped.
    """
    counts = counts or class_counts(df, label)
    labelled = _labelled(df, label)
    frac = counts.keep_fraction
    if frac is None:
        return labelled
    keep = (F.col(label) == 1.0) | (unit_hash(f"balance:{seed}:", key) < F.lit(frac))
    return labelled.where(keep)


def undersample_random(
    df: DataFrame,
    label: str = "label",
    seed: int = 42,
    counts: ClassCounts | None = None,
) -> DataFrame:
    """Keep every class-1 row and a seeded Bernoulli sample of class 0 at n1 / n0.

    Native sampling: the rows picked depend on the partition layout.
    """
    counts = counts or class_counts(df, label)
    labelled = _labelled(df, label)
    frac = counts.keep_fraction
    if frac is None:
        return labelled
    majority = labelled.where(F.col(label) == 0.0).sample(False, frac, seed)
    minority = labelled.where(F.col(label) == 1.0)
    return majority.unionByName(minority)


def hash_part(key: str | Column = "txn_id", train_share: float = 0.8, seed: int = 42) -> Column:
    """'train' when ``unit_hash('split:<seed>:', key) < train_share``, else 'test'."""
    return F.when(unit_hash(f"split:{seed}:", key) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("test")
    )


def random_part(train_share: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'test' from Spark's seeded per-row uniform draw.

    Drawn once per row in one projection, so the parts are disjoint and
    complete by construction, unlike two independently evaluated samples.
    """
    return F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def random_split_frames(df: DataFrame, train_share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Spark's ``randomSplit`` into (train, test) with weights
    ``[train_share, 1 - train_share]``. Each part samples the input
    separately, so the input should be deterministic (a table, or a
    checkpoint) for the parts to be disjoint and complete."""
    train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
    return train, test


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample without replacement: each row kept with ``fraction``."""
    return df.sample(False, fraction, seed)


def any_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, unordered: the cheapest limit, no sort."""
    return df.limit(n)


def first_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The ``n`` rows smallest in ``order_by``: a per-partition top-n, then a merge."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def weighted_sample(df: DataFrame, stratum: Column, size: int, weight: str = "amount", key: str = "txn_id", seed: int = 42) -> DataFrame:
    """``size`` rows of every ``stratum``, or all if it has fewer, rows of large ``weight`` being likelier.

    Every row draws a waiting time, the shorter the larger its weight, from a
    hash of its key; the shortest ``size`` of a stratum are taken and numbered
    in ``draw``. So a sample of half the size is its first half, and the table's
    layout doesn't matter. Copies of a key count once, and rows without a finite
    weight above 0 never. Each task keeps its own shortest rows only, so a
    stratum of any size moves no more than these.
    """
    usable = df.where((F.col(weight) > 0) & (F.col(weight) < float("inf")))
    drawn = unit_hash(f"audit:{seed}:", key) + F.lit(1 / TWO_POW_32)
    timed = usable.withColumns({"_stratum": stratum, "_wait": -F.log(drawn) / F.col(weight)})
    draw = F.dense_rank().over(Window.partitionBy("_stratum").orderBy("_wait", key))
    return timed.withColumn("draw", draw).where(F.col("draw") <= size).dropDuplicates([key]).drop("_stratum", "_wait")
