"""Classifier metrics from one pass of confusion counts.

Weighted F1 is the per-class F1 weighted by the number of rows whose true
label is that class; it is not the fraud-class F1. Everything is computed
from four conditional counts, so it is one aggregation whatever the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; null is its own value."""
    return df.groupBy(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def full_confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts for all four (label, prediction) pairs in {0, 1}, zeros included."""
    lab, pred = F.col(label), F.col(prediction)
    counts = df.agg(
        *[
            F.count_if((lab == float(a)) & (pred == float(b))).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(float(a)).alias("label"), F.lit(float(b)).alias("prediction"), F.col(f"c{a}{b}").alias("n")
            )
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return counts.select(F.inline(cells))


def _f1(tp: Column, predicted: Column, actual: Column) -> Column:
    # 2PR / (P + R) simplifies to 2 tp / (predicted + actual); 0 when undefined.
    denom = predicted + actual
    return F.when((denom > 0) & (tp > 0), F.lit(2.0) * tp / denom).otherwise(F.lit(0.0))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy and support-weighted F1 over rows labelled 0 or 1."""
    lab, pred = F.col(label), F.col(prediction)
    rows = df.where(lab.isin(0.0, 1.0) & pred.isin(0.0, 1.0))
    c = rows.agg(
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    f1_0 = _f1(tn, tn + fn, tn + fp)
    f1_1 = _f1(tp, tp + fp, tp + fn)
    return c.select(
        n.cast("long").alias("n"),
        F.when(n > 0, (tn + tp) / n).alias("accuracy"),
        F.when(n > 0, (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n).alias("f1"),
    )


def best_threshold(df: DataFrame, label: str, probability: str, decimals: int = 6) -> DataFrame:
    """One row: area under the ROC curve, and the threshold with the highest F1.

    Every probability that occurs, rounded to ``decimals``, is a candidate; the
    highest wins a tie. Rows are first counted per rounded probability, so the
    running totals pass over at most ``10**decimals + 1`` rows at any input size.
    """
    fraud = F.col(label) == 1
    per_value = (
        df.where(F.col(label).isin(0, 1))
        .groupBy(F.round(probability, decimals).alias("threshold"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("n_fraud"))
    )
    down = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    running = per_value.select(
        "*",
        F.sum("n").over(down).alias("flagged"),
        F.sum("n_fraud").over(down).alias("caught"),
        F.sum("n_fraud").over(whole).alias("frauds"),
        F.sum(F.col("n") - F.col("n_fraud")).over(whole).alias("others"),
    )
    f1 = 2 * F.col("caught") / (F.col("flagged") + F.col("frauds"))
    # Pairs of a fraud here and another row below it; equal probabilities count half.
    below = F.col("others") - (F.col("flagged") - F.col("caught")) + (F.col("n") - F.col("n_fraud")) / 2
    total = running.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("n_fraud"), F.lit(0)).alias("n_fraud"),
        F.sum(F.col("n_fraud") * below).alias("ordered_pairs"),
        F.max(F.struct(f1.alias("f1"), "threshold", "flagged", "caught")).alias("best"),
    )
    pairs = F.col("n_fraud").cast("double") * (F.col("n") - F.col("n_fraud"))

    def known(value: Column) -> Column:
        return F.when(F.col("n_fraud") > 0, value)

    return total.select(
        "n",
        "n_fraud",
        F.when(pairs > 0, F.col("ordered_pairs") / pairs).alias("auc"),
        known(F.col("best.threshold")).alias("threshold"),
        known(F.col("best.flagged")).alias("n_flagged"),
        known(F.col("best.caught") / F.col("best.flagged")).alias("precision"),
        known(F.col("best.caught") / F.col("n_fraud")).alias("recall"),
        known(F.col("best.f1")).alias("f1"),
    )
