"""Real chances of fraud for the scores of a model that was fitted on balanced classes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def fit_chances(scored: DataFrame, label: str = "isFraud", probability: str = "fraud_probability") -> IsotonicRegressionModel | None:
    """The chance of fraud by score, from all rows whose ``label`` is 0 or 1.

    Of all functions that never fall with the score, it is the closest to the
    labels. Scores are rounded and counted first, so the fit sees a million
    distinct scores at most, however many rows there are. None without rows.
    """
    known = scored.where(F.col(label).isin(0, 1)).select(F.round(probability, SCORE_DECIMALS).alias("score"), F.col(label).cast("double").alias("label"))
    counted = known.groupBy("score").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    if counted.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="fraud_chance").fit(counted)


def with_chances(scored: DataFrame, chances: IsotonicRegressionModel | None, probability: str = "fraud_probability") -> DataFrame:
    """Add ``fraud_chance``, and ``expected_loss``, its product with the amount.

    Between the scores that the chances were learned from they follow a straight
    line; beyond them they stay constant. Both are null without ``chances``.
    """
    if chances is None:
        found = scored.withColumn("fraud_chance", F.lit(None).cast("double"))
    else:
        found = chances.transform(scored.withColumn("score", F.round(probability, SCORE_DECIMALS))).drop("score")
    return found.withColumn("expected_loss", F.col("fraud_chance") * F.col("amount"))
