"""How far the stream's features have moved from the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.features import is_bad_number
from riskweave.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskweave.session import work_dir


def _feature_values(df: DataFrame, history: int) -> DataFrame:
    """One row per used value: nulls and NaN are values of no number, while a
    null category is a value of its own."""
    none, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    numbers = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), text.alias("text")) for c in NUMERIC_FEATURES]
    categories = [F.struct(F.lit(c).alias("feature"), none.alias("number"), F.col(c).alias("text")) for c in CATEGORICAL_FEATURES]
    used = F.col("feature").isin(*CATEGORICAL_FEATURES) | ~is_bad_number("number")
    rows = df.select(F.inline(F.array(*numbers, *categories))).where(used)
    return rows.select("*", F.lit(history).alias("in_history"), F.lit(1 - history).alias("in_stream"))


def feature_drift(history: DataFrame, stream: DataFrame) -> DataFrame:
    """Distance from 0 to 1 between both distributions of every feature.

    Numbers use the largest gap between the cumulative shares, categories half
    the summed gaps between the shares. A feature without values on one side
    has a null distance.

    Equal values are combined before the shuffle, so a value that most rows
    share costs nothing. The distinct values are dealt by range: each part
    accumulates on its own and starts from the totals of the parts before it,
    of which there is one row per feature and part.
    """
    spark = history.sparkSession
    work_dir(spark)
    values = _feature_values(history, 1).unionByName(_feature_values(stream, 0))
    counts = values.groupBy("feature", "number", "text").agg(F.sum("in_history").alias("h"), F.sum("in_stream").alias("s"))
    ranged = counts.repartitionByRange("feature", "number", "text").withColumn("part", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("feature", "part").agg(F.sum("h").alias("part_h"), F.sum("s").alias("part_s")).select(
        "feature",
        "part",
        *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in "hs"],
        *[F.sum(f"part_{c}").over(whole).alias(f"{c}_all") for c in "hs"],
    )
    upto = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)

    def reached(side: str):
        return (F.col(f"{side}_before") + F.sum(side).over(upto)) / F.nullif(F.col(f"{side}_all"), F.lit(0))

    def share(side: str):
        return F.col(side) / F.nullif(F.col(f"{side}_all"), F.lit(0))

    gaps = ranged.join(F.broadcast(starts), ["feature", "part"]).select(
        "feature", "h", "s", F.abs(reached("h") - reached("s")).alias("cumulative"), F.abs(share("h") - share("s")).alias("single")
    )
    categorical = F.col("feature").isin(*CATEGORICAL_FEATURES)
    found = gaps.groupBy("feature").agg(
        F.sum("h").alias("h"), F.sum("s").alias("s"), F.max("cumulative").alias("largest"), (F.sum("single") / 2).alias("half")
    )
    features = spark.createDataFrame([(c,) for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)], "feature string")
    return features.join(found, "feature", "left").select(
        "feature",
        F.coalesce("h", F.lit(0)).alias("n_history"),
        F.coalesce("s", F.lit(0)).alias("n_stream"),
        F.when(categorical, F.col("half")).otherwise(F.col("largest")).alias("distance"),
    )
