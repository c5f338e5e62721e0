"""The labelled history stored by day, safe to load again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.schemas import LABELLED_SCHEMA

DAILY_SCHEMA = T.StructType([*LABELLED_SCHEMA.fields, T.StructField("day", T.IntegerType())])


def read_daily_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, empty before the first load."""
    try:
        return spark.read.schema(DAILY_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAILY_SCHEMA)


def load_daily_history(log: DataFrame, path: str) -> DataFrame:
    """Add the transactions of ``log`` that the history lacks; return the history.

    A transaction belongs to the day of its own step, however late it arrives,
    and to the null day without a step. Copies of a transaction are equal, so
    one is kept. Loading is an append of what is missing: a repeated or
    resumed load adds nothing twice and writes no day without new rows. Only
    the stored days that the log touches are read.
    """
    spark = log.sparkSession
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("int")
    rows = log.select(*LABELLED_SCHEMA.fieldNames(), day.alias("day")).dropDuplicates(["txn_id"])
    days = [r["day"] for r in log.select(day.alias("day")).distinct().collect()]
    touched = F.col("day").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("day").isNull()
    stored = read_daily_history(spark, path).where(touched).select(F.col("txn_id").alias("stored_id"))
    missing = rows.join(stored, F.col("txn_id").eqNullSafe(F.col("stored_id")), "left_anti")
    missing.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return read_daily_history(spark, path)
