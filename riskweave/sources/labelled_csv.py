"""Labelled history as CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.schemas import LABELLED_SCHEMA


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, overwriting; nulls as empty fields,
    empty texts as a pair of quotes.

    A text with a line break stops the job: files with such texts could not be
    split, and large ones are read in parts.
    """
    for name, kind in df.dtypes:
        if kind == "string":
            broken = F.raise_error(F.lit(f"column {name} holds a line break, which CSV history cannot carry"))
            df = df.withColumn(name, F.when(F.col(name).rlike(r"[\r\n]"), broken.cast("string")).otherwise(F.col(name)))
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_labelled_csv(
    spark: SparkSession, path: str, schema: T.StructType = LABELLED_SCHEMA, infer: bool = False
) -> DataFrame:
    """Read labelled history from CSV files with a header.

    With the explicit schema (default), every file's header must name the
    schema's columns in order (``enforceSchema=false``), so a reordered or
    misnamed file is refused instead of read by position. An empty field is
    null; text keeps its padding. With ``infer=True`` the types are inferred
    (an extra pass) and ``txn_id`` is cast back to BIGINT.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "\u0001")  # never written; an empty field is null by itself
        .option("emptyValue", "")
        .option("nanValue", "NaN")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if infer:
        df = reader.option("inferSchema", True).csv(path)
        return df.withColumn("txn_id", F.col("txn_id").cast("bigint"))
    return reader.schema(schema).option("enforceSchema", False).csv(path)
