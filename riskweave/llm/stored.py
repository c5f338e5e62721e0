"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
