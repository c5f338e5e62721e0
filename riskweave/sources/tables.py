"""Reading the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_stream_path(base_dir: str, name: str) -> str:
    """The table's path as a glob matching exactly that name.

    A file stream source needs a folder, or a glob; written as a one-name
    glob, the same path streams a table stored as a single file or as a
    folder of files.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
