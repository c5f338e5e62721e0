"""Models kept as versions, one of them in service.

A release first writes the model to a folder of its own and only then appends
one record, a single small file, to the release log. The log alone says which
version serves. A release that breaks off at any point leaves no record, so
the version before it goes on serving; its folder is never read. One process
at a time releases models below a root folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOG_SCHEMA = "number long, name string, version string"


class ModelVersion(NamedTuple):
    name: str
    path: str


def _served(spark: SparkSession, root: str) -> tuple[int, list[ModelVersion]]:
    """The number of log records, and the versions a roll-back can return to, the serving one last."""
    try:
        records = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/releases").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        records = []
    served: list[ModelVersion] = []
    for r in records:
        if r["version"] is None:
            served.pop()
        else:
            served.append(ModelVersion(r["name"], f"{root}/versions/{r['version']}"))
    return len(records), served


def _record(spark: SparkSession, root: str, number: int, name: str | None, version: str | None) -> None:
    spark.createDataFrame([(number, name, version)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def in_service(spark: SparkSession, root: str) -> ModelVersion | None:
    """The version that serves, or None before the first release."""
    _, served = _served(spark, root)
    return served[-1] if served else None


def release(spark: SparkSession, root: str, name: str, save: Callable[[str], None]) -> ModelVersion:
    """Put a new version into service; ``save`` writes the model to the folder it is given."""
    version = uuid.uuid4().hex
    path = f"{root}/versions/{version}"
    save(path)
    number, _ = _served(spark, root)
    _record(spark, root, number, name, version)
    return ModelVersion(name, path)


def roll_back(spark: SparkSession, root: str) -> ModelVersion:
    """Return to the version that served before the present one."""
    number, served = _served(spark, root)
    if len(served) < 2:
        raise ValueError("there is no earlier version to return to")
    _record(spark, root, number, None, None)
    return served[-2]
