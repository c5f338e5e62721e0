"""Session helpers: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, sinks, saved models and lineage cuts all go below
    it, so they survive the loss of an executor. When the setting is unset
    and the session runs in local mode, a fresh local folder is made and set;
    on a cluster an unset setting is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    try:
        sc = spark.sparkContext
    except NotImplementedError:
        # A remote (Connect) session: the setting must be given.
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if not root:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster") from None
        return root.rstrip("/")
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root.rstrip("/") + "/rdd")
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweave-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder below the work folder for one job run."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
