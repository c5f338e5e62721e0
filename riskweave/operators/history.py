"""What was known of a transaction's accounts before it took place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAST_COUNTS = ("sent_before", "received_before", "frauds_before", "pair_before")
#: So many transactions a task sorts and counts at a time, however long the log is.
_ROWS_PER_PARTITION = 250_000


def _parts(rows: DataFrame) -> int:
    return max(1, -(-rows.count() // _ROWS_PER_PARTITION))


def transactions_once(log: DataFrame) -> tuple[DataFrame, int]:
    """A log's transactions, copies of one left out, and in how many parts to work on them."""
    partitions = _parts(log)
    rows = log.select("txn_id", "step", "nameOrig", "nameDest", "isFraud")
    return rows.repartition(partitions, "txn_id").dropDuplicates(["txn_id"]), partitions


def _before(events: DataFrame, asked: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Per ``keys`` and step asked for: events, frauds and the last fraud's step, all of earlier steps.

    Events are counted per step first, so an account has one row an hour at
    most, however many transactions it takes part in.
    """
    fraud = F.col("isFraud") == 1
    counted = events.select(*keys, "step", F.lit(1).alias("n"), F.when(fraud, 1).otherwise(0).alias("frauds"), F.when(fraud, F.col("step")).alias("last"))
    places = asked.select(*keys, "step", F.lit(0).alias("n"), F.lit(0).alias("frauds"), F.lit(None).cast("int").alias("last"))
    hourly = counted.unionByName(places).where(F.col("step").isNotNull()).repartition(partitions, *keys, "step").groupBy(*keys, "step")
    hourly = hourly.agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"), F.max("last").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.repartition(partitions, *keys).select(
        *keys, "step",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
        F.coalesce(F.sum("frauds").over(earlier), F.lit(0)).alias("frauds"),
        F.max("last").over(earlier).alias("last"),
    )


def with_past(asked: DataFrame, events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add what ``events`` tell of the accounts of ``asked`` before each row's step.

    ``sent_before`` counts the sender's transactions, ``received_before`` the
    recipient's, ``frauds_before`` the frauds among these, ``pair_before`` those
    between both, and ``last_fraud_step`` is the step of the latest such fraud.
    Both tables have ``step``, ``nameOrig`` and ``nameDest``, the events also
    ``isFraud``, with one row per transaction. A count is null where the row
    lacks its name or the step. ``partitions`` is what :func:`transactions_once`
    gives for the events, which are counted without it.
    """
    partitions = partitions or _parts(events)
    sent = _before(events, asked, ["nameOrig"], partitions).select("nameOrig", "step", F.col("n").alias("sent_before"))
    received = _before(events, asked, ["nameDest"], partitions).select(
        "nameDest", "step", F.col("n").alias("received_before"), F.col("frauds").alias("frauds_before"), F.col("last").alias("last_fraud_step")
    )
    pair = _before(events, asked, ["nameOrig", "nameDest"], partitions).select("nameOrig", "nameDest", "step", F.col("n").alias("pair_before"))
    out = asked
    for counts, keys in ((sent, ["nameOrig", "step"]), (received, ["nameDest", "step"]), (pair, ["nameOrig", "nameDest", "step"])):
        out = out.repartition(partitions, *keys).join(counts.repartition(partitions, *keys), keys, "left")
    return out


def _account_history(log: DataFrame) -> tuple[DataFrame, int]:
    events, partitions = transactions_once(log)
    return with_past(events, events, partitions).select("txn_id", *PAST_COUNTS), partitions


def account_history(log: DataFrame) -> DataFrame:
    """The counts of :func:`with_past` for every transaction of a log, copies of one left out."""
    return _account_history(log)[0]


def with_account_history(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Those ``rows`` whose ``txn_id`` is in the log, with its counts of :func:`account_history`.

    Both sides are matched in the parts that the log is counted in, so a task
    sorts no more of the counts when the log grows.
    """
    past, partitions = _account_history(log)
    return rows.repartition(partitions, "txn_id").join(past.repartition(partitions, "txn_id"), "txn_id")
