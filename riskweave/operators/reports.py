"""Monitoring reports over labelled history, scored rows and the message stream.

All are single grouped aggregations: Spark combines partial counts on the map
side, so a hot key (one clearing merchant receives a tenth of all rows)
ships one partial row per partition instead of its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.features import from_to, hour_of_day, is_bad_number
from riskweave.operators.messages import REASON_SCORED
from riskweave.schemas import NUMERIC_FEATURES

# Hour 1 starts at 2026-01-01 00:00 UTC, as unix microseconds.
MONTH_START_MICROS = 1_767_225_600_000_000
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def _clean_sum(amount: Column) -> Column:
    """Sum of values that are neither null nor NaN; 0.0 when there are none."""
    return F.coalesce(F.sum(F.when(~is_bad_number(amount), amount)), F.lit(0.0))


def fraud_by_type_and_from_to(txn: DataFrame) -> DataFrame:
    """Rows, frauds, flags and total amount per (type, fromTo).

    ``total_amount`` is Spark's SUM: nulls skipped, NaN when any amount is
    NaN, null when no amount is present.
    """
    return txn.groupBy(F.col("type"), from_to().alias("fromTo")).agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("isFraud") == 1).alias("n_fraud"),
        _count(F.col("isFlaggedFraud") == 1).alias("n_flagged"),
        F.sum("amount").alias("total_amount"),
    )


def fraud_by_hour_of_day(txn: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per hour of day (sign kept, null its own group)."""
    labelled = _count(F.col("isFraud").isin(0, 1))
    n_fraud = _count(F.col("isFraud") == 1)
    return txn.groupBy(hour_of_day().alias("HourOfDay")).agg(
        F.count(F.lit(1)).alias("n"),
        n_fraud.alias("n_fraud"),
        F.when(labelled > 0, n_fraud / labelled).alias("fraud_rate"),
    )


def volume_by_step(txn: DataFrame) -> DataFrame:
    """Rows, frauds and clean amount per step; late rows count in their own step."""
    return txn.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("isFraud") == 1).alias("n_fraud"),
        _clean_sum(F.col("amount")).alias("total_amount"),
    )


def flag_rule_by_type(txn: DataFrame) -> DataFrame:
    """Per type: frauds, flags, caught frauds, false alarms and the flag's recall."""
    fraud, flag = F.col("isFraud") == 1, F.col("isFlaggedFraud") == 1
    n_fraud, n_caught = _count(fraud), _count(fraud & flag)
    return txn.groupBy("type").agg(
        n_fraud.alias("n_fraud"),
        _count(flag).alias("n_flagged"),
        n_caught.alias("n_caught"),
        _count(flag & (F.col("isFraud") == 0)).alias("n_false_alarm"),
        F.when(n_fraud > 0, n_caught / n_fraud).alias("recall"),
    )


def recipient_exposure(txn: DataFrame) -> DataFrame:
    """Per recipient: rows, frauds, distinct senders and clean money received.

    Two aggregation steps, both with map-side combining: first by
    (recipient, sender), then by recipient. A hot recipient is spread over
    its senders in the first shuffle and reaches the second as one partial
    row per partition, so no task receives its raw rows.
    """
    amount = F.col("amount")
    per_pair = txn.groupBy("nameDest", "nameOrig").agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("isFraud") == 1).alias("n_fraud"),
        F.sum(F.when(~is_bad_number(amount), amount)).alias("received"),
    )
    return per_pair.groupBy("nameDest").agg(
        F.sum("n").alias("n"),
        F.sum("n_fraud").alias("n_fraud"),
        F.count("nameOrig").alias("n_senders"),
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"),
    )


def sender_activity(txn: DataFrame) -> DataFrame:
    """Per sender: rows, frauds, flags, servable rows and first and last step."""
    return txn.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("isFraud") == 1).alias("n_fraud"),
        _count(F.col("isFlaggedFraud") == 1).alias("n_flagged"),
        _count(from_to().isNotNull()).alias("n_servable"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def score_distribution(scored: DataFrame, label: str = "isFraud") -> DataFrame:
    """Histogram of probabilities by tenths (1.0 in bucket 9), all ten buckets."""
    bucket = F.least(F.floor(F.col("fraud_probability") * 10), F.lit(9)).cast("int")
    counts = scored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col(label) == 1).alias("n_fraud"),
        F.avg("fraud_probability").alias("mean_probability"),
    )
    # Ten fixed buckets: a ten-row frame joined to at most ten counted rows.
    buckets = scored.sparkSession.range(10).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
        "mean_probability",
    )


def risk_by_type_and_from_to(scored: DataFrame) -> DataFrame:
    """Scored rows, predicted frauds and mean probability per (type, fromTo)."""
    return scored.groupBy("type", "fromTo").agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("fraud_prediction") == 1.0).alias("n_predicted"),
        F.avg("fraud_probability").alias("mean_probability"),
    )


def drop_reason_counts(classified: DataFrame) -> DataFrame:
    """Messages per (partition, reason), with 'scored' for kept messages."""
    reason = F.coalesce(F.col("reason"), F.lit(REASON_SCORED))
    return classified.groupBy(F.col("partition_no"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def unseen_category_counts(decoded: DataFrame, type_labels: Sequence[str], from_to_labels: Sequence[str]) -> DataFrame:
    """Values of type and fromTo outside the fitted labels (null included).

    Pre-aggregates by (type, fromTo) before splitting into the two features,
    so the input is shuffled once, as partial counts.
    """
    pairs = decoded.groupBy(F.col("type"), from_to().alias("fromTo")).agg(F.count(F.lit(1)).alias("n"))
    t_unknown = F.col("type").isNull() | ~F.col("type").isin(*type_labels)
    k_unknown = F.col("fromTo").isNull() | ~F.col("fromTo").isin(*from_to_labels)
    exploded = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("type").alias("feature"), F.col("type").alias("value"), t_unknown.alias("unknown"), "n"),
                F.struct(
                    F.lit("fromTo").alias("feature"), F.col("fromTo").alias("value"), k_unknown.alias("unknown"), "n"
                ),
            )
        ).alias("p")
    ).select("p.*")
    return exploded.where("unknown").groupBy("feature", "value").agg(F.sum("n").alias("n"))


def out_of_range_features(decoded: DataFrame, lo: Sequence[float], hi: Sequence[float]) -> DataFrame:
    """Per numeric slot: values below and above the scaler's training range.

    ``max_seen`` is the largest value above the range (null when none).
    One aggregation over the seven slots, then unpivoted to seven rows.
    """
    exprs = {c: (F.col(c) if c != "HourOfDay" else hour_of_day()).cast("double") for c in NUMERIC_FEATURES}
    aggs = []
    for i, (name, x) in enumerate(exprs.items()):
        present = ~is_bad_number(x)
        # A missing bound counts nothing on its side.
        below = present & (x < F.lit(lo[i])) if lo[i] is not None else F.lit(False)
        above = present & (x > F.lit(hi[i])) if hi[i] is not None else F.lit(False)
        aggs += [
            F.count_if(below).alias(f"b{i}"),
            F.count_if(above).alias(f"a{i}"),
            F.max(F.when(above, x)).alias(f"m{i}"),
        ]
    wide = decoded.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.col(f"b{i}").alias("n_below"),
                F.col(f"a{i}").alias("n_above"),
                F.col(f"m{i}").alias("max_seen"),
            )
            for i, name in enumerate(exprs)
        ]
    )
    return wide.select(F.inline(rows))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(DAY_MICROS)).cast("int"))


def score_by_day(scored: DataFrame, ts: str = "broker_ts") -> DataFrame:
    """Scored rows, predicted frauds and mean probability per UTC day."""
    return scored.groupBy(utc_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        _count(F.col("fraud_prediction") == 1.0).alias("n_predicted"),
        F.avg("fraud_probability").alias("mean_probability"),
    )


def arrival_lag(ts: str = "broker_ts") -> Column:
    """Whole hours from a message's step to its arrival; negative if the step lies ahead."""
    arrival_step = F.floor((F.unix_micros(F.col(ts)) - F.lit(MONTH_START_MICROS)) / F.lit(HOUR_MICROS)) + 1
    return (arrival_step - F.col("step")).cast("long")


def late_message_counts(decoded: DataFrame, ts: str = "broker_ts") -> DataFrame:
    """Per UTC arrival day: decodable messages, late ones and the largest lag.

    arrival_step is the whole hours since the month start plus one; lag is
    arrival_step - step, and a message is late when lag >= 1.
    """
    lag = arrival_lag(ts)
    day = utc_day(ts)
    return (
        decoded.where(F.col("step").isNotNull())
        .select(day.alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("lag") >= 1).alias("n_late"),
            F.max("lag").alias("max_lag"),
        )
    )


def model_flag_agreement(scored: DataFrame) -> DataFrame:
    """Per (type, fromTo): scored rows, and how often the model's prediction
    and the existing flag agree or disagree on fraud."""
    model, flag = F.col("fraud_prediction") == 1.0, F.col("isFlaggedFraud") == 1
    return scored.groupBy("type", "fromTo").agg(
        F.count(F.lit(1)).alias("n"),
        _count(model & flag).alias("n_both"),
        _count(model & ~F.coalesce(flag, F.lit(False))).alias("n_model_only"),
        _count(flag & (F.col("fraud_prediction") == 0.0)).alias("n_flag_only"),
    )


def resend_counts(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, and how many re-send the exact bytes of
    an earlier message (smaller msg_id) anywhere in the log.

    The first copy of each value is found with a grouped ``min_by`` (map-side
    combined, so a value sent a million times costs one partial row per
    partition), then counted per partition; no join and no window. Values
    are grouped by their SHA-256 digest, so the shuffle carries 32 bytes per
    distinct message instead of the message body.
    """
    firsts = (
        messages.where(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("digest"))
        .agg(F.min_by("partition_no", "msg_id").alias("partition_no"))
        .groupBy("partition_no")
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    per_partition = messages.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("n_valued")
    )
    return per_partition.join(firsts, "partition_no", "left").select(
        "partition_no",
        "n",
        (F.col("n_valued") - F.coalesce("n_first", F.lit(0))).alias("n_resent"),
    )


_PLACED = "nameOrig is not null and step is not null"


def _per_sender_step(txn: DataFrame) -> DataFrame:
    """Rows, frauds, labelled rows and clean amount per (sender, step)."""
    amount = F.col("amount")
    return (
        txn.groupBy("nameOrig", "step")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _count(F.col("isFraud") == 1).alias("n_fraud"),
            _count(F.col("isFraud").isin(0, 1)).alias("n_labelled"),
            F.coalesce(F.sum(F.when(~is_bad_number(amount), amount)), F.lit(0.0)).alias("amount"),
        )
    )


def _rolling(span: int) -> Window:
    return Window.partitionBy("nameOrig").orderBy("step").rangeBetween(-(span - 1), 0)


def sender_velocity(txn: DataFrame, span: int = 24) -> DataFrame:
    """Per sender and step: transactions and clean amount in that step, and
    over the ``span`` steps ending at it (a rolling day for hourly steps).

    Rows are first combined per (sender, step) with map-side partial
    aggregation; the range window then runs over at most one row per step
    of each sender, so even a sender holding a third of all rows gives a
    window partition bounded by the number of steps, not by its rows.
    Rows without a sender or a step belong to no account's history and are
    left out.
    """
    rolling = _rolling(span)
    return _per_sender_step(txn.where(_PLACED)).select(
        "nameOrig",
        "step",
        "n",
        "amount",
        F.sum("n").over(rolling).alias("n_window"),
        F.sum("amount").over(rolling).alias("amount_window"),
    )


def velocity_fraud_rate(txn: DataFrame, span: int = 24) -> DataFrame:
    """Fraud rate by sender velocity band.

    A transaction's velocity is its sender's transaction count over the
    ``span`` steps ending at its step; bands are powers of two (1, 2-3, 4-7,
    ...), labelled by their lower bound. Rows without a sender or a step have
    no velocity and form the null band, so the bands add up to the table. Built on the same (sender, step)
    pre-aggregates as :func:`sender_velocity`, so no raw rows are joined or
    windowed.
    """
    unplaced = _per_sender_step(txn.where(f"not ({_PLACED})")).withColumn("velocity", F.lit(None).cast("long"))
    per_step = _per_sender_step(txn.where(_PLACED)).withColumn("velocity", F.sum("n").over(_rolling(span))).unionByName(unplaced)
    # Highest power of two not above the velocity, from its bit length (exact).
    band = F.pow(F.lit(2.0), F.length(F.bin(F.col("velocity"))) - 1).cast("long")
    return per_step.groupBy(band.alias("velocity_band")).agg(
        F.sum("n").alias("n"),
        F.sum("n_fraud").alias("n_fraud"),
        F.when(F.sum("n_labelled") > 0, F.sum("n_fraud") / F.sum("n_labelled")).alias("fraud_rate"),
    )


def top_fraud_recipients(txn: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` recipients receiving the most frauds (ties by name):
    candidates for mule accounts. Rows without a recipient name no account.

    Counts are combined per recipient on the map side; the top-k then runs
    as a per-partition top-k merged once, so nothing is sorted globally.
    """
    per_recipient = txn.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(
        _count(F.col("isFraud") == 1).alias("n_fraud"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when((F.col("isFraud") == 1) & ~is_bad_number("amount"), F.col("amount"))), F.lit(0.0)).alias(
            "fraud_amount"
        ),
    )
    ranked = per_recipient.where(F.col("n_fraud") > 0).orderBy(
        F.col("n_fraud").desc(), F.col("nameDest")
    )
    return ranked.limit(k).select("nameDest", "n", "n_fraud", "fraud_amount")


def predicted_fraud_recipients(scored: DataFrame, k: int = 20, ts: str = "broker_ts") -> DataFrame:
    """Per UTC day, the ``k`` recipients of most predicted frauds (ties by name)
    with their share of the day's predicted frauds, singly and added up.

    Frauds are counted per day and recipient first, and each task keeps only
    its own top ``k`` of a day before they meet.
    """
    counts = scored.where(F.col("fraud_prediction") == 1.0).groupBy(utc_day(ts).alias("day"), "nameDest").agg(F.count(F.lit(1)).alias("n_predicted"))
    order = Window.partitionBy("day").orderBy(F.col("n_predicted").desc(), "nameDest")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = counts.groupBy(F.col("day").alias("total_day")).agg(F.sum("n_predicted").alias("n_day"))
    so_far = Window.partitionBy("day").orderBy("rank")
    return top.join(totals, F.col("day").eqNullSafe(F.col("total_day"))).select(
        "day",
        "rank",
        "nameDest",
        "n_predicted",
        (F.col("n_predicted") / F.col("n_day")).alias("share"),
        (F.sum("n_predicted").over(so_far) / F.col("n_day")).alias("cumulative_share"),
    )
