"""Feature engineering on transactions: the training and serving projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.features import (
    bad_number_count,
    first_bad_number,
    from_to,
    has_bad_number,
    hour_of_day,
    label_of,
)
from riskweave.schemas import CHECKED_NUMBERS, WIRE_FIELDS


def training_features(df: DataFrame, label_col: str = "isFraud") -> DataFrame:
    """Add ``fromTo``, ``HourOfDay`` and ``label``; drop the raw label.

    No row is dropped: rows with an unknown sender-recipient kind stay in
    training (the stream drops them, see :func:`serving_features`).
    """
    out = df.withColumns(
        {
            "fromTo": from_to("nameOrig", "nameDest"),
            "HourOfDay": hour_of_day("step"),
            "label": label_of(label_col),
        }
    )
    return out.drop(label_col)


def add_serving_columns(df: DataFrame) -> DataFrame:
    """Add ``fromTo`` and ``HourOfDay`` without filtering."""
    return df.withColumns({"fromTo": from_to("nameOrig", "nameDest"), "HourOfDay": hour_of_day("step")})


def serving_features(df: DataFrame) -> DataFrame:
    """Serving features: ``fromTo`` and ``HourOfDay``, dropping rows whose
    sender-recipient kind is unknown, as the scoring stream does."""
    return add_serving_columns(df).where(F.col("fromTo").isNotNull())


def wire_projection(df: DataFrame) -> DataFrame:
    """The ten wire fields, in message order; no id and no label."""
    return df.select(*WIRE_FIELDS)


def valid_number_rows(df: DataFrame) -> DataFrame:
    """Rows whose checked numbers are all present and not NaN (assembly keeps these)."""
    return df.where(~has_bad_number(CHECKED_NUMBERS))


def invalid_number_rows(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Quarantine of the rows feature assembly drops silently.

    One row per input row with a null or NaN checked number: the key, the
    first offending column in check order and how many of them are bad.
    """
    return df.where(has_bad_number(CHECKED_NUMBERS)).select(
        F.col(key),
        first_bad_number(CHECKED_NUMBERS).alias("bad_column"),
        bad_number_count(CHECKED_NUMBERS).alias("n_bad"),
    )
