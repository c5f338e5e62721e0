"""Column names and Spark schemas shared by the training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a wire message, in message order. The spelling
# (oldbalanceOrg but newbalanceOrig) is part of the message format.
WIRE_FIELDS: tuple[str, ...] = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFlaggedFraud",
)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

# Labelled history: a transaction id, the wire fields and the isFraud label,
# in the column order of the stored history.
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

# Raw message envelope as a topic or a landed message table carries it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

# Wire fields holding doubles.
WIRE_DOUBLES: tuple[str, ...] = tuple(f.name for f in WIRE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType))

# Numeric columns that feature assembly requires to be neither null nor NaN,
# in the order they are checked.
CHECKED_NUMBERS: tuple[str, ...] = (
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "newbalanceDest",
    "oldbalanceDest",
)

# Numeric part of the feature vector, in slot order 0-6.
NUMERIC_FEATURES: tuple[str, ...] = CHECKED_NUMBERS + ("HourOfDay",)

# Categorical columns, one-hot encoded after the numeric slots.
CATEGORICAL_FEATURES: tuple[str, ...] = ("type", "fromTo")

# Fields of a scored output record, in record order.
OUTPUT_FIELDS: tuple[str, ...] = ("type", "amount", "fraud_prediction", "fraud_probability")
