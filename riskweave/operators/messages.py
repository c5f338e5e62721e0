"""Wire messages: decoding, quarantine classification and output encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.features import from_to, has_bad_number
from riskweave.functions.json_codec import decode_column, normalize_json_text, object_entries, record_to_json
from riskweave.schemas import CHECKED_NUMBERS, OUTPUT_FIELDS, WIRE_DOUBLES, WIRE_FIELDS, WIRE_SCHEMA

REASON_UNDECODABLE = "undecodable"
REASON_NO_FROM_TO = "no_from_to"
REASON_BAD_NUMBER = "bad_number"
REASON_SCORED = "scored"


def decode_messages(df: DataFrame, keep: Sequence[str] = ("msg_id",), value: str = "value") -> DataFrame:
    """Decode message bytes into the ten typed wire fields, never failing.

    ``value`` is read as UTF-8 text holding one JSON object, with white space
    around it allowed. Null, empty, broken, truncated, non-object or
    array-wrapped values give every field null; names are case-sensitive;
    unknown fields are ignored; a wrongly typed field is null on its own.
    The decoded struct is produced by a generator, so the JSON is parsed
    once per message even when later filters refer to several fields.
    """
    return decode_column(df, F.col(value).cast("string"), WIRE_SCHEMA, keep)


def undecodable(cols: Sequence[str] = WIRE_FIELDS) -> Column:
    """True when every decoded wire field is null."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNull()
    return out


def drop_reason() -> Column:
    """Why the scoring job drops a decoded message, or null when it scores it.

    The first that applies of: undecodable (every field null), no_from_to
    (unknown sender-recipient kind), bad_number (a checked number is null
    or NaN).
    """
    return (
        F.when(undecodable(), F.lit(REASON_UNDECODABLE))
        .when(from_to("nameOrig", "nameDest").isNull(), F.lit(REASON_NO_FROM_TO))
        .when(has_bad_number(CHECKED_NUMBERS), F.lit(REASON_BAD_NUMBER))
        .otherwise(F.lit(None).cast("string"))
    )


def with_drop_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", drop_reason())


def repair_messages(df: DataFrame, keep: Sequence[str] = ("msg_id",), value: str = "value") -> DataFrame:
    """Decode messages whose content is right but spelt in another way.

    An array that holds one object stands for it; a field name that differs from
    a wire field's only by case stands for that, unless the exact name or another
    such name is there too; in a numeric field, a string that is exactly a JSON
    number stands for the number. All else decodes as in :func:`decode_messages`,
    except that invalid JSON gives every field null.
    """
    text = normalize_json_text(F.col(value).cast("string"))
    listed = df.select(*keep, text.alias("_text"))
    inner = F.when(F.col("_text").rlike(r"(?s)^\[.*\]\z"), F.regexp_replace("_text", r"^\[\s*|\s*\]\z", "")).otherwise(F.col("_text"))
    # The generator keeps the parse from being repeated for every field.
    entries = listed.select(*keep, inner.alias("_text")).select(*keep, F.explode(F.array(object_entries(F.col("_text")))).alias("_entries"))

    def field(f: T.StructField) -> Column:
        exact = F.filter("_entries", lambda e: e["key"] == f.name)
        alike = F.filter("_entries", lambda e: F.lower(e["key"]) == f.name.lower())
        one_name = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
        found = F.try_element_at(F.when(F.size(exact) > 0, exact).when(one_name, alike), F.lit(-1))["value"]
        if isinstance(f.dataType, T.StringType):
            return found
        fraction = "" if isinstance(f.dataType, T.IntegerType) else r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
        return F.when(found.rlike(rf"^-?(0|[1-9][0-9]*){fraction}\z"), found.try_cast(f.dataType))

    return entries.select(*keep, *(field(f).alias(f.name) for f in WIRE_SCHEMA.fields))


def encode_predictions(scored: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """The output record: a JSON object of type, amount, fraud_prediction and
    fraud_probability in that order, null fields omitted."""
    return scored.select(*keep, record_to_json(*OUTPUT_FIELDS, doubles=("amount",)).alias("value"))


def encode_rows(df: DataFrame, keep: Sequence[str] = ("txn_id",), name: str = "json") -> DataFrame:
    """Every row as one JSON object of all its columns, null fields omitted."""
    doubles = tuple(f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType))
    return df.select(*keep, record_to_json(*df.columns, doubles=doubles).alias(name))


def wire_message_values(df: DataFrame) -> DataFrame:
    """Publishable messages: no key, value = UTF-8 JSON of the ten wire fields."""
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(record_to_json(*WIRE_FIELDS, doubles=WIRE_DOUBLES), "UTF-8").alias("value"),
    )
