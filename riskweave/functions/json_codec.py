"""JSON decoding and encoding of wire records with Spark's JSON functions.

Decoding follows Spark's permissive reader: a wrongly typed field is null on
its own, names are case-sensitive, unknown fields are ignored and the NaN
token is a number. On top of that, a text is accepted only when it holds
exactly one JSON object: Spark's reader ignores whatever follows the first
value, so the text is parsed as an array that ends with a sentinel object. Only
a text that is one complete value leaves the sentinel as the second element.
That is still one parse per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Closes every parsed array; as a field name it cannot come from a wire record.
_END = "__end_of_text__"
_STRICT = {"allowSingleQuotes": "false"}
# Texts that Spark would read as a non-finite number even between quotes.
_NON_FINITE = r"[+-]?(?:NaN|Infinity|INF)"

# A byte-order mark at the start of a line, then white space at either end.
_BOM = "\ufeff"


def normalize_json_text(text: str | Column) -> Column:
    """Drop a leading byte-order mark and surrounding white space (CR included)."""
    t = F.col(text) if isinstance(text, str) else text
    no_bom = F.regexp_replace(t, "^" + _BOM, "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def wrap_as_array(text: str | Column, schema: T.StructType) -> Column:
    """Parse the text and a sentinel as an array of ``schema`` structs: one parse per text.

    A quoted number is not a number: quoted non-finite values of double fields
    are made null first, which Spark's reader would otherwise accept.
    """
    t = F.col(text) if isinstance(text, str) else text
    doubles = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType))
    if doubles:
        t = F.regexp_replace(t, rf'([{{,]\s*"(?:{doubles})"\s*:\s*)"{_NON_FINITE}"', "$1null")
    closed = T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), t, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(closed), _STRICT)


def single_object(text: str | Column, wrapped: str | Column) -> Column:
    """The decoded struct when ``text`` held exactly one object, else null."""
    t = F.col(text) if isinstance(text, str) else text
    w = F.col(wrapped) if isinstance(wrapped, str) else wrapped
    whole = (F.size(w) == 2) & (F.get(w, F.lit(1))[_END] == 1)
    return F.when(t.startswith("{") & t.endswith("}") & whole, F.get(w, F.lit(0)).dropFields(_END))


def empty_struct(schema: T.StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def decode_object(text: str | Column, schema: T.StructType) -> Column:
    """Decode a normalised text holding one JSON object into ``schema``.

    Returns the decoded struct, or a struct of nulls when the text is null,
    blank, broken, not an object, or an object followed by more text. As a
    single expression it names the parse twice; :func:`decode_column` first
    materialises the parse so it runs once per row.
    """
    return F.coalesce(single_object(text, wrap_as_array(text, schema)), empty_struct(schema))


def decode_column(df, text: Column, schema: T.StructType, keep, objects_only: bool = False):
    """``keep`` plus the fields of ``schema`` decoded from ``text``.

    The normalised text and its parse are projected once, then the decoded
    struct is flattened with a generator, which later filters cannot
    duplicate, so each row is parsed exactly once. With ``objects_only`` the
    generator leaves out texts that are not one object.
    """
    staged = df.select(*keep, normalize_json_text(text).alias("_text"))
    staged = staged.select(*keep, "_text", wrap_as_array("_text", schema).alias("_wrapped"))
    found = single_object("_text", "_wrapped")
    rows = F.filter(F.array(found), lambda r: r.isNotNull()) if objects_only else F.array(F.coalesce(found, empty_struct(schema)))
    return staged.select(*keep, F.inline(rows))


def object_entries(text: Column) -> Column:
    """Names and values, as text, of a normalised text that holds one JSON object.

    Null for anything else, invalid JSON such as a bare NaN included. A string
    value stands without its quotes, any other value as its JSON text.
    """
    maps = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')),
        T.ArrayType(T.MapType(T.StringType(), T.StringType())),
        _STRICT | {"allowNonNumericNumbers": "false"},
    )

    def only_object(m: Column) -> Column:
        whole = text.startswith("{") & text.endswith("}") & (F.size(m) == 2) & (F.get(m, F.lit(1))[_END] == "1")
        return F.when(whole, F.map_entries(F.get(m, F.lit(0))))

    return F.get(F.transform(F.array(maps), only_object), F.lit(0))


def json_line_reason(text: str | Column) -> Column:
    """Why a normalised JSON-lines text is rejected, or null when accepted.

    ``blank`` when nothing is left; ``not_object`` for one complete JSON value
    that is not an object (number, array, string, true, false, null);
    ``invalid`` otherwise, which covers broken JSON, the bare NaN token and an
    object followed by other text.
    """
    t = F.col(text) if isinstance(text, str) else text
    end = f'{{"{_END}":"1"}}'
    objects = F.from_json(F.concat(F.lit("["), t, F.lit(f",{end}]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())), _STRICT)
    is_object = t.startswith("{") & t.endswith("}") & (F.size(objects) == 2) & (F.get(objects, F.lit(1))[_END] == "1")
    # Any one complete value, followed by our own text.
    values = F.from_json(
        F.concat(F.lit("["), t, F.lit(f',"{_END}"]')), T.ArrayType(T.StringType()), _STRICT | {"allowNonNumericNumbers": "false"}
    )
    is_value = (F.size(values) == 2) & (F.get(values, F.lit(1)) == _END)
    return (
        F.when(t.isNull() | (t == ""), F.lit("blank"))
        .when(is_object, F.lit(None).cast("string"))
        .when(~t.startswith("{") & F.coalesce(is_value, F.lit(False)), F.lit("not_object"))
        .otherwise(F.lit("invalid"))
    )


def record_to_json(*cols: str | Column, doubles: tuple[str, ...] = ()) -> Column:
    """One JSON object of the given columns, in order, with null fields omitted.

    Spark writes a NaN or infinite double as a quoted string; for the fields
    named in ``doubles`` the quotes are removed, so any JSON reader gets the
    NaN / Infinity token back as a number. The pattern is anchored at a key
    position (after ``{`` or ``,``), where a string value cannot reach
    because its quotes are escaped.
    """
    out = F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    if doubles:
        names = "|".join(doubles)
        out = F.regexp_replace(out, f'([{{,])"({names})":"(NaN|Infinity|-Infinity)"', '$1"$2":$3')
    return out
