"""JSON messages: encoding rows and reading fields tolerantly.

Decoding goes through Spark's VARIANT type: each message is parsed once
(``try_parse_json``), then every field is read and coerced to its declared type.
A missing or mistyped field becomes null; it never drops the message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.timefmt import format_millis_z, parse_time_text

# Keep null fields when encoding: every message carries every field.
JSON_OPTIONS = {"ignoreNullFields": "false"}

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def to_message(columns: list[str], df_schema: T.StructType) -> Column:
    """JSON object of ``columns``; times as millisecond ``Z`` text, nulls written out."""
    kinds = {f.name: f.dataType for f in df_schema.fields}
    parts = []
    for name in columns:
        c = F.col(name)
        if isinstance(kinds[name], (T.TimestampType, T.TimestampNTZType)):
            c = format_millis_z(c)
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), JSON_OPTIONS)


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is a JSON object, else null.  Valid JSON is an object when it begins
    with a brace, so no value has to be described as a whole to tell."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(text))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, F.lit(f"$.{name}"), "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def coerce_int(x: Column, kind: str = "int") -> Column:
    """A VARIANT as an integer: JSON integers, integral numbers such as ``5.0`` and text
    such as ``"5"``; anything else null."""
    t = _kind(x)
    text = F.try_variant_get(x, "$", "string")
    number = F.when(t.rlike(_NUMERIC), F.try_variant_get(x, "$", "decimal(38,9)")).when(
        t == "STRING", text.try_cast(T.DecimalType(38, 9)))
    target = T.IntegerType() if kind == "int" else T.LongType()
    # Nearly all values are JSON integers, which need no decimal arithmetic.
    return F.when(t == "BIGINT", F.try_variant_get(x, "$", target.simpleString())).otherwise(
        F.when(number == F.floor(number), number.try_cast(target)))


def coerce_double(x: Column) -> Column:
    """A VARIANT as a double: any JSON number, else null."""
    return F.when(_kind(x).rlike(_NUMERIC), F.try_variant_get(x, "$", "double"))


def coerce_string(x: Column) -> Column:
    """A VARIANT as text: JSON strings exactly as sent; other values null."""
    return F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def coerce(x: Column, data_type: T.DataType, strict: bool = False) -> Column:
    """A VARIANT coerced to a declared feed type (times: ISO text to a UTC instant).

    With ``strict`` only JSON integers count as integers, not ``5.0`` or ``"5"``."""
    if strict and isinstance(data_type, T.IntegralType):
        return F.when(_kind(x) == "BIGINT", F.try_variant_get(x, "$", data_type.simpleString()))
    if isinstance(data_type, T.IntegerType):
        return coerce_int(x, "int")
    if isinstance(data_type, T.LongType):
        return coerce_int(x, "long")
    if isinstance(data_type, T.DoubleType):
        return coerce_double(x)
    if isinstance(data_type, T.TimestampType):
        return parse_time_text(coerce_string(x))
    return coerce_string(x)


def typed_field(v: Column, name: str, data_type: T.DataType, strict: bool = False) -> Column:
    """Field ``name`` of a JSON object VARIANT, coerced to ``data_type``; null when absent."""
    return coerce(_field(v, name), data_type, strict)
