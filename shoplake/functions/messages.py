"""The change-topic message format: one JSON object per table row.

Field names are the column names in upper case; every column is present, NULL as JSON null. Numbers travel
as strings with ten decimals ('12.0000000000', '4499.0000000000') and times as 'yyyy-MM-dd HH:mm:ss'.
Decoding accepts a number either as such a string or as a bare JSON number.

Encoding and decoding are built-in JSON expressions (``to_json`` / ``json_tuple``) evaluated in the JVM;
no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import TableSpec

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Any number of decimals, as long as they are zero.
WHOLE_NUMBER = r"^\s*[+-]?\d+(\.0*)?\s*$"
# Strict JSON: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A JSON object of plain strings and nulls, without escapes, as most messages are. The limit on its fields bounds the matcher's stack.
PLAIN_TEXT = r'"[^"\\\x00-\x1F]*+"'
PLAIN_FIELD = rf"{PLAIN_TEXT}: ?(?:{PLAIN_TEXT}|null)"
PLAIN_OBJECT = rf"\A\{{{PLAIN_FIELD}(?:, ?{PLAIN_FIELD}){{0,50}}+\}}\z"
# Numbers are sent with ten decimal places.
WIRE_DECIMAL = "decimal(38,10)"


def encode_field(col: Column, dtype: T.DataType) -> Column:
    """One column as its message field: numbers as ten-decimal strings, times formatted, text unchanged."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.DecimalType)):
        return col.cast(WIRE_DECIMAL).cast("string")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, TIME_FORMAT)
    return col.cast("string")


def encode_value(spec: TableSpec) -> Column:
    """The JSON message of a row of ``spec``'s table, NULL fields kept as JSON null."""
    fields = [encode_field(F.col(f.name), f.dataType).alias(f.name.upper()) for f in spec.schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(df: DataFrame, spec: TableSpec, key: Column | None = None) -> DataFrame:
    """Table rows to (row_key, key, value) messages; ``key`` defaults to the table name."""
    return df.select(F.col(spec.key).alias("row_key"),
                     (key if key is not None else F.lit(spec.name)).alias("key"),
                     encode_value(spec).alias("value"))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object, whatever its fields hold, and nothing else.

    JSON readers ignore what follows the first value, so the text is read as the only item of an array and as the only
    field of an object. Anything after it would break one of the two. Plain messages are told by a pattern, at half the cost.
    """
    item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,map<string,string>>", STRICT_JSON)
    parsed = (F.size(item) == 1) & F.get(item, F.lit(0)).isNotNull() & F.try_element_at(field, F.lit("v")).isNotNull()
    return F.when(text.rlike(PLAIN_OBJECT), True).otherwise(F.coalesce(parsed, F.lit(False)))


def whole_number(text: Column) -> Column:
    """A bigint from '12.0000000000' or '12'; NULL for anything that is not a whole number in range."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("decimal(38,0)").try_cast("long"))


def decode_field(text: Column, dtype: T.DataType) -> Column:
    """One message field back to its column type; a value that does not parse becomes NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return whole_number(text).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return text.try_cast(WIRE_DECIMAL).try_cast(dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.when(text.rlike(TIME_PATTERN), text.try_cast(T.TimestampNTZType()))
    return text


def decode_messages(messages: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to typed rows plus an ``_ok`` flag.

    A message is good when its value is a JSON object whose key field is a whole number; a NULL value,
    text that is not a JSON object, or a missing, NULL or fractional key makes it bad. Other fields that do
    not parse load as NULL. ``keep`` names message columns (positions, send time) carried along.

    ``json_tuple`` reads each message once, however many fields are taken from it, and filters on the
    decoded fields cannot be pushed below it into repeated parses.
    """
    names = spec.message_fields
    parsed = messages.select(*keep, "value", F.json_tuple(F.col("value"), *names).alias(*names))
    typed = [decode_field(F.col(f.name.upper()), f.dataType).alias(f.name) for f in spec.schema.fields]
    rows = parsed.select(*keep, "value", *typed)
    return rows.withColumn("_ok", F.col(spec.key).isNotNull() & is_json_object(F.col("value")))


def good_rows(decoded: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded.where("_ok").select(*keep, *spec.columns)


def bad_rows(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded.where(~F.col("_ok")).select(*keep, "value")
