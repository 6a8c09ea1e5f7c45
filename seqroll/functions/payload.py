"""Typed fields of the event store's JSON payloads.

One `from_json` pass reads every field the read models use as a VARIANT, so
the JSON type of each value is known (a number and a digit string are told
apart) and a repeated key keeps its last value.  Malformed text gives NULL.
Spark's parser stops after the first value and ignores what follows, so the
text is parsed as the first of two array elements: anything left over breaks
the array or adds an element.  All of it runs in the JVM.

User ids follow one rule everywhere: a JSON integer, or a string of ASCII
decimal digits, within the signed 32-bit range.  A missing key and a JSON
null both mean "absent"; anything else is "bad".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

PAYLOAD_FIELDS = ("user_id", "source", "name", "email")
_SCHEMA = "array<struct<" + ", ".join(f"{f}: variant" for f in PAYLOAD_FIELDS) + ">>"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _enclosed(data) -> Column:
    return F.concat(F.lit("["), _col(data), F.lit(",{}]"))


def parse_payload(data) -> Column:
    """Parse a JSON object into a struct of VARIANT fields; NULL for any other or malformed text."""
    parsed = F.from_json(_enclosed(data), _SCHEMA, _STRICT)
    return F.when(F.size(parsed) == 2, F.get(parsed, F.lit(0)))


def json_ok(data, parsed) -> Column:
    """Whether the payload text is valid JSON.

    Objects are checked by the parse itself (which also accepts a repeated
    key); text it rejects is checked again with `try_parse_json`, which
    accepts any top-level JSON value.
    """
    values = F.try_variant_get(F.try_parse_json(_enclosed(data)), "$", "array<variant>")
    return F.when(_col(parsed).isNotNull(), F.lit(True)).otherwise(F.coalesce(F.size(values) == 2, F.lit(False)))


def is_absent(value) -> Column:
    """True for a missing key or a JSON null."""
    value = _col(value)
    return value.isNull() | F.is_variant_null(value)


def value_type(value) -> Column:
    return F.schema_of_variant(_col(value))


def text_value(value) -> Column:
    """The value when it is a JSON string (escapes decoded), else NULL."""
    value = _col(value)
    return F.when(value_type(value) == "STRING", F.variant_get(value, "$", "string"))


def scalar_text(value) -> Column:
    """Any non-null scalar as text (strings unquoted), NULL when absent."""
    value = _col(value)
    return F.when(~is_absent(value), F.try_variant_get(value, "$", "string"))


def user_id_value(value) -> Column:
    """The user id as INT when it follows the id rule, else NULL."""
    value = _col(value)
    vtype = value_type(value)
    as_number = F.when(vtype.isin(*_INTEGER_TYPES), F.variant_get(value, "$", "bigint").cast("decimal(38,0)"))
    text = F.when(vtype == "STRING", F.variant_get(value, "$", "string"))
    as_digits = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("decimal(38,0)"))
    number = F.coalesce(as_number, as_digits)
    return F.when(number.between(INT32_MIN, INT32_MAX), number.cast("int"))


def user_id_state(value) -> Column:
    """'absent', 'ok' or 'bad' for a payload's user_id."""
    value = _col(value)
    return (F.when(is_absent(value), F.lit("absent"))
            .when(user_id_value(value).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def without_fields(data, names) -> Column:
    """The JSON object without the named top-level fields, as compact JSON text; '{}' for any text that is no object.

    Of a repeated key the last value stays.  Numbers keep their value up to 38 digits.
    """
    parsed = F.from_json(_enclosed(data), "array<map<string, variant>>", _STRICT)
    fields = F.map_entries(F.when(F.size(parsed) == 2, F.get(parsed, F.lit(0))))
    keys = F.transform(fields, lambda field: field["key"])
    kept = F.filter(fields, lambda field, k: ~field["key"].isin(*names) & ~F.array_contains(
        F.slice(keys, k + 2, F.size(keys)), field["key"]))
    # A JSON null is a null value of the map, which to_json would leave out.
    text = F.transform(kept, lambda field: F.concat(
        F.regexp_extract(F.to_json(F.array(field["key"])), r"(?s)\A\[(.*)\]\z", 1), F.lit(":"),
        F.coalesce(F.to_json(field["value"]), F.lit("null"))))
    return F.coalesce(F.concat(F.lit("{"), F.array_join(text, ","), F.lit("}")), F.lit("{}"))
