"""JSON codecs for readings and assessments.

Decoding uses ``from_json`` with a declared schema, so it runs inside the JVM
and never infers anything.  Depths are parsed straight into ``decimal(38,18)``:
Jackson hands the parser the exact digits (``getDecimalValue``), so values such
as ``520.122999999999999999`` are not rounded through a double.  Values that
do not fit the decimal (``1e25``), non-numeric strings and booleans make the
record corrupt; ``deepnum`` (wrong case) is simply an absent field.

To say *why* a value is not a reading, a second, all-string parse runs only on
the records the first parse marked corrupt (a ``CASE WHEN`` evaluates it
lazily), so clean records are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.rules import DEPTH_TYPE

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, no NaN/Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

READING_SCHEMA = f"deepNum {DEPTH_TYPE}, macId STRING, facilityName STRING, {CORRUPT} STRING"
ASSESSMENT_SCHEMA = (f"macId STRING, facilityName STRING, deepNum {DEPTH_TYPE}, isWarn BOOLEAN, "
                     f"warnMessage STRING, {CORRUPT} STRING")
# Every field as text: only malformed JSON or a value that is not an object can fail it.
_SHAPE_SCHEMA = f"deepNum STRING, isWarn STRING, {CORRUPT} STRING"

# Reasons a readings record cannot be classified, in the order they are tested.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
MISSING_DEPTH = "missing_depth"
BAD_DEPTH = "bad_depth"
NO_TIME = "no_time"
UNDECODABLE = "undecodable"


def _parsed(df: DataFrame, value: Column, schema: str) -> DataFrame:
    """Add the parsed struct ``_p`` through a one-row generator.

    A generator output is computed once per row and is a barrier for the
    optimizer: filters on decoded fields stay above it instead of being
    pushed down with the parse inlined into every predicate.
    """
    parsed = F.from_json(value, schema, JSON_OPTIONS).alias("_p")
    return df.select("*", F.inline(F.array(F.struct(parsed))))


def _one_value(value: Column) -> Column:
    """Whether nothing follows the first JSON value.

    The parser stops at the end of an object.  Text whose only closing brace is its last
    character has nothing behind it; anything else is read again as the first of two
    elements of an array.
    """
    braces = F.length(value) - F.length(F.replace(value, F.lit("}")))
    return ((braces == 1) & value.endswith("}")) | F.coalesce(
        F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2, F.lit(False))


def _comma_in_depth(value: Column) -> Column:
    """Whether the record's own depth is text with a comma, which the decimal parser would skip.

    The record is only parsed again if some text in it begins like a number with a comma.
    """
    own = F.from_json(value, _SHAPE_SCHEMA, JSON_OPTIONS)["deepNum"]
    return value.rlike(r':\s*"[^"A-Za-z]*,') & F.coalesce(own.contains(","), F.lit(False))


def _shape_ok(value: Column) -> Column:
    shape = F.from_json(value, _SHAPE_SCHEMA, JSON_OPTIONS)
    return shape.isNotNull() & shape[CORRUPT].isNull()


def _shape_depth_present(value: Column) -> Column:
    return F.from_json(value, _SHAPE_SCHEMA, JSON_OPTIONS)["deepNum"].isNotNull()


def with_reading(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add decoded reading columns to ``df``.

    ``mac_id``, ``facility_name``: strings of macId / facilityName when the
    value is a JSON object, else null.  ``deep_num``: the decimal depth of a
    valid reading, else null.  ``is_valid`` and ``reason`` (null for a valid
    reading, else ``null_value``, ``not_object``, ``missing_depth`` or
    ``bad_depth``, the first that applies).

    The JSON is parsed once per record (twice only for corrupt ones): see
    :func:`_parsed`.
    """
    value = F.col(value_col)
    parsed = _parsed(df, value, READING_SCHEMA)
    p = F.col("_p")
    corrupt = p[CORRUPT].isNotNull()
    is_object = (F.when(value.isNull() | p.isNull() | ~_one_value(value), F.lit(False))
                 .when(~corrupt, F.lit(True))
                 .otherwise(_shape_ok(value)))
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(p.isNull() | ~_one_value(value), F.lit(NOT_OBJECT))
              .when(~corrupt & _comma_in_depth(value), F.lit(BAD_DEPTH))
              .when(~corrupt & p["deepNum"].isNull(), F.lit(MISSING_DEPTH))
              .when(~corrupt, F.lit(None).cast("string"))
              .when(~_shape_ok(value), F.lit(NOT_OBJECT))
              .when(~_shape_depth_present(value), F.lit(MISSING_DEPTH))
              .otherwise(F.lit(BAD_DEPTH)))
    base = [c for c in df.columns if c not in ("mac_id", "facility_name", "deep_num", "is_valid", "reason")]
    step = parsed.select(*base, "_p", is_object.alias("_obj"), reason.alias("reason"))
    return step.select(*base,
                       F.when(F.col("_obj"), p["macId"]).alias("mac_id"),
                       F.when(F.col("_obj"), p["facilityName"]).alias("facility_name"),
                       F.when(F.col("reason").isNull(), p["deepNum"]).alias("deep_num"),
                       F.col("reason").isNull().alias("is_valid"),
                       "reason")


def with_assessment(df: DataFrame, value_col: str = "value", partial: bool = False) -> DataFrame:
    """Add decoded assessment columns to ``df``.

    ``is_valid``: the value is one JSON object whose deepNum, if present and not
    null, is numeric within decimal(38,18) and whose isWarn, if present and not
    null, is a JSON boolean.  Payload fields (``mac_id, facility_name,
    deep_num, is_warn, warn_message``) are null for invalid values.
    ``is_object`` tells an object with a badly typed field from a value that is
    no object at all.  With ``partial``, objects keep the fields that did
    decode even when another field has the wrong type.
    """
    value = F.col(value_col)
    parsed = _parsed(df, value, ASSESSMENT_SCHEMA)
    p = F.col("_p")
    corrupt = p[CORRUPT].isNotNull()
    valid = F.coalesce(value.isNotNull() & p.isNotNull() & ~corrupt & _one_value(value) & ~_comma_in_depth(value),
                       F.lit(False))
    is_object = (F.when(value.isNull() | p.isNull() | ~_one_value(value), F.lit(False))
                 .when(~corrupt, F.lit(True))
                 .otherwise(_shape_ok(value)))
    fields = [("macId", "mac_id"), ("facilityName", "facility_name"), ("deepNum", "deep_num"),
              ("isWarn", "is_warn"), ("warnMessage", "warn_message")]
    names = {n for _, n in fields} | {"is_valid", "is_object"}
    base = [c for c in df.columns if c not in names]
    step = parsed.select(*base, "_p", valid.alias("is_valid"), is_object.alias("is_object"))
    keep = F.col("is_object") if partial else F.col("is_valid")
    return step.select(*base, *[F.when(keep, p[f]).alias(n) for f, n in fields], "is_valid", "is_object")


def _json_depth(depth: Column) -> Column:
    # Through variant, decimals print without padding zeros: 100, 1.5, 0.
    return depth.cast("variant")


def encode_assessment(mac_id: Column, facility_name: Column, deep_num: Column,
                      is_warn: Column, message: Column, keep_nulls: bool = True) -> Column:
    """Five-field assessment JSON (macId, facilityName, deepNum, isWarn, warnMessage).

    ``keep_nulls=True`` writes null fields as ``null`` (the assessment codec);
    ``False`` omits them (the default JSON writer of the second route).
    """
    payload = F.struct(mac_id.alias("macId"), facility_name.alias("facilityName"),
                       _json_depth(deep_num).alias("deepNum"), is_warn.alias("isWarn"),
                       message.alias("warnMessage"))
    return F.to_json(payload, {"ignoreNullFields": "false" if keep_nulls else "true"})


def encode_reading(deep_num: Column, facility_name: Column, mac_id: Column) -> Column:
    """Reading JSON with only the non-null fields among deepNum, facilityName and macId."""
    payload = F.struct(_json_depth(deep_num).alias("deepNum"), facility_name.alias("facilityName"),
                       mac_id.alias("macId"))
    return F.to_json(payload)
