"""Strict type conversion: a value either converts exactly or becomes null.

Spark's casts accept many values that a source database would reject, such as ``2024`` as a date or
``y`` as a boolean, so text is validated against the expected format first. Results are independent
of the session time zone and ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tableferry.functions.json import parse_variant

_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_BOOLEAN_PATTERN = r"(?i:t|f|true|false)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_NTZ_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMESTAMP_TZ_PATTERN = _TIMESTAMP_NTZ_PATTERN + r"[+-]\d\d(?::\d\d)?"
_HEX_PATTERN = r"(?:\p{XDigit}{2})*+"

# The pattern that text must match before it is cast to each type.
_PATTERNS_BY_TYPE = {
    ByteType: _INTEGER_PATTERN,
    ShortType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    BooleanType: _BOOLEAN_PATTERN,
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_NTZ_PATTERN,
    TimestampType: _TIMESTAMP_TZ_PATTERN,
}

_NON_FINITE_VALUES = ("NaN", "Infinity", "-Infinity")

# Types that are serialized as JSON.
JSON_TYPES = (ArrayType, MapType, StructType, VariantType)

# Writer options that let timestamps round-trip exactly through `parse_text`.
TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def is_same_type(left: DataType, right: DataType) -> bool:
    """Compare two types ignoring nullability, which Parquet reads do not preserve."""
    return left.simpleString() == right.simpleString()


def matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_text(text: Column, target: DataType) -> Column:
    """Parse text as type ``target``, ignoring surrounding spaces. Return null if it is invalid."""
    if isinstance(target, StringType):
        return text
    if isinstance(target, JSON_TYPES):
        return parse_variant(text).try_cast(target)
    text = F.trim(text)
    if isinstance(target, BinaryType):
        return F.when(matches_pattern(text, _HEX_PATTERN), F.unhex(text))
    value = text.try_cast(target)
    if isinstance(target, DecimalType):
        # Rounding 1e-999999999 as a decimal would build a billion digits; as a double it is zero.
        rounded = F.when(text.try_cast("double") == 0, F.lit(0).cast(target)).otherwise(
            value
        )
        return F.when(matches_pattern(text, _NUMBER_PATTERN), rounded)
    if isinstance(target, (FloatType, DoubleType)):
        is_finite = matches_pattern(text, _NUMBER_PATTERN) & (
            F.abs(value) < float("inf")
        )
        return F.when(is_finite | text.isin(*_NON_FINITE_VALUES), value)
    pattern = _PATTERNS_BY_TYPE.get(type(target))
    return F.when(matches_pattern(text, pattern), value) if pattern else value


def format_as_text(value: Column, source: DataType) -> Column:
    """Serialize a value to text losslessly, using JSON for nested types and hex for binary."""
    if isinstance(source, JSON_TYPES):
        return F.to_json(value, {**TIME_FORMATS, "ignoreNullFields": "false"})
    if isinstance(source, BinaryType):
        return F.hex(value)
    if isinstance(source, TimestampType):
        return F.concat(to_utc_ntz(value).cast("string"), F.lit("+00"))
    return value.cast("string")


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value from type ``source`` to ``target``. Return null if it does not fit."""
    if is_same_type(source, target):
        return value
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        number = value.try_cast(target)
        return (
            F.when(number == value, number)
            if isinstance(target, IntegralType)
            else number
        )
    if isinstance(source, (DateType, TimestampNTZType)) and isinstance(
        target, TimestampType
    ):
        return F.timestamp_micros(ntz_to_micros(value))
    if isinstance(source, TimestampType) and isinstance(target, TimestampNTZType):
        return to_utc_ntz(value)
    if isinstance(source, DateType) and isinstance(target, TimestampNTZType):
        return value.cast(target)
    return parse_text(format_as_text(value, source), target)


def ntz_to_micros(timestamp: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp.cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, both of type ``timestamp_ntz``."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return micros_to_ntz(F.unix_micros(timestamp))


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`ntz_to_micros`."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
