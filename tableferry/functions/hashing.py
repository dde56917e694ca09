"""Null-safe row hashes that are sensitive to which column each value is in."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tableferry.functions.columns import column
from tableferry.functions.convert import JSON_TYPES, format_as_text


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can sort, group and hash values of this type."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(field: StructField) -> Column:
    """Return the column, serialized as JSON if Spark cannot compare its type."""
    value = column(field.name)
    return (
        value
        if is_comparable(field.dataType)
        else format_as_text(value, field.dataType)
    )


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so each value gets a null flag."""
    parts = [F.lit(seed)]
    for field in fields:
        value = column(field.name)
        is_scalar = not isinstance(field.dataType, JSON_TYPES)
        parts += [
            value.isNull(),
            value if is_scalar else format_as_text(value, field.dataType),
        ]
    return F.xxhash64(*parts)


def row_salt(fields: Iterable[StructField]) -> Column:
    """Compute a salt that spreads the rows of a skewed key across tasks.

    The salt is derived from the row's values and input partition ID, so even duplicate rows can be
    spread out. Unlike a random salt, it is deterministic across task retries.
    """
    values = [column(field.name) for field in fields if is_comparable(field.dataType)]
    return F.hash(F.spark_partition_id(), *values)


def row_digest(names: Iterable[str]) -> Column:
    """Compute a 32-byte SHA-256 digest to use as a fixed-size fingerprint of the row."""
    row = F.struct(*[column(name) for name in names])
    return F.unhex(F.sha2(format_as_text(row, StructType()), 256))
