"""Schema evolution: update a target table's schema to match its source.

Existing files are never rewritten: the Parquet reader returns null for missing columns and
upcasts narrower integer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from tableferry.errors import SchemaMismatchError
from tableferry.functions.convert import is_same_type
from tableferry.operators.conform import enforce_constraints
from tableferry.operators.projection import align_by_name, match_columns
from tableferry.sinks.table import TableTransaction, Table

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def merge_schemas(target_schema: StructType, source_schema: StructType) -> StructType:
    """Return the target schema, extended to be compatible with the source schema.

    Names match case-insensitively and keep the target's casing. New columns are appended and
    integer types are widened. Any other type difference raises ``SchemaMismatchError``.
    """
    matched_fields = match_columns(source_schema, target_schema)
    fields = []
    for field in target_schema:
        target_type = field.dataType
        source_type = matched_fields.get(field.name, field).dataType
        if target_type in _INTEGERS_BY_WIDTH and source_type in _INTEGERS_BY_WIDTH:
            target_type = max(target_type, source_type, key=_INTEGERS_BY_WIDTH.index)
        elif not is_same_type(target_type, source_type):
            type_change = (
                f"from {target_type.simpleString()} to {source_type.simpleString()}"
            )
            raise SchemaMismatchError(
                f"column {field.name} cannot change {type_change}"
            )
        fields.append(StructField(field.name, target_type, metadata=field.metadata))
    matched_names = {field.name for field in matched_fields.values()}
    new_fields = [
        StructField(f.name, f.dataType)
        for f in source_schema
        if f.name not in matched_names
    ]
    return StructType(fields + new_fields)


def evolve_target_schema(txn: TableTransaction, df: DataFrame) -> DataFrame:
    """Merge the schema of ``df`` into the transaction's schema and return ``df`` aligned to it."""
    if txn.schema is None:
        txn.schema = df.schema
    if is_same_type(txn.schema, df.schema):
        return df
    txn.schema = merge_schemas(txn.schema, df.schema)
    return align_by_name(df, txn.schema, convert_types=True)


def append_with_schema_evolution(df: DataFrame, target: Table) -> int:
    """Append ``df`` to ``target``, adding and widening columns as needed."""
    with target.change() as txn:
        evolve_target_schema(txn, df)
        aligned_df, audit = enforce_constraints(
            align_by_name(df, txn.schema, convert_types=True)
        )
        return txn.add(aligned_df, audit)
