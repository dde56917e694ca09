"""Select, align and add columns. None of these operations shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import SchemaMismatchError
from tableferry.frames import union_all
from tableferry.functions.columns import column
from tableferry.functions.convert import convert, is_same_type
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE, load_timestamp
from tableferry.model import ColumnSpec
from tableferry.sources.stage import Stage


def get_present_columns(
    df: DataFrame, column_specs: Iterable[ColumnSpec]
) -> list[ColumnSpec]:
    """Return the specs whose name matches a column of ``df`` case-sensitively."""
    names = set(df.columns)
    return [spec for spec in column_specs if spec.name in names]


def project_declared(df: DataFrame, column_specs: Iterable[ColumnSpec]) -> DataFrame:
    """Select only the declared columns present in ``df``, in declaration order."""
    return df.select(
        *[column(spec.name) for spec in get_present_columns(df, column_specs)]
    )


def match_columns(
    source_schema: StructType, target_schema: StructType
) -> dict[str, StructField]:
    """Map target column names to source fields case-insensitively, omitting unmatched columns."""
    fields_by_name = defaultdict(list)
    for field in source_schema:
        fields_by_name[field.name.lower()].append(field)
    matched_fields = {}
    for name in target_schema.names:
        candidates = fields_by_name[name.lower()]
        if len(candidates) > 1:
            raise SchemaMismatchError(
                f"column {name} matches {' and '.join(f.name for f in candidates)}"
            )
        if candidates:
            matched_fields[name] = candidates[0]
    return matched_fields


def require_same_types(source_schema: StructType, target_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a target column's match is ambiguous or differs in type."""
    for name, source_field in match_columns(source_schema, target_schema).items():
        actual_type = source_field.dataType
        expected_type = target_schema[name].dataType
        if not is_same_type(actual_type, expected_type):
            raise SchemaMismatchError(
                f"column {name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )


def align_by_name(
    df: DataFrame, target_schema: StructType, convert_types: bool = False
) -> DataFrame:
    """Align ``df`` to ``target_schema``, matching columns by name regardless of case and position.

    Missing columns are filled with null and extra columns are dropped. An ambiguous match raises
    ``SchemaMismatchError``. So does a type mismatch, unless ``convert_types`` is set, in which case
    a value that cannot be converted fails the job.
    """
    if not convert_types:
        require_same_types(df.schema, target_schema)
    matched_fields = match_columns(df.schema, target_schema)

    def align_column(field: StructField) -> Column:
        source_field = matched_fields.get(field.name)
        if source_field is None:
            return F.lit(None).cast(field.dataType)
        value = column(source_field.name)
        type_name = field.dataType.simpleString()
        if is_same_type(source_field.dataType, field.dataType):
            return value
        conversion_error = F.raise_error(
            f"column {field.name} holds a value that is not a {type_name}"
        )
        converted = convert(value, source_field.dataType, field.dataType)
        return F.coalesce(converted, F.when(value.isNotNull(), conversion_error))

    return df.select(
        *[align_column(f).alias(f.name, metadata=f.metadata) for f in target_schema]
    )


def add_lineage(
    df: DataFrame, stage: Stage, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp and stage-relative source file path to rows scanned from a stage."""
    return df.withColumns(
        {LOADED_AT: load_timestamp(loaded_at), SOURCE_FILE: stage.root.relative_file()}
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union extracts, keeping duplicates. Raise ``SchemaMismatchError`` if their schemas differ."""
    if not batches:
        raise ValueError("there is no extract to combine")
    expected_schema = batches[0].schema
    for batch_no, batch_df in enumerate(batches, start=1):
        if not is_same_type(batch_df.schema, expected_schema):
            raise SchemaMismatchError(
                f"extract {batch_no} is {batch_df.schema.simpleString()}, not {expected_schema.simpleString()}"
            )
    return union_all(batches)
