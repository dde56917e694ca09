"""Schema enforcement: convert columns to their declared types and validate constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    VariantType,
)

from tableferry.errors import RowValidationError
from tableferry.frames import create_local_df, observe_metrics
from tableferry.functions.columns import (
    any_true,
    explode_records,
    column,
    count_true,
    matching_labels,
)
from tableferry.functions.convert import format_as_text, convert
from tableferry.functions.json import is_json
from tableferry.model import ColumnSpec
from tableferry.operators.projection import get_present_columns
from tableferry.scratch import ScratchScope
from tableferry.sinks.base import AuditHook
from tableferry.sinks.table import Table

MISSING = "missing"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"

_CONSTRAINT_REPORT_SCHEMA = (
    "column_name string, is_required boolean, null_violations bigint, length_violations bigint,"
    " row_count bigint, table_passes boolean"
)


class _Conversion:
    """Wraps a DataFrame holding the raw and converted values of each declared column.

    Declared columns missing from the input are filled with nulls.
    """

    def __init__(
        self, df: DataFrame, column_specs: Sequence[ColumnSpec], json_as_text: bool
    ):
        source_types = {field.name: field.dataType for field in df.schema}
        self.originals: list[Column] = []
        self.values: list[Column] = []
        self.failures: dict[tuple[str, str], Column] = {}
        select_exprs = []
        for i, spec in enumerate(column_specs):
            target_type = spec.warehouse_type
            source_type = source_types.get(spec.name, target_type)
            raw = (
                column(spec.name)
                if spec.name in source_types
                else F.lit(None).cast(target_type)
            )
            select_exprs.append(raw.alias(f"given_{i}"))
            select_exprs.append(
                _convert_column(raw, source_type, spec, json_as_text).alias(
                    f"value_{i}"
                )
            )

            raw = F.col(f"given_{i}")
            converted = F.col(f"value_{i}")
            self.originals.append(raw.alias(spec.name))
            self.values.append(converted.alias(spec.name, metadata=spec.field.metadata))
            if source_type != target_type:
                self.failures[spec.name, BAD_VALUE] = (
                    raw.isNotNull() & converted.isNull()
                )
            if spec.required:
                self.failures[spec.name, MISSING] = raw.isNull()
            if spec.length_limit and isinstance(target_type, StringType):
                self.failures[spec.name, TOO_LONG] = _exceeds_length(
                    converted, spec.length_limit
                )
        self.frame = df.select(*select_exprs)


def _convert_column(
    raw: Column, source_type: DataType, spec: ColumnSpec, json_as_text: bool
) -> Column:
    target_type = spec.warehouse_type
    if spec.is_time_of_day and isinstance(source_type, TimestampNTZType):
        # Spark reads a JDBC TIME value as a timestamp on 1970-01-01.
        return F.substring_index(format_as_text(raw, source_type), " ", -1)
    if json_as_text and isinstance(target_type, VariantType):
        text = format_as_text(raw, source_type)
        return F.when(is_json(text), text)
    return convert(raw, source_type, target_type)


def _exceeds_length(text: Column, max_length: int) -> Column:
    return text.isNotNull() & (F.length(text) > max_length)


def conform_types(
    df: DataFrame, column_specs: Iterable[ColumnSpec], json_as_text: bool = False
) -> DataFrame:
    """Convert the declared columns present in ``df`` to their warehouse types, in declared order.

    Values that fail conversion become null and are counted per row in ``bad_values``.
    With ``json_as_text``, valid JSON is kept as a string instead of being parsed to a variant.
    """
    conversion = _Conversion(df, get_present_columns(df, column_specs), json_as_text)
    cast_failures = [
        condition
        for (_, kind), condition in conversion.failures.items()
        if kind == BAD_VALUE
    ]
    return conversion.frame.select(
        *conversion.values, count_true(cast_failures).alias("bad_values")
    )


def enforce_schema(
    df: DataFrame, column_specs: Sequence[ColumnSpec]
) -> tuple[DataFrame, AuditHook]:
    """Return ``df`` in its declared schema and an audit hook that raises on any violation.

    Violations are counted during the write, so the source is read only once. Pass the hook
    to the sink, which calls it before publishing.
    """
    conversion = _Conversion(df, column_specs, json_as_text=False)
    observed_df, audit = _attach_audit(conversion.frame, conversion.failures)
    return observed_df.select(*conversion.values), audit


def enforce_constraints(df: DataFrame) -> tuple[DataFrame, AuditHook]:
    """Return ``df`` and an audit hook for the target constraints stored in its column metadata."""
    violations = {}
    for field in df.schema:
        for kind, condition in _build_violation_conditions(
            field, ColumnSpec.of_field(field)
        ).items():
            violations[field.name, kind] = condition
    return _attach_audit(df, violations)


def _build_violation_conditions(
    field: StructField, spec: ColumnSpec
) -> dict[str, Column]:
    conditions = {}
    if spec.required:
        conditions[MISSING] = column(field.name).isNull()
    if spec.length_limit and isinstance(field.dataType, StringType):
        conditions[TOO_LONG] = _exceeds_length(column(field.name), spec.length_limit)
    return conditions


def _attach_audit(
    df: DataFrame, violations: dict[tuple[str, str], Column]
) -> tuple[DataFrame, AuditHook]:
    if not violations:
        return df, lambda: None
    df, metrics = observe_metrics(
        df, faults=F.array(*map(F.count_if, violations.values()))
    )

    def audit() -> None:
        counts = zip(violations, metrics["faults"], strict=True)
        if violation_counts := {":".join(key): count for key, count in counts if count}:
            raise RowValidationError(violation_counts)

    return df, audit


def check_constraints(df: DataFrame, column_specs: Iterable[ColumnSpec]) -> DataFrame:
    """Count NOT NULL and length violations, returning one row per declared column in ``df``.

    All columns are checked in a single pass. ``table_passes`` is true if there are no violations.
    """
    specs = get_present_columns(df, column_specs)
    if not specs:
        return create_local_df(df.sparkSession, [], _CONSTRAINT_REPORT_SCHEMA)
    counts = {}
    for i, spec in enumerate(specs):
        conditions = _build_violation_conditions(df.schema[spec.name], spec)
        for kind in (MISSING, TOO_LONG):
            counts[f"{kind}_{i}"] = F.count_if(conditions.get(kind, F.lit(False)))
    totals_df = df.agg(
        F.count("*").alias("row_count"), *[c.alias(name) for name, c in counts.items()]
    )
    column_results = explode_records(
        {
            "column_name": spec.name,
            "is_required": spec.required,
            "null_violations": F.col(f"{MISSING}_{i}"),
            "length_violations": F.col(f"{TOO_LONG}_{i}"),
        }
        for i, spec in enumerate(specs)
    )
    table_passes = ~any_true(F.col(name) > 0 for name in counts)
    return totals_df.select(
        column_results, "row_count", table_passes.alias("table_passes")
    )


def load_with_quarantine(
    df: DataFrame,
    column_specs: Sequence[ColumnSpec],
    target: Table,
    quarantine: Table,
    batch_id: str,
) -> tuple[int, int]:
    """Append valid rows to ``target`` and invalid rows to ``quarantine``.

    Quarantined rows keep their raw values and add ``reasons``, a sorted list of violations
    formatted as ``column:failure``. JSON is kept as a string. ``df`` is read and validated once.
    Reloading the same ``batch_id`` replaces that batch. Returns the valid and invalid row counts.
    """
    conversion = _Conversion(df, column_specs, json_as_text=True)
    reasons = matching_labels(
        {":".join(key): condition for key, condition in conversion.failures.items()}
    )
    raw_record = F.when(
        any_true(conversion.failures.values()), F.struct(*conversion.originals)
    )
    validated_df = conversion.frame.select(
        *conversion.values, raw_record.alias("_original"), reasons.alias("_reasons")
    )
    with ScratchScope(df.sparkSession) as scratch:
        validated_df = scratch.keep(validated_df)
        valid_df = validated_df.where(F.isnull("_original")).drop(
            "_original", "_reasons"
        )
        invalid_df = validated_df.where(F.isnotnull("_original"))
        quarantine_df = invalid_df.select(
            "_original.*", F.col("_reasons").alias("reasons")
        )
        return target.put_batch(valid_df, batch_id), quarantine.put_batch(
            quarantine_df, batch_id
        )
