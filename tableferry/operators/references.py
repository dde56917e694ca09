"""Infer foreign keys from column values, since replication does not preserve constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tableferry.frames import union_all
from tableferry.functions.columns import explode_records, column
from tableferry.scratch import ScratchScope, materialize

# SHA-256 digest size. Values at least this long are replaced by their digest before the shuffle.
_DIGEST_BYTES = 32


def discover_references(
    tables: Mapping[str, DataFrame], min_percent: int = 95
) -> DataFrame:
    """Find candidate foreign keys as child-parent pairs of integer or string columns.

    A parent column must be non-empty, non-null and unique, and contain at least ``min_percent``
    percent of the child's non-null values. Each table is scanned once and aggregated to counts per
    distinct value, so the join fan-out is bounded by the number of columns.
    """
    candidate_fields = [
        (name, field)
        for name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]

    def unpivot_table(table_name: str) -> DataFrame:
        entries = (
            _build_value_entry(i, field)
            for i, (name, field) in enumerate(candidate_fields)
            if name == table_name
        )
        return tables[table_name].select(explode_records(entries))

    values_df = union_all(map(unpivot_table, dict(candidate_fields)))
    join_keys = ["is_text", "value"]
    row_count = F.col("count")
    with ScratchScope(values_df.sparkSession) as scratch:
        value_counts_df = scratch.keep(values_df.groupBy("child", *join_keys).count())
        is_key = F.bool_and(F.isnotnull("value") & (row_count == 1)).alias("is_key")
        non_null_count = F.sum(F.when(F.isnotnull("value"), row_count)).alias(
            "child_values"
        )
        column_stats_df = scratch.keep(
            value_counts_df.groupBy("child").agg(non_null_count, is_key)
        )
        parent_keys_df = value_counts_df.join(
            column_stats_df.where("is_key"), "child"
        ).selectExpr(*join_keys, "child AS parent", "child_values AS parent_rows")
        references_df = materialize(
            value_counts_df.join(parent_keys_df, join_keys)
            .where("child != parent")
            .groupBy("child", "parent", "parent_rows")
            .agg(
                F.sum(row_count).alias("matched_values"),
                F.count("*").alias("matched_keys"),
            )
            .join(column_stats_df, "child")
            .where(100 * F.col("matched_values") >= min_percent * F.col("child_values"))
        )
    name_lookups = {
        "table": [name for name, _ in candidate_fields],
        "column": [field.name for _, field in candidate_fields],
    }
    name_cols = [
        F.lit(names)[F.col(side)].alias(f"{side}_{suffix}")
        for side in ("child", "parent")
        for suffix, names in name_lookups.items()
    ]
    return references_df.select(
        *name_cols, "child_values", "matched_values", "matched_keys", "parent_rows"
    )


def _build_value_entry(column_index: int, field: StructField) -> dict:
    raw_bytes = column(field.name).cast("string").cast("binary")
    value = F.when(F.length(raw_bytes) < _DIGEST_BYTES, raw_bytes).otherwise(
        F.unhex(F.sha2(raw_bytes, 256))
    )
    return {
        "child": column_index,
        "is_text": isinstance(field.dataType, StringType),
        "value": value,
    }
