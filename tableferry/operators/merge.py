"""Merge versioned rows into a table by key.

Each batch is one copy-on-write transaction that rewrites only the files containing changed rows,
so readers always see one row per key. A batch of scattered keys touches many files: keep the table
sorted by its key, or merge larger batches less often.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.frames import create_local_df
from tableferry.functions.columns import column, columns
from tableferry.operators.evolution import evolve_target_schema
from tableferry.operators.joins import null_safe_join
from tableferry.operators.projection import align_by_name
from tableferry.scratch import ScratchScope
from tableferry.sinks.table import (
    STORED_FILE_COLUMN,
    TableTransaction,
    Table,
    collect_stored_files,
    partition_label_column,
)

_TOMBSTONES = "deletions"


@dataclass(frozen=True)
class Versioning:
    """The columns that identify a row and order its versions.

    Among rows with equal ``keys``, the latest version has the greatest ``order`` values, with nulls
    sorting lowest. Versions that tie on all ``order`` columns must be exact duplicates. ``deleted``
    names the delete flag column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    deleted: str = "is_deleted"

    def rank(self) -> Column:
        return F.struct(*columns(self.order))

    def is_live(self) -> Column:
        return ~column(self.deleted).eqNullSafe(True)


def get_latest_versions(
    df: DataFrame, versioning: Versioning, count_as: str | None = None
) -> DataFrame:
    """Return the latest row for each key, optionally with the key's row count as ``count_as``.

    Partial aggregation runs before the shuffle, so a hot key does not become a bottleneck.
    """
    value_cols = [name for name in df.columns if name not in versioning.keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest_df = df.groupBy(*columns(versioning.keys)).agg(
        F.max_by(F.struct(*columns(value_cols)), versioning.rank()).alias("_winner"),
        *count_exprs,
    )
    output_cols = [
        F.col("_winner")[c].alias(c) if c in value_cols else column(c)
        for c in df.columns
    ]
    return latest_df.select(*output_cols, *([count_as] if count_as else []))


def merge_versions(
    batch_df: DataFrame,
    target: Table,
    versioning: Versioning,
    keep_deleted: bool = False,
) -> None:
    """Atomically merge a batch of inserts, updates and deletes into ``target``.

    A deleted key is removed from the table and recorded as a tombstone, so that a late-arriving
    older version cannot restore it. With ``keep_deleted`` the row is soft-deleted instead.
    Replaying or reordering batches does not change the result. New columns are added to the target.
    """
    keys = versioning.keys
    with target.change() as txn, ScratchScope(target.spark) as scratch:
        txn.require_unsliced(txn.paths)
        latest_df = scratch.keep(get_latest_versions(batch_df, versioning))
        if keep_deleted or versioning.deleted not in batch_df.columns:
            evolve_target_schema(txn, latest_df)
            should_write = F.lit(True)
        else:
            evolve_target_schema(txn, latest_df.drop(versioning.deleted))
            latest_df, should_write = (
                _apply_tombstones(txn, latest_df, versioning),
                versioning.is_live(),
            )
        newer_df = scratch.keep(
            _filter_newer_versions(latest_df, txn.read(with_file=True), versioning)
        )
        added_df = align_by_name(
            newer_df.where(should_write), txn.schema, convert_types=True
        )
        replace_rows(txn, newer_df, added_df, keys)


def _apply_tombstones(
    txn: TableTransaction, latest_df: DataFrame, versioning: Versioning
) -> DataFrame:
    """Drop versions that are no newer than their key's tombstone, and record new tombstones."""
    keys = versioning.keys
    tombstone_cols = columns([*versioning.keys, *versioning.order])
    tombstones_df = txn.attached(
        _TOMBSTONES, txn.read([]).select(tombstone_cols).schema
    )
    ranks_df = tombstones_df.select(
        *columns(keys), versioning.rank().alias("_deleted_rank")
    )
    is_newer = F.isnull("_deleted_rank") | (versioning.rank() > F.col("_deleted_rank"))
    latest_df = (
        null_safe_join(latest_df, ranks_df, keys, "left")
        .where(is_newer)
        .drop("_deleted_rank")
    )
    deletes_df = latest_df.where(~versioning.is_live()).select(tombstone_cols)
    if not deletes_df.isEmpty():
        retained_df = null_safe_join(tombstones_df, deletes_df, keys, "left_anti")
        txn.attach(_TOMBSTONES, retained_df.unionByName(deletes_df))
    return latest_df


def upsert(df: DataFrame, target: Table, keys: Sequence[str]) -> None:
    """Insert or replace rows of ``target`` by key. ``df`` must have one row per key."""
    with target.change() as txn, ScratchScope(target.spark) as scratch:
        if not txn.paths:
            txn.add(df)
            return
        df = scratch.keep(df)
        affected_files = collect_stored_files(
            null_safe_join(txn.read(with_file=True), df, keys, "left_semi")
        )
        unchanged_df = null_safe_join(txn.read(affected_files), df, keys, "left_anti")
        txn.replace_files(affected_files, unchanged_df.unionByName(df))


def replace_rows(
    txn: TableTransaction,
    removed_df: DataFrame,
    added_df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Delete the keys in ``removed_df``, located by its ``_stored_file``, and insert ``added_df``."""
    affected_files = collect_stored_files(removed_df)
    unchanged_df = null_safe_join(
        txn.read(affected_files), removed_df, keys, "left_anti"
    )
    txn.replace_files(affected_files, unchanged_df.unionByName(added_df))


def refresh_partitions(
    batch_df: DataFrame, target: Table, versioning: Versioning, partition_expr: Column
) -> DataFrame:
    """Apply versions to a table stored in slices by ``label``, rewriting only the touched slices.

    A winning version removes its key's stored row and, unless it is a deletion, is added under
    its own label, which may differ. The table keeps its columns and no marks of deletions. Returns
    ``slice``, ``rows_removed`` and ``rows_added`` for each rewritten slice.
    """
    partition_expr = partition_expr.cast("string")
    with target.change() as txn, ScratchScope(target.spark) as scratch:
        latest_df = scratch.keep(get_latest_versions(batch_df, versioning))
        # Ordering columns missing from the table are treated as null, so the batch wins ties.
        comparison_schema = StructType(
            [*batch_df.schema, StructField(STORED_FILE_COLUMN, StringType())]
        )
        existing_df = align_by_name(txn.read(with_file=True), comparison_schema)
        newer_df = scratch.keep(
            _filter_newer_versions(latest_df, existing_df, versioning)
        )
        removed_df = newer_df.where(F.isnotnull(STORED_FILE_COLUMN))
        added_df = newer_df.where(versioning.is_live())

        removals_df = removed_df.select(
            partition_label_column().alias("slice"), F.lit(False).alias("is_added")
        )
        by_partition = removals_df.union(
            added_df.select(partition_expr, F.lit(True))
        ).groupBy("slice")
        report_rows = by_partition.agg(
            F.count_if(~F.col("is_added")), F.count_if("is_added")
        ).collect()
        affected_partitions = [row.slice for row in report_rows]

        unchanged_df = null_safe_join(
            target.read_slices(affected_partitions),
            newer_df,
            versioning.keys,
            "left_anti",
        )
        txn.drop_slices(affected_partitions)
        txn.add_sliced(
            unchanged_df.unionByName(align_by_name(added_df, txn.schema)),
            partition_expr,
        )
    return create_local_df(
        target.spark,
        report_rows,
        "slice string, rows_removed bigint, rows_added bigint",
    )


def _filter_newer_versions(
    latest_df: DataFrame, existing_df: DataFrame, versioning: Versioning
) -> DataFrame:
    """Return versions with a new key or newer than the existing row, along with that row's file."""
    keys = versioning.keys
    ranks_df = existing_df.select(
        *columns(keys), versioning.rank().alias("_stored_rank"), STORED_FILE_COLUMN
    )
    # Semi-join on the batch's keys first to avoid shuffling the table for a small batch.
    matched_df = null_safe_join(ranks_df, latest_df, keys, "left_semi")
    is_newer = F.col("_stored_rank").isNull() | (
        versioning.rank() > F.col("_stored_rank")
    )
    return (
        null_safe_join(latest_df, matched_df, keys, "left")
        .where(is_newer)
        .drop("_stored_rank")
    )
