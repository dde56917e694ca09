"""Reconcile replicas with their sources, and check consistency across separately copied tables."""

from __future__ import annotations

from collections.abc import Sequence
from math import lcm
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.functions.columns import any_true, explode_records, column, columns
from tableferry.functions.hashing import to_comparable, row_hash
from tableferry.operators.joins import filter_by_keys
from tableferry.scratch import ScratchScope, materialize
from tableferry.sinks.table import Table, collect_stored_files

DEFAULT_RANGE_WIDTHS = (65_536, 4_096, 256, 16)

# Two independent 64-bit hashes make the risk of a collision hiding a difference negligible.
_HASH_COLUMNS = ("_hash_1", "_hash_2")

# Tables without a key are bucketed by row hash for comparison.
_NUM_HASH_BUCKETS = 16_384


class Fingerprint(NamedTuple):
    """A row count and order-independent checksum, equal for tables with the same multiset of rows."""

    rows: int
    content: str


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a table's fingerprint by summing row hashes in one pass, without shuffling rows."""
    row_count, *hash_sums = (
        _add_row_hashes(df, df.schema)
        .agg(F.count("*"), *map(F.sum, _split_hashes()))
        .first()
    )
    return Fingerprint(
        row_count, ":".join(str(hash_sum or 0) for hash_sum in hash_sums)
    )


def _add_row_hashes(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    return df.withColumns(
        {name: row_hash(fields, seed) for seed, name in enumerate(_HASH_COLUMNS)}
    )


def _split_hashes() -> list[Column]:
    """Split the row hashes into 16-bit chunks so their sums do not overflow a 64-bit integer."""
    shifted = (
        F.shiftright(name, bits) for name in _HASH_COLUMNS for bits in range(0, 64, 16)
    )
    return [value.bitwiseAND(0xFFFF) for value in shifted]


def _union_hashed_rows(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Union both sides with an ``_in_source`` flag and hash the rows using their common types."""
    combined_df = source_df.withColumn("_in_source", F.lit(True)).unionByName(
        replica_df.withColumn("_in_source", F.lit(False))
    )
    return _add_row_hashes(
        combined_df, [combined_df.schema[name] for name in source_df.columns]
    )


def _filter_mismatched_buckets(combined_df: DataFrame, bucket: Column) -> DataFrame:
    """Return the rows of buckets whose source and replica fingerprints differ.

    Only partial sums are shuffled to find them, so rows in matching buckets are never shuffled.
    """
    combined_df = combined_df.withColumn("_part", bucket)
    sign = F.when(F.col("_in_source"), 1).otherwise(-1)
    is_mismatch = any_true(
        F.sum(term * sign) != 0 for term in [F.lit(1), *_split_hashes()]
    )
    mismatched_buckets_df = (
        combined_df.groupBy("_part").agg(is_mismatch.alias("differs")).where("differs")
    )
    return filter_by_keys(
        combined_df, materialize(mismatched_buckets_df.select("_part"))
    ).drop("_part")


def diff_rows(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return each row whose number of occurrences differs between two tables. No key is needed.

    Adds ``source_count`` and ``replica_count``. Comparison is null-safe, and numbers of different
    types compare by value. An identical replica gives an empty result without shuffling any rows.
    """
    combined_df = _union_hashed_rows(source_df, replica_df)
    group_cols = [
        to_comparable(combined_df.schema[name]).alias(name)
        for name in source_df.columns
    ]
    candidates_df = _filter_mismatched_buckets(
        combined_df, F.pmod(_HASH_COLUMNS[0], F.lit(_NUM_HASH_BUCKETS))
    )
    counts_df = candidates_df.groupBy(*group_cols).agg(
        F.count_if("_in_source").alias("source_count"),
        F.count_if(~F.col("_in_source")).alias("replica_count"),
    )
    return counts_df.where(F.col("source_count") != F.col("replica_count"))


def diff_key_ranges(
    source_df: DataFrame,
    replica_df: DataFrame,
    key: str,
    widths: Sequence[int] = DEFAULT_RANGE_WIDTHS,
) -> DataFrame:
    """Find the ranges of an integer key, at each width, in which two tables differ.

    Returns ``range_width``, ``range_no`` and each side's key count in the range. The widest ranges
    are compared by fingerprint first, and keys and row hashes are shuffled only for those that
    differ. Rows that share a key must be exact duplicates, and are counted once.
    """
    key_value = column(key).cast("bigint")
    candidates_df = _filter_mismatched_buckets(
        _union_hashed_rows(source_df, replica_df), _floor_div(key_value, lcm(*widths))
    )

    def aggregate_hashes(condition: Column) -> Column:
        return F.array(
            *[F.max(F.when(condition, F.col(name))) for name in _HASH_COLUMNS]
        )

    in_source = F.col("_in_source")
    per_key_df = candidates_df.groupBy(key_value.alias("key")).agg(
        F.bool_or(in_source).alias("in_source"),
        F.bool_or(~in_source).alias("in_replica"),
        (aggregate_hashes(in_source) != aggregate_hashes(~in_source)).alias("differs"),
    )
    ranges = explode_records(
        {"range_width": w, "range_no": _floor_div(F.col("key"), w)} for w in widths
    )
    per_range_df = (
        per_key_df.select("*", ranges)
        .groupBy("range_width", "range_no")
        .agg(
            F.count_if("in_source").alias("source_ids"),
            F.count_if("in_replica").alias("replica_ids"),
            F.bool_or("differs").alias("differs"),
        )
    )
    return per_range_df.where("differs").drop("differs")


def repair_ranges(
    source_df: DataFrame, replica: Table, key: str, width: int = 4_096
) -> None:
    """Resync a replica with its source by copying only the key ranges that differ.

    Only replica files containing rows in those ranges are rewritten, in a single transaction.
    """
    range_no = _floor_div(column(key).cast("bigint"), width)
    with replica.change() as txn, ScratchScope(replica.spark) as scratch:
        diff_df = diff_key_ranges(source_df, txn.read(), key, [width])
        ranges_df = scratch.keep(diff_df.select(F.col("range_no").alias("_range")))

        def filter_by_ranges(df: DataFrame, present: bool = True) -> DataFrame:
            bucketed_df = df.withColumn("_range", range_no)
            return filter_by_keys(bucketed_df, ranges_df, present).drop("_range")

        affected_files = collect_stored_files(
            filter_by_ranges(txn.read(with_file=True))
        )
        unchanged_df = filter_by_ranges(txn.read(affected_files), present=False)
        txn.replace_files(
            affected_files, unchanged_df.unionByName(filter_by_ranges(source_df))
        )


def _floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide any 64-bit value exactly, avoiding the precision loss of double division."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (truncated * divisor > value).cast("bigint")


def count_orphans(
    child_df: DataFrame, child_column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return one row counting child rows, null foreign keys, orphan rows and distinct orphan keys.

    Both tables are aggregated to one row per value in the same shuffle, so a parent with very many
    children does not cause skew.
    """
    child_keys_df = child_df.select(
        column(child_column).alias("value"), F.lit(False).alias("is_parent")
    )
    key_counts_df = (
        child_keys_df.union(parent_df.select(column(parent_column), F.lit(True)))
        .groupBy("value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.bool_or("is_parent").alias("exists"),
        )
    )
    is_orphan = F.col("value").isNotNull() & ~F.col("exists")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return key_counts_df.agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.col("value").isNull()).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def is_file_created_event() -> Column:
    """Return a predicate matching storage notifications that report a created file."""
    return (F.col("event_name") == "created") & F.col("file_path").isNotNull()


def audit_stage_files(lines_df: DataFrame, notifications_df: DataFrame) -> DataFrame:
    """Return the ``file_state`` of each file that has lines or a file-created notification.

    A notification-driven load would skip an ``unannounced`` file (no notification) and fail to find
    a ``missing`` one (no lines).
    """
    line_stats_df = lines_df.groupBy("file_path").agg(
        F.count_distinct("line_no").alias("line_count"),
        (F.count("*") - F.count_distinct("line_no")).alias("repeated_lines"),
    )
    notification_stats_df = (
        notifications_df.where(is_file_created_event())
        .groupBy("file_path")
        .agg(
            F.count_distinct("notice_id").alias("notice_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    state = F.when(F.isnull("line_count"), "missing").when(
        F.isnull("notice_count"), "unannounced"
    )
    count_cols = ["line_count", "repeated_lines", "notice_count"]
    files_df = line_stats_df.join(notification_stats_df, "file_path", "full").select(
        "file_path",
        state.otherwise("ok").alias("file_state"),
        *columns(count_cols),
        "first_received_at",
    )
    return files_df.fillna(0, count_cols)
