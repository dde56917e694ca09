"""Backfill a table that is too large for a single run, one calendar month at a time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType

from tableferry.frames import create_local_df
from tableferry.functions.columns import column
from tableferry.functions.convert import convert
from tableferry.scratch import PartitionedScratch
from tableferry.sinks.table import Table

UNDATED = "undated"

_PROGRESS_KEY = "backfill"

# Files count as clustered by time if none would be scanned for more than this many months.
_MONTHS_PER_FILE = 2


def month_start(field: StructField) -> Column:
    """Truncate a date or timestamp column to the first of the month, using UTC for instants."""
    timestamp_ntz = convert(column(field.name), field.dataType, TimestampNTZType())
    return F.trunc(timestamp_ntz.cast("date"), "month")


def backfill_by_month(source: DataFrame, target: Table, time_col: str) -> list[str]:
    """Copy the pending months of ``time_col``, oldest first, and return their labels.

    Each month's rows and progress entry are committed atomically, so an interruption never leaves
    a partial month. Rows with a null ``time_col`` are copied last, under the label ``undated``.
    """
    with target.change() as txn:
        txn.schema = txn.schema or source.schema
        progress = txn.notes.get(_PROGRESS_KEY, {"attempts": 0, "finished": {}})
        attempt, finished = progress["attempts"] + 1, progress["finished"]
        txn.notes[_PROGRESS_KEY] = {"attempts": attempt, "finished": finished}

    copied_months = []
    for month, month_df in _iter_pending_months(source, time_col, set(finished)):
        copied_months.append(month)
        with target.change() as txn:
            txn.put_slice(month_df, month, kind="month")
            finished = {**finished, month: attempt}
            txn.notes[_PROGRESS_KEY] = {"attempts": attempt, "finished": finished}
    return copied_months


def read_backfill_progress(target: Table) -> DataFrame:
    """Return each completed ``month_start`` (null for undated rows) and its ``attempt_no``."""
    finished = target.current().notes.get(_PROGRESS_KEY, {}).get("finished", {})
    rows = [
        (None if month == UNDATED else date.fromisoformat(month), attempt)
        for month, attempt in finished.items()
    ]
    return create_local_df(target.spark, rows, "month_start date, attempt_no int")


def _iter_pending_months(
    source: DataFrame, time_col: str, finished_months: set[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and rows of each non-empty pending month, oldest first.

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet. For file-based sources, each month
    is therefore also filtered to the range of file paths where the initial scan found it. If the
    files are not clustered by time, the pending rows are instead partitioned by month once, to
    avoid rescanning the other months.
    """
    field = source.schema[time_col]
    try:
        file_path = source.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        file_path = F.lit("")
    month = F.coalesce(month_start(field).cast("string"), F.lit(UNDATED))
    month_files_df = source.select(
        month.alias("month"), file_path.alias("file")
    ).distinct()
    file_ranges = sorted(
        month_files_df.groupBy("month").agg(F.min("file"), F.max("file")).collect()
    )
    file_ranges = [row for row in file_ranges if row.month not in finished_months]
    overlap_counts = (
        sum(lo <= start <= hi for _, lo, hi in file_ranges)
        for _, start, _ in file_ranges
        if start
    )
    if max(overlap_counts, default=0) <= _MONTHS_PER_FILE:
        for label, lo, hi in file_ranges:
            yield label, source.where(
                _month_predicate(field, label) & file_path.between(lo, hi)
            )
        return
    labels = [row.month for row in file_ranges]
    partitions = PartitionedScratch(
        source.where(month.isin(labels)), F.array_position(F.lit(labels), month)
    )
    for partition_no, label in enumerate(labels, start=1):
        yield label, partitions.read(partition_no)
    partitions.discard()


def _month_predicate(field: StructField, month: str) -> Column:
    """Build a range predicate on the raw column, so that a database can use an index."""
    value = column(field.name)
    if month == UNDATED:
        return value.isNull()
    first_day = F.lit(month).cast("date")
    start, end = (
        convert(day, DateType(), field.dataType)
        for day in (first_day, F.add_months(first_day, 1))
    )
    is_last_month = date.fromisoformat(month) > date.max - timedelta(days=31)
    return (value >= start) if is_last_month else (value >= start) & (value < end)
