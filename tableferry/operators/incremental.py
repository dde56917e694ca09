"""Incremental loads based on a cursor column.

The cursor (high-water mark) is the column's maximum value in the target. It is committed atomically
with the rows that advanced it, and is pushed down to the source as a simple predicate that can use
a database index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.frames import observe_metrics
from tableferry.functions.columns import column, columns
from tableferry.functions.convert import format_as_text
from tableferry.operators.joins import null_safe_join, filter_by_keys
from tableferry.operators.merge import Versioning, get_latest_versions, replace_rows
from tableferry.scratch import materialize
from tableferry.sinks.table import STORED_FILE_COLUMN, TableTransaction, Table


@dataclass(frozen=True)
class ExtractResult:
    """Summary of one extract. ``cursor_before`` is the starting cursor value, as a string."""

    cursor_before: str | None
    rows_read: int
    rows_inserted: int


class _Cursor:
    """Tracks a column's high-water mark within a table transaction."""

    def __init__(self, txn: TableTransaction, field: StructField):
        self._change = txn
        self._type = field.dataType
        self._column = column(field.name)
        self._note = f"cursor:{field.name}"
        saved_state = txn.notes.get(self._note, {})
        self._limits: dict[str, str] = saved_state.get("limits", {})
        if saved_state.get("version") == txn.base.number:
            self.text = saved_state["value"]
        elif txn.paths:
            # Another writer has modified the table, so the saved cursor may be stale.
            self.text = (
                txn.read()
                .agg(format_as_text(F.max(self._column), self._type))
                .first()[0]
            )
        else:
            self.text = None
        self.value = F.lit(self.text).cast(self._type)

    def is_passed(self, lookback: timedelta | None = None) -> Column:
        """Return a predicate for rows after the cursor, or at most ``lookback`` before it."""
        if self.text is None:
            return self._column.isNotNull()
        if lookback is None:
            return self._column > self.value
        return self._column >= self.value - F.lit(lookback)

    def moved(self) -> Column:
        """Return an aggregate expression for the cursor value after the rows are written."""
        return format_as_text(F.greatest(F.max(self._column), self.value), self._type)

    def paths_within(self, lookback: timedelta) -> list[str]:
        """Return the data directories that may contain rows at or after ``cursor - lookback``."""
        if self.text is None:
            return []
        window_start = datetime.fromisoformat(self.text) - lookback
        upper_bounds = {
            path: self._limits.get(path, self.text) for path in self._change.base.paths
        }
        return [
            path
            for path, bound in upper_bounds.items()
            if datetime.fromisoformat(bound) >= window_start
        ]

    def note(self, new_value: str) -> None:
        """Save the new cursor and use it as the upper bound for directories that have none yet."""
        self._change.notes[self._note] = {
            "version": self._change.base.number + 1,
            "value": new_value,
            "limits": {
                path: self._limits.get(path, new_value) for path in self._change.paths
            },
        }


def append_after_cursor(
    source_df: DataFrame,
    target: Table,
    cursor_column: str,
    start_cursor_column: str | None = None,
) -> ExtractResult:
    """Append the source rows that are strictly after the cursor.

    Rows with a null cursor value and late-committed rows with an old value are never copied.
    If set, ``start_cursor_column`` names an added column holding the starting cursor value.
    """
    with target.change() as txn:
        cursor = _Cursor(txn, source_df.schema[cursor_column])
        new_df = source_df.where(cursor.is_passed())
        if start_cursor_column:
            new_df = new_df.withColumn(start_cursor_column, cursor.value)
        new_df, metrics = observe_metrics(new_df, cursor=cursor.moved())
        if rows_inserted := txn.add(new_df):
            cursor.note(metrics["cursor"])
        return ExtractResult(cursor.text, rows_inserted, rows_inserted)


def insert_with_lookback(
    source_df: DataFrame,
    target: Table,
    keys: Sequence[str],
    cursor_column: str,
    tiebreak_column: str,
    lookback: timedelta,
) -> ExtractResult:
    """Insert new row versions, re-reading a ``lookback`` window to catch late commits.

    A version is identified by its key and cursor value. Each is inserted once, using the row with
    the highest ``tiebreak_column``. Only target directories overlapping the window are read.
    """
    versioning = Versioning([*keys, cursor_column], [tiebreak_column])
    with target.change() as txn:
        txn.schema = txn.schema or source_df.schema
        cursor = _Cursor(txn, source_df.schema[cursor_column])
        in_window = cursor.is_passed(lookback)
        incoming_df = get_latest_versions(
            source_df.where(in_window), versioning, count_as="_rows"
        )
        recent_df = txn.read(cursor.paths_within(lookback))
        existing_df = recent_df.where(in_window).select(*columns(versioning.keys))
        joined_df, metrics = observe_metrics(
            null_safe_join(
                incoming_df,
                existing_df.withColumn("_stored", F.lit(True)),
                versioning.keys,
                "left",
            ),
            read=F.sum("_rows"),
            cursor=cursor.moved(),
        )
        if rows_inserted := txn.add(
            joined_df.where(F.isnull("_stored")).drop("_rows", "_stored")
        ):
            cursor.note(metrics["cursor"])
        return ExtractResult(cursor.text, metrics["read"] or 0, rows_inserted)


def sync_with_deletes(
    source_df: DataFrame, target: Table, keys: Sequence[str], cursor_column: str
) -> DataFrame:
    """Upsert rows after the cursor, then reconcile keys to detect deletes and missed inserts.

    Both steps are committed atomically. Returns the changed keys with ``synced_by``: ``cursor``
    for upserts, ``keys`` for rows found only by reconciliation, and ``deleted`` for keys no longer
    in the source. Updates that do not change the cursor column are not detected.
    """
    with target.change() as txn:
        txn.schema = txn.schema or source_df.schema
        is_after_cursor = (
            _Cursor(txn, source_df.schema[cursor_column]).is_passed().eqNullSafe(True)
        )
        source_keys_df = source_df.select(
            *columns(keys), is_after_cursor.alias("_passed")
        )
        target_keys_df = txn.read(with_file=True).select(
            *columns(keys), STORED_FILE_COLUMN
        )
        any_after_cursor = F.max("_passed")
        target_file = F.max(STORED_FILE_COLUMN)
        synced_by = (
            F.when(any_after_cursor, "cursor")
            .when(any_after_cursor.isNull(), "deleted")
            .when(target_file.isNull(), "keys")
        )
        changed_keys_df = materialize(
            source_keys_df.unionByName(target_keys_df, allowMissingColumns=True)
            .groupBy(*columns(keys))
            .agg(synced_by.alias("synced_by"), target_file.alias(STORED_FILE_COLUMN))
            .where(F.col("synced_by").isNotNull())
        )
        changed_rows_df = filter_by_keys(
            source_df, changed_keys_df.select(*columns(keys))
        )
        latest_df = get_latest_versions(
            changed_rows_df, Versioning(keys, [cursor_column])
        )
        replace_rows(txn, changed_keys_df, latest_df, keys)
    return changed_keys_df.drop(STORED_FILE_COLUMN)
