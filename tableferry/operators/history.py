"""Change detection and SCD Type 2 history for tables that append a full snapshot on every run.

The table needs a ``timestamp_ntz`` column that identifies the run; for a loaded table,
``run_started_at`` derives one from the lineage. Rows with the same key in a run are assumed to be
exact duplicates and count once. They are deduplicated before any window function, so a window
partition holds at most one row per run.

A run against an empty source leaves no rows. To include such runs, pass ``runs_df``, a
single-column DataFrame of run times such as the one from ``Stage.run_times``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tableferry.errors import SchemaMismatchError
from tableferry.frames import create_local_df, collect_distinct_values
from tableferry.functions.columns import (
    explode_records,
    column,
    columns,
    matching_labels,
    literal,
)
from tableferry.functions.convert import micros_between
from tableferry.operators.joins import null_safe_join, lookup_join
from tableferry.scratch import materialize
from tableferry.sinks.table import Table

_OPEN = "open"

# With at most this many new runs, there are too few end dates to justify repartitioning by date.
_SMALL_RUN_COUNT = 8


def _get_run_times(
    snapshots_df: DataFrame, run_col: str, runs_df: DataFrame | None
) -> DataFrame:
    if not isinstance(snapshots_df.schema[run_col].dataType, TimestampNTZType):
        raise SchemaMismatchError(
            f"column {run_col} must be a timestamp without a zone"
        )
    run_times_df = snapshots_df.select(column(run_col).alias("_run"))
    return (
        (run_times_df if runs_df is None else run_times_df.union(runs_df))
        .dropna()
        .distinct()
    )


def _build_run_calendar(run_times_df: DataFrame) -> DataFrame:
    """Pair each run with the next. Materialized so Spark broadcasts it based on its actual size."""
    return materialize(
        run_times_df.withColumn(
            "_next_run", F.lead("_run").over(Window.orderBy("_run"))
        )
    )


def _with_validity_periods(
    snapshots_df: DataFrame, run_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Return deduplicated rows for the calendar's runs, each valid from its run until the next."""
    periods_df = calendar_df.selectExpr(
        "_run", "_run AS valid_from", "_next_run AS valid_to"
    )
    joined_df = lookup_join(
        snapshots_df.withColumnRenamed(run_col, "_run"), periods_df, ["_run"]
    )
    return joined_df.where(F.isnotnull("valid_from")).drop("_run").distinct()


def diff_snapshots(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    run_col: str = "run_at",
    runs_df: DataFrame | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive runs.

    Each row holds the new values (the old values for a delete), followed by ``change_type`` and
    ``changed_columns``, the sorted names of the columns changed by an update.
    """
    calendar_df = _build_run_calendar(_get_run_times(snapshots_df, run_col, runs_df))
    first_run = calendar_df.agg(F.min("_run")).first()[0]
    data_cols = [name for name in snapshots_df.columns if name != run_col]
    key_window = Window.partitionBy(*columns(keys)).orderBy("valid_from")
    change_conditions = {
        c: ~F.lag(column(c)).over(key_window).eqNullSafe(column(c))
        for c in data_cols
        if c not in keys
    }
    periods_df = _with_validity_periods(snapshots_df, run_col, calendar_df).withColumns(
        {
            "_was_there": F.lag("valid_to")
            .over(key_window)
            .eqNullSafe(F.col("valid_from")),
            "_stays": F.lead("valid_from")
            .over(key_window)
            .eqNullSafe(F.col("valid_to")),
            "_changed": matching_labels(change_conditions),
        }
    )
    in_previous_run = F.col("_was_there")
    empty_array = F.array().cast("array<string>")
    is_insert = ~in_previous_run & (F.col("valid_from") > literal(first_run))
    is_update = in_previous_run & (F.size("_changed") > 0)
    upsert_event = {
        run_col: F.col("valid_from"),
        "change_type": F.when(is_insert, "insert").when(is_update, "update"),
        "changed_columns": F.when(in_previous_run, F.col("_changed")).otherwise(
            empty_array
        ),
    }
    delete_event = {
        run_col: F.col("valid_to"),
        "change_type": F.when(~F.col("_stays"), "delete"),
        "changed_columns": empty_array,
    }
    changes_df = periods_df.select(
        *columns(data_cols), explode_records([upsert_event, delete_event])
    )
    return changes_df.where(F.col("change_type").isNotNull()).select(
        column(run_col), *columns(data_cols), "change_type", "changed_columns"
    )


def get_current_state(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    run_col: str = "run_at",
    runs_df: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row for each key, flagged as deleted if it is missing from a later run.

    Adds ``first_run_at``, ``last_run_at``, ``run_count``, ``is_deleted`` and ``deleted_at``.
    """
    calendar_df = _build_run_calendar(_get_run_times(snapshots_df, run_col, runs_df))
    data_cols = [name for name in snapshots_df.columns if name != run_col]
    # collect_set is bounded by the number of runs and avoids the extra shuffle of a distinct count.
    latest_df = (
        snapshots_df.where(column(run_col).isNotNull())
        .groupBy(*columns(keys))
        .agg(
            F.max_by(F.struct(*columns(data_cols)), column(run_col)).alias("_last"),
            F.min(column(run_col)).alias("first_run_at"),
            F.max(column(run_col)).alias("last_run_at"),
            F.size(F.collect_set(column(run_col))).cast("bigint").alias("run_count"),
        )
    )
    return lookup_join(
        latest_df, calendar_df.toDF("last_run_at", "_next_run"), ["last_run_at"]
    ).select(
        "_last.*",
        "first_run_at",
        "last_run_at",
        "run_count",
        F.col("_next_run").isNotNull().alias("is_deleted"),
        F.col("_next_run").alias("deleted_at"),
    )


def merge_history(
    snapshots_df: DataFrame,
    history: Table,
    keys: Sequence[str],
    run_col: str = "run_at",
    runs_df: DataFrame | None = None,
) -> list[datetime]:
    """Merge unprocessed runs into the SCD Type 2 table ``history`` and return their run times.

    The table has one row per version of a key, with ``version_no``, ``valid_from`` and
    ``valid_to`` (exclusive; null while current). It is partitioned by end date, so a new run
    rewrites only the open versions. Late-arriving runs are merged in chronological order.
    """
    with history.change() as txn:
        merged_runs = [
            datetime.fromisoformat(text) for text in txn.notes.get("runs", [])
        ]
        new_runs = sorted(
            set(
                collect_distinct_values(
                    _get_run_times(snapshots_df, run_col, runs_df), "_run"
                )
            )
            - set(merged_runs)
        )
        if not new_runs and txn.schema:
            return []
        all_runs = sorted(merged_runs + new_runs)
        new_run_set = set(new_runs)
        run_pairs = [
            pair for pair in pairwise([*all_runs, None]) if pair[0] in new_run_set
        ]
        calendar_df = create_local_df(
            history.spark, run_pairs, "_run timestamp_ntz, _next_run timestamp_ntz"
        )
        periods_df = _with_validity_periods(snapshots_df, run_col, calendar_df)
        if merged_runs:
            # Partition labels are ISO dates, and the "open" label sorts after all of them.
            partitions = set(txn.base.slices())
            affected_partitions = {
                label for label in partitions if label >= new_runs[0].date().isoformat()
            }
            existing_df = history.read_slices(affected_partitions).drop("version_no")
            versions_df = _versions(
                periods_df.unionByName(
                    _exclude_new_run_periods(existing_df, all_runs, new_run_set)
                ),
                keys,
            )
            versions_df = _continue_version_numbers(
                versions_df, history.read_slices(partitions - affected_partitions), keys
            )
            txn.drop_slices(affected_partitions)
        else:
            versions_df = _versions(periods_df, keys)
        partition_label = F.coalesce(
            F.col("valid_to").cast("date").cast("string"), F.lit(_OPEN)
        )
        txn.add_sliced(
            versions_df, partition_label, regroup=len(new_runs) > _SMALL_RUN_COUNT
        )
        txn.notes["runs"] = [run_time.isoformat() for run_time in all_runs]
        return new_runs


def _exclude_new_run_periods(
    versions_df: DataFrame, all_runs: Sequence[datetime], new_runs: set[datetime]
) -> DataFrame:
    """Clip existing versions to exclude the periods covered by the new runs."""
    intervals = []
    for is_new, group in groupby(
        pairwise([*all_runs, None]), key=lambda period: period[0] in new_runs
    ):
        if not is_new:
            periods = list(group)
            start, end = periods[0][0], periods[-1][1]
            intervals.append(
                {"_start": literal(start), "_end": literal(end).cast("timestamp_ntz")}
            )
    clipped_df = versions_df.select("*", explode_records(intervals)).withColumns(
        {
            "valid_from": F.greatest("valid_from", "_start"),
            "valid_to": F.least("valid_to", "_end"),
        }
    )
    has_duration = F.col("valid_to").isNull() | (
        F.col("valid_from") < F.col("valid_to")
    )
    return clipped_df.where(has_duration).drop("_start", "_end")


def _versions(periods_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each key's contiguous periods with identical values into numbered versions."""
    data_cols = [
        name for name in periods_df.columns if name not in ("valid_from", "valid_to")
    ]
    key_window = Window.partitionBy(*columns(keys)).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_boundary(time_col: str) -> Column:
        return F.struct(F.col(time_col).alias("_at"), *columns(data_cols))

    is_start = (
        ~F.lag(build_boundary("valid_to"))
        .over(key_window)
        .eqNullSafe(build_boundary("valid_from"))
    )
    is_end = (
        ~F.lead(build_boundary("valid_from"))
        .over(key_window)
        .eqNullSafe(build_boundary("valid_to"))
    )
    flagged_df = periods_df.withColumns(
        {"_start": F.when(is_start, F.col("valid_from")), "_ends": is_end}
    )
    numbered_df = flagged_df.select(
        *columns(data_cols),
        F.count("_start").over(running_window).cast("int").alias("version_no"),
        F.max("_start").over(running_window).alias("valid_from"),
        "valid_to",
        "_ends",
    )
    return numbered_df.where("_ends").drop("_ends")


def _continue_version_numbers(
    versions_df: DataFrame, prior_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    offsets_df = prior_df.groupBy(*columns(keys)).agg(
        F.max("version_no").alias("_earlier")
    )
    version_no = F.col("version_no") + F.coalesce("_earlier", F.lit(0))
    joined_df = null_safe_join(versions_df, offsets_df, keys, "left")
    return joined_df.withColumn("version_no", version_no).drop("_earlier")


def as_of_join(
    facts_df: DataFrame,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    run_col: str = "run_at",
    runs_df: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to its key's snapshot row from the latest run at or before ``time_col``.

    Returns exactly one row per fact, with the run time (null if the fact predates all runs),
    ``is_found`` and the remaining snapshot columns. The range join is binned by day, so each fact
    is compared with at most one day's runs.
    """
    calendar_df = _build_run_calendar(_get_run_times(snapshots_df, run_col, runs_df))
    last_run_date = F.lit(calendar_df.agg(F.max("_run").cast("date")).first()[0]).cast(
        "date"
    )
    active_dates = F.sequence(
        F.col("_run").cast("date"), F.coalesce("_next_run", "_run").cast("date")
    )
    # One row per run and active date, so the size is about the run count plus the days spanned.
    run_dates_df = materialize(calendar_df.withColumn("_day", F.explode(active_dates)))
    event_time = column(time_col)
    join_condition = (
        (F.least(event_time.cast("date"), last_run_date) == F.col("_day"))
        & (event_time >= F.col("_run"))
        & (F.col("_next_run").isNull() | (event_time < F.col("_next_run")))
    )
    facts_with_run_df = facts_df.join(
        run_dates_df, join_condition, "left"
    ).withColumnRenamed("_run", run_col)
    lookup_df = snapshots_df.distinct().withColumn("is_found", F.lit(True))
    joined_df = lookup_join(
        facts_with_run_df.drop("_day", "_next_run"), lookup_df, [*keys, run_col]
    )
    return joined_df.withColumn("is_found", F.col("is_found").isNotNull())


def audit_runs(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    updated_at_col: str,
    run_col: str = "run_at",
) -> DataFrame:
    """Report each run's row, key and duplicate counts, key growth, interval and latest update."""
    run_stats_df = snapshots_df.groupBy(column(run_col)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*columns(keys)).alias("id_count"),
        F.max(column(updated_at_col)).alias("newest_update"),
    )
    run_window = Window.orderBy(column(run_col))
    elapsed_micros = micros_between(
        F.lag(column(run_col)).over(run_window), column(run_col)
    )
    return run_stats_df.select(
        column(run_col),
        "row_count",
        "id_count",
        (F.col("row_count") - F.col("id_count")).alias("repeated_rows"),
        (F.col("id_count") - F.lag("id_count").over(run_window)).alias("id_change"),
        F.call_function("div", elapsed_micros, F.lit(1_000_000)).alias(
            "seconds_since_previous"
        ),
        "newest_update",
    )
