"""Staged replication: export the source to versioned run directories, then load the warehouse.

Every job can be restarted with the same run ID. Jobs keep no state of their own: completed run
directories are not rewritten, and targets track which files they have loaded. A job stops at the
first table that fails, and otherwise returns a report with one row per table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from tableferry.concurrency import for_each_table
from tableferry.frames import create_local_df
from tableferry.functions.columns import columns
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE
from tableferry.model import ALL_TABLES, Selection, SourceTable, TableName
from tableferry.operators.database_loading import load_into_database
from tableferry.operators.loading import load_new_files
from tableferry.operators.maintenance import expire_runs
from tableferry.operators.projection import align_by_name, match_columns
from tableferry.operators.reconcile import compute_fingerprint
from tableferry.plans.report import rows_moved
from tableferry.scratch import ScratchScope
from tableferry.sinks.database import DatabaseTarget
from tableferry.sinks.snapshots import (
    DailySnapshots,
    write_daily_snapshot,
    write_run_if_changed,
)
from tableferry.sinks.warehouse import Warehouse
from tableferry.sources.base import Source
from tableferry.sources.stage import (
    JSON_COLUMNS_KEY,
    Stage,
    is_from_run,
    run_id_at,
    scan_stage,
)

_log = logging.getLogger(__name__)


def export_table(
    source: Source,
    table: SourceTable,
    stage: Stage,
    run_id: str,
    *,
    skip_unchanged: bool = False,
) -> int:
    """Stage a consistent table snapshot unless this run already has one; return its row count.

    With ``skip_unchanged``, no run directory is written if the rows match the table's latest run.
    """
    if stage.has_run(table.name, run_id):
        return stage.finished_rows(table.name, run_id)
    metadata = {JSON_COLUMNS_KEY: [spec.name for spec in table.columns if spec.is_json]}
    if not skip_unchanged:
        with source.sorted_snapshot(table) as snapshot_df:
            return stage.publish(snapshot_df, table.name, run_id, metadata)
    with ScratchScope(source.spark) as scratch:
        snapshot_df = source.scan_snapshot(table, scratch.keep)
        if (
            write_run_if_changed(snapshot_df, stage, table.name, run_id, metadata)
            == run_id
        ):
            return stage.finished_rows(table.name, run_id)
    stage.announce(run_id, [table.name], unchanged=True)
    return 0


def export_database(
    source: Source,
    stage: Stage,
    run_id: str | None = None,
    selection: Selection = ALL_TABLES,
    max_parallel: int = 1,
    *,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Stage a sorted, size-capped snapshot of every selected table as one run."""
    run_id = run_id or run_id_at()
    _log.info("exporting run %s", run_id)
    tables = source.copyable(selection)
    stage.announce(run_id, tables)

    def export(name: TableName) -> int:
        return export_table(
            source, tables[name], stage, run_id, skip_unchanged=skip_unchanged
        )

    return rows_moved(
        source.spark, for_each_table(source.spark, export, tables, max_parallel)
    )


def load_tables(
    stage: Stage,
    warehouse: Warehouse | DatabaseTarget,
    tables: Iterable[TableName],
    max_parallel: int = 1,
    *,
    evolve: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load each table's new staged files into the warehouse or database table of the same name."""

    def load(name: TableName) -> int:
        if isinstance(warehouse, DatabaseTarget):
            return load_into_database(
                stage, name, warehouse.table(name), loaded_at
            ).rows
        return load_new_files(
            stage, name, warehouse.table(name), loaded_at, evolve=evolve
        ).rows

    return rows_moved(
        stage.spark, for_each_table(stage.spark, load, tables, max_parallel)
    )


def replicate_staged(
    source: Source,
    stage: Stage,
    warehouse: Warehouse | DatabaseTarget,
    run_id: str | None = None,
    selection: Selection = ALL_TABLES,
    max_parallel: int = 1,
    *,
    skip_unchanged: bool = False,
    evolve: bool = False,
) -> DataFrame:
    """Export every selected table, and load them once all are staged.

    Each run appends a full snapshot to each target, identified by its lineage columns. Targets keep
    the schema of their first run unless ``evolve`` is set, which allows new columns and integer
    widening.
    """
    export_report = export_database(
        source, stage, run_id, selection, max_parallel, skip_unchanged=skip_unchanged
    )
    tables = [
        TableName(row.table_schema, row.table_name) for row in export_report.collect()
    ]
    return load_tables(stage, warehouse, tables, max_parallel, evolve=evolve)


def replicate_concurrent(
    source: Source,
    stage: Stage,
    warehouse: Warehouse,
    run_id: str | None = None,
    selection: Selection = ALL_TABLES,
    max_parallel: int = 4,
) -> DataFrame:
    """Like :func:`replicate_staged`, but load each table as soon as its own export is complete.

    This keeps large tables from blocking small ones.
    """
    run_id = run_id or run_id_at()
    tables = source.copyable(selection)
    stage.announce(run_id, tables)

    def replicate(name: TableName) -> int:
        export_table(source, tables[name], stage, run_id)
        return load_new_files(stage, name, warehouse.table(name)).rows

    return rows_moved(
        source.spark, for_each_table(source.spark, replicate, tables, max_parallel)
    )


def verify_run(
    stage: Stage, warehouse: Warehouse, run_id: str, max_parallel: int = 1
) -> DataFrame:
    """Verify that each table in a run was loaded with no missing, duplicated or modified rows.

    The staged files are compared by fingerprint with the target's rows for that run, so no rows are
    shuffled. Returns ``staged_rows``, ``loaded_rows`` and ``is_whole`` for each table expected in
    the run, with the reason for any failure in ``problem``.
    """

    def verify(name: TableName) -> tuple[int, int, str | None]:
        if not stage.has_run(name, run_id):
            return 0, 0, "never exported"
        if not stage.files(name, run_id):
            return 0, 0, "the run lacks some of its files"
        staged_df = scan_stage(stage, name, run_id)
        target = warehouse.table(name)
        if not target.exists():
            return staged_df.count(), 0, "never loaded"
        staged_df = staged_df.drop(LOADED_AT, SOURCE_FILE)
        loaded_df = target.read().where(is_from_run(name, run_id))
        matched_columns = match_columns(staged_df.schema, loaded_df.schema)
        loaded_df = loaded_df.select(*columns(matched_columns))
        expected = compute_fingerprint(
            align_by_name(staged_df, loaded_df.schema, convert_types=True)
        )
        actual = compute_fingerprint(loaded_df)
        if missing_columns := sorted(
            set(staged_df.columns) - {field.name for field in matched_columns.values()}
        ):
            return (
                expected.rows,
                actual.rows,
                f"the target lacks columns: {', '.join(missing_columns)}",
            )
        return (
            expected.rows,
            actual.rows,
            None if expected == actual else "the rows differ",
        )

    results = for_each_table(stage.spark, verify, stage.tables_of(run_id), max_parallel)
    return create_local_df(
        stage.spark,
        [
            (*name, *row_counts, not problem, problem)
            for name, (*row_counts, problem) in results.items()
        ],
        "table_schema string, table_name string, staged_rows bigint, loaded_rows bigint,"
        " is_whole boolean, problem string",
    )


def expire_old_runs(
    stage: Stage,
    warehouse: Warehouse,
    runs_to_keep: int,
    selection: Selection = ALL_TABLES,
    max_parallel: int = 1,
) -> DataFrame:
    """Retain only the latest runs of each staged table; return each table's ``expired_runs``."""

    def expire(name: TableName) -> list[str]:
        return expire_runs(stage, name, warehouse.table(name), runs_to_keep)

    expired = for_each_table(stage.spark, expire, stage.tables(selection), max_parallel)
    return create_local_df(
        stage.spark,
        [(*name, runs) for name, runs in expired.items()],
        "table_schema string, table_name string, expired_runs array<string>",
    )


def export_daily(
    source: Source,
    root: str,
    ds: date,
    selection: Selection = ALL_TABLES,
    max_parallel: int = 1,
    *,
    publish: bool = False,
) -> DataFrame:
    """Write each selected table's snapshot for logical date ``ds``, overwriting any existing one."""
    tables = source.copyable(selection)

    def export(name: TableName) -> int:
        with ScratchScope(source.spark) as scratch:
            snapshot_df = source.scan_snapshot(tables[name], scratch.keep)
            return write_daily_snapshot(
                snapshot_df, DailySnapshots(source.spark, root, name, publish), ds
            )

    return rows_moved(
        source.spark, for_each_table(source.spark, export, tables, max_parallel)
    )
