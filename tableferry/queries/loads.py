"""Sample jobs that load and maintain individual warehouse tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import create_local_df
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE, run_folder
from tableferry.model import TableName
from tableferry.operators import json_lines, loading, maintenance, projection, refresh
from tableferry.queries.fragments import PARSED_QUOTES_SQL, RUN_FOLDER_SQL
from tableferry.queries.sample import (
    ACCOUNT,
    ACCOUNT_COLUMNS,
    ACCOUNT_SELECT_LIST,
    FIRST_RUN_ID,
    QUOTE_SCHEMA,
    TRADE_COLUMNS,
    TRADE_SELECT_LIST,
    AccountRuns,
    Workspace,
    column_report,
    report_per_table,
    read_table,
)
from tableferry.scratch import PartitionedScratch
from tableferry.sources.formats import SchemaGroup
from tableferry.sources.stage import RUN_PREFIX, run_id_at, run_prefix, scan_stage


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged account runs, rerun with no new files, then load a late-arriving run.

    Each row's load timestamp shows that files are loaded exactly once, regardless of name or age.
    """
    workspace = Workspace(spark)
    stage = workspace.stage()
    runs = AccountRuns(spark, data_dir)
    late_run_id = run_id_at(runs.earliest)

    def run_load(day: int) -> None:
        loading.load_new_files(
            stage, ACCOUNT, workspace.table("account"), datetime(2025, 7, day)
        )

    runs.stage(stage, without=[runs.earliest])
    run_load(1)
    run_load(2)
    stage.publish(runs.in_folder_of(runs.earliest), ACCOUNT, late_run_id)
    (stage.root / run_prefix(ACCOUNT, late_run_id)).date_files(
        datetime.now(UTC) - timedelta(days=30)
    )
    run_load(3)
    loaded_df = workspace.table("account").read()
    return loaded_df.select(
        *ACCOUNT_COLUMNS, run_folder().alias("run_folder"), LOADED_AT
    )


ACCOUNTS_WITH_LOAD_TIME_SQL = f"""
SELECT {ACCOUNT_SELECT_LIST}, {RUN_FOLDER_SQL},
       if(run_at = min(run_at) OVER (), TIMESTAMPTZ '2025-07-03 00:00:00+00',
          TIMESTAMPTZ '2025-07-01 00:00:00+00') AS _etl_loaded_timestamp
FROM account_runs
"""


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ``trade`` and read it back with each row's load timestamp and source folder.

    Lineage columns allow a run to be audited, rolled back or expired later.
    """
    stage = Workspace(spark).stage()
    table_name = TableName("market", "trade")
    trade_df = read_table(spark, data_dir, table_name.name)
    stage.publish(trade_df, table_name, FIRST_RUN_ID)
    staged_df = stage.read(SchemaGroup(trade_df.schema, tuple(stage.files(table_name))))
    lineage_df = projection.add_lineage(staged_df, stage, datetime(2025, 7, 1))
    source_folder = F.substring_index(SOURCE_FILE, "/part-", 1).alias("source_folder")
    return lineage_df.select(*trade_df.columns, LOADED_AT, source_folder)


TRADES_WITH_LINEAGE_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS _etl_loaded_timestamp,
       'db-data/schemas/market/tables/trade/run_{FIRST_RUN_ID}' AS source_folder
FROM trade
"""


def bootstrap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load twice on a new and an existing target, and report their columns.

    A new target takes its schema from the staged files, while an existing one keeps its columns.
    """
    workspace = Workspace(spark)
    stage = workspace.stage()
    AccountRuns(spark, data_dir).stage(stage)
    existing_schema = (
        f"id bigint, balance decimal(14,2), region_code string, {SOURCE_FILE} string"
    )
    targets = {
        "fresh": workspace.table("fresh"),
        "existing": workspace.table("existing").create(existing_schema),
    }
    for target in 2 * list(targets.values()):
        loading.bootstrap_table(stage, ACCOUNT, target)
    report_df = report_per_table(
        {name: target.read() for name, target in targets.items()}, column_report
    )
    return report_df.withColumnRenamed("table_name", "target_name")


BOOTSTRAPPED_COLUMNS_SQL = """
WITH defined(target_name, column_no, column_name, column_type) AS (VALUES
    ('fresh', 1, 'id', 'bigint'), ('fresh', 2, 'holder_name', 'string'),
    ('fresh', 3, 'email', 'string'), ('fresh', 4, 'status', 'string'),
    ('fresh', 5, 'tier', 'string'), ('fresh', 6, 'balance', 'decimal(14,2)'),
    ('fresh', 7, 'opened_on', 'date'), ('fresh', 8, 'updated_at', 'timestamp_ntz'),
    ('fresh', 9, '_etl_loaded_timestamp', 'timestamp'), ('fresh', 10, '_etl_source_file', 'string'),
    ('existing', 1, 'id', 'bigint'), ('existing', 2, 'balance', 'decimal(14,2)'),
    ('existing', 3, 'region_code', 'string'), ('existing', 4, '_etl_source_file', 'string'),
    ('existing', 5, '_etl_loaded_timestamp', 'timestamp')
), cells AS (
    FROM (SELECT COLUMNS(*) IS NULL, true AS region_code, false AS _etl_loaded_timestamp,
                 false AS _etl_source_file FROM account_runs)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
)
SELECT target_name, column_name, column_no, column_type, count(is_null) AS row_count,
       count(*) FILTER (is_null) AS null_count
FROM defined LEFT JOIN cells USING (column_name) GROUP BY ALL
"""


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of a narrow, stale account table with the latest snapshot.

    A full refresh is the simplest way to handle schema changes in the source.
    """
    runs = AccountRuns(spark, data_dir)
    target = Workspace(spark).warehouse().table(ACCOUNT)
    stale_df = runs.of_run(runs.earliest).select("id", "status", "balance", "run_at")
    refresh.replace_table(stale_df, target)
    refresh.replace_table(runs.at(runs.latest), target)
    return target.read()


LATEST_ACCOUNTS_SQL = f"SELECT {ACCOUNT_SELECT_LIST} FROM account_runs QUALIFY run_at = max(run_at) OVER ()"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all batches of ``trade_updates`` into one extract, keeping duplicates.

    Combining the batches first lets them be written to a target in one step.
    """
    updates_df = read_table(spark, data_dir, "trade_updates")
    partitions = PartitionedScratch(updates_df, F.col("batch_no"))
    batches = [partitions.read(batch_no) for batch_no in partitions.numbers]
    return projection.union_batches(
        [df.select(*TRADE_COLUMNS) for df in batches or [updates_df]]
    )


EXTRACTED_TRADES_SQL = f"SELECT {TRADE_SELECT_LIST} FROM trade_updates"


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``trade`` to a target, then append the union of all update batches.

    This suits append-only targets: nothing is updated or deduplicated.
    """
    target = Workspace(spark).table("trade")
    refresh.replace_table(read_table(spark, data_dir, "trade"), target)
    refresh.append_table(union_batches(spark, data_dir), target)
    return target.read()


TRADES_AND_EXTRACTS_SQL = f"SELECT * FROM trade UNION ALL {EXTRACTED_TRADES_SQL}"


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote feeds' JSON lines, quarantine invalid ones, and return a per-file report.

    One invalid line should not block a feed, and the report helps the feed's owner locate it.
    """
    workspace = Workspace(spark)
    sink = json_lines.JsonSink(
        QUOTE_SCHEMA, workspace.table("quote"), workspace.table("quote_quarantine")
    )
    report_table = workspace.table("quote_files")
    json_lines.load_json_lines(
        read_table(spark, data_dir, "quote_lines"), sink, report_table
    )
    return report_table.read()


LINES_PER_QUOTE_FILE_SQL = f"""
SELECT file_path, count(*) AS line_count, count(*) - count(reason) AS loaded_rows,
       count(*) FILTER (reason = 'malformed') AS malformed_lines,
       count(*) FILTER (reason = 'ambiguous') AS ambiguous_lines,
       count(*) FILTER (reason = 'bad_value') AS bad_value_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
FROM ({PARSED_QUOTES_SQL}) GROUP BY file_path
"""


def expire_old_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all account runs, retain the latest three, and count the remaining rows per run.

    Without a retention limit, the stage and the target grow by a full snapshot on every run.
    """
    workspace = Workspace(spark)
    stage = workspace.stage()
    target = workspace.table("account")
    runs = AccountRuns(spark, data_dir, exact_ids=True)

    def count_rows_by_folder(df: DataFrame) -> dict[str, int]:
        return dict(
            df.groupBy(SOURCE_FILE).count().groupBy(run_folder()).sum("count").collect()
        )

    runs.stage(stage)
    loading.load_new_files(stage, ACCOUNT, target)
    counts_before = count_rows_by_folder(target.read())
    expired_ids = maintenance.expire_runs(stage, ACCOUNT, target, keep=3)
    loading.load_new_files(stage, ACCOUNT, target)
    all_counts = (
        counts_before,
        count_rows_by_folder(scan_stage(stage, ACCOUNT)),
        count_rows_by_folder(target.read()),
    )

    report_rows = [
        (
            run_at,
            run_id not in expired_ids,
            *(counts.get(RUN_PREFIX + run_id, 0) for counts in all_counts),
        )
        for run_at, run_id in runs.ids.items()
    ]
    return create_local_df(
        spark,
        report_rows,
        "run_at timestamp_ntz, is_kept boolean, rows_before bigint, staged_rows bigint,"
        " target_rows bigint",
    )


RETAINED_RUN_COUNTS_SQL = """
SELECT run_at, row_number() OVER (ORDER BY run_at DESC) <= 3 AS is_kept, count(*) AS rows_before,
       if(is_kept, rows_before, 0) AS staged_rows, if(is_kept, rows_before, 0) AS target_rows
FROM account_runs GROUP BY run_at
"""
