"""Sample jobs for incremental loads, using polling and batches of change records."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import create_local_df, collect_distinct_values
from tableferry.operators import incremental, merge
from tableferry.operators.joins import lookup_join
from tableferry.queries.sample import (
    ACCOUNT_SELECT_LIST,
    TRADE_COLUMNS,
    TRADE_SELECT_LIST,
    TRADE_VERSIONING,
    AccountRuns,
    Workspace,
    read_table,
    read_tables,
)
from tableferry.scratch import PartitionedScratch


def _iter_polls(updates: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each poll's batch number and all source rows visible at that point."""
    for batch_no in collect_distinct_values(updates, "batch_no"):
        yield batch_no, updates.where(F.col("batch_no") <= batch_no)


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll a growing table, appending the rows that are newer than the stored cursor.

    This reads far less data than a full load, but misses rows that commit late.
    """
    workspace = Workspace(spark)
    updates = read_table(spark, data_dir, "trade_updates")
    for visible_df in [df for _, df in _iter_polls(updates)] or [updates]:
        incremental.append_after_cursor(
            visible_df, workspace.table("trade"), "updated_at", "cursor_before"
        )
    return workspace.table("trade").read()


CURSOR_PER_POLL_SQL = """
SELECT batch_no, max(max(updated_at)) OVER (
           ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_before
FROM trade_updates GROUP BY batch_no
"""

ROWS_AFTER_CURSOR_SQL = f"""
SELECT trade_updates.*, cursor_before
FROM trade_updates JOIN ({CURSOR_PER_POLL_SQL}) USING (batch_no)
WHERE updated_at > coalesce(cursor_before, '-infinity')
"""


def incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll a growing table with a 24-hour lookback, and report rows loaded and missed per poll.

    The lookback window catches most late commits, and the report shows whether it is wide enough.
    """
    workspace = Workspace(spark)
    lookback = timedelta(hours=24)
    updates = read_table(spark, data_dir, "trade_updates")
    report_rows, total_inserted = [], 0
    for batch_no, visible_df in _iter_polls(updates):
        poll = incremental.insert_with_lookback(
            visible_df,
            workspace.table("trade"),
            ["id"],
            "updated_at",
            "extract_seq",
            lookback,
        )
        total_inserted += poll.rows_inserted
        report_rows.append(
            (
                batch_no,
                poll.cursor_before,
                poll.rows_read,
                poll.rows_inserted,
                total_inserted,
            )
        )
    polls_df = create_local_df(
        spark,
        report_rows,
        "batch_no int, cursor_before string, rows_read bigint, rows_inserted bigint,"
        " target_rows bigint",
    ).withColumn("cursor_before", F.col("cursor_before").cast("timestamp_ntz"))

    updated_at = F.col("updated_at")
    is_missed = updated_at.isNull() | (
        updated_at < F.col("cursor_before") - F.lit(lookback)
    )
    updates_by_poll = lookup_join(updates, polls_df, ["batch_no"]).groupBy(
        *polls_df.columns
    )
    return updates_by_poll.agg(F.count_if(is_missed).alias("rows_missed")).select(
        "batch_no",
        "cursor_before",
        "rows_read",
        "rows_inserted",
        "rows_missed",
        "target_rows",
    )


OVERLAPPING_POLLS_SQL = f"""
WITH seen AS (
    SELECT p.batch_no, cursor_before, u.batch_no = p.batch_no AS is_new, id, updated_at,
           coalesce(updated_at >= coalesce(cursor_before - INTERVAL 24 HOUR, '-infinity'), false)
               AS is_read
    FROM ({CURSOR_PER_POLL_SQL}) p JOIN trade_updates u ON u.batch_no <= p.batch_no
), first_read AS (
    SELECT *, min(batch_no) FILTER (is_read) OVER (PARTITION BY id, updated_at) AS first_poll
    FROM seen
)
SELECT *, (sum(rows_inserted) OVER (ORDER BY batch_no))::BIGINT AS target_rows
FROM (SELECT batch_no, cursor_before, count(*) FILTER (is_read) AS rows_read,
             count(DISTINCT (id, updated_at)) FILTER (first_poll = batch_no) AS rows_inserted,
             count(*) FILTER (is_new AND NOT is_read) AS rows_missed
      FROM first_read GROUP BY ALL)
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of trade updates into the target, then replay the first batch.

    The result matches the current source state, even with late or replayed batches.
    """
    trade, updates = read_tables(spark, data_dir, "trade", "trade_updates").values()
    target = Workspace(spark).table("trade")
    target.replace(trade)
    batches = PartitionedScratch(updates, F.col("batch_no"))
    for batch_no in batches.numbers + batches.numbers[:1]:
        merge.merge_versions(
            batches.read(batch_no).drop("batch_no"), target, TRADE_VERSIONING
        )
        target.tidy()
    return target.read().select(*TRADE_COLUMNS)


LATEST_TRADES_SQL = f"""
SELECT * FROM (SELECT {TRADE_SELECT_LIST}, is_deleted, extract_seq FROM trade_updates
               UNION ALL SELECT {TRADE_SELECT_LIST}, false, NULL FROM trade)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extract_seq DESC NULLS LAST) = 1
"""

MERGED_TRADES_SQL = (
    f"SELECT {TRADE_SELECT_LIST} FROM ({LATEST_TRADES_SQL}) WHERE NOT is_deleted"
)


def refresh_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to a date-partitioned trade table, and report row counts per date.

    Changes affect few partitions, so most of a large table does not need to be rewritten.
    """
    trade, updates = read_tables(spark, data_dir, "trade", "trade_updates").values()
    target = Workspace(spark).table("trade")
    ds = F.col("executed_at").cast("date")
    with target.change() as txn:
        txn.add_sliced(trade, ds)
    before_df = (
        target.read().groupBy(ds.alias("ds")).agg(F.count("*").alias("rows_before"))
    )
    rewritten_df = merge.refresh_partitions(updates, target, TRADE_VERSIONING, ds)
    after_df = (
        target.read().groupBy(ds.alias("ds")).agg(F.count("*").alias("rows_after"))
    )

    rewritten_df = rewritten_df.withColumn("ds", F.col("slice").cast("date"))
    count_cols = ["rows_before", "rows_removed", "rows_added", "rows_after"]
    report_df = (
        before_df.join(after_df, "ds", "full")
        .join(rewritten_df, "ds", "left")
        .fillna(0, count_cols)
    )
    return report_df.select(
        "ds", *count_cols, F.isnotnull("slice").alias("is_rewritten")
    )


CHANGES_PER_DATE_SQL = f"""
WITH winners AS ({LATEST_TRADES_SQL}), moves AS (
    SELECT t.executed_at, 1 AS was, (w.extract_seq IS NOT NULL)::INT AS removed, 0 AS added
    FROM trade t JOIN winners w USING (id)
    UNION ALL
    SELECT executed_at, 0, 0, 1 FROM winners WHERE extract_seq IS NOT NULL AND NOT is_deleted
)
SELECT executed_at::DATE AS ds, sum(was)::BIGINT AS rows_before,
       sum(removed)::BIGINT AS rows_removed, sum(added)::BIGINT AS rows_added,
       sum(was - removed + added)::BIGINT AS rows_after, sum(removed + added) > 0 AS is_rewritten
FROM moves GROUP BY ds
"""


def sync_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the earliest account snapshot to the latest, and report which step synced each row.

    Comparing keys detects the hard deletes and backdated inserts that a cursor misses.
    """
    runs = AccountRuns(spark, data_dir)
    target = Workspace(spark).table("account")
    target.replace(runs.at(runs.earliest).distinct())
    changed_df = incremental.sync_with_deletes(
        runs.at(runs.latest), target, ["id"], "updated_at"
    )
    return target.read().join(changed_df, "id", "left").fillna("kept", ["synced_by"])


SYNCED_ACCOUNTS_SQL = f"""
WITH old AS (
    SELECT DISTINCT {ACCOUNT_SELECT_LIST} FROM account_runs QUALIFY run_at = min(run_at) OVER ()
), new AS (
    SELECT DISTINCT {ACCOUNT_SELECT_LIST},
           CASE WHEN updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM old)
                THEN 'cursor' WHEN id NOT IN (SELECT id FROM old) THEN 'keys' END AS synced_by
    FROM account_runs QUALIFY run_at = max(run_at) OVER ()
)
SELECT * FROM new WHERE synced_by IS NOT NULL
UNION ALL SELECT *, 'kept' FROM old WHERE id IN (SELECT id FROM new WHERE synced_by IS NULL)
"""
