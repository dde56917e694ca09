"""Sample jobs over ``account_runs``, which holds one full snapshot of the accounts per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import literal
from tableferry.operators import history, reconcile, sketches
from tableferry.queries.fragments import RUN_CALENDAR_SQL
from tableferry.queries.sample import (
    ACCOUNT_COLUMNS,
    ACCOUNT_SELECT_LIST,
    AccountRuns,
    Workspace,
    read_table,
    read_tables,
)

_ACCOUNT_STATES_SQL = f"""
SELECT DISTINCT id, struct_pack({ACCOUNT_SELECT_LIST}) AS account, run_at, run_no, previous_run, next_run
FROM account_runs JOIN ({RUN_CALENDAR_SQL}) USING (run_at)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts inserted, updated or deleted in each run.

    This provides a change data capture (CDC) feed for a source that only offers full snapshots.
    """
    return history.diff_snapshots(read_table(spark, data_dir, "account_runs"), ["id"])


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(a.account.{name} IS DISTINCT FROM b.account.{name}, '{name}', NULL)"
    for name in ACCOUNT_COLUMNS
)

ACCOUNT_CHANGES_SQL = f"""
WITH states AS ({_ACCOUNT_STATES_SQL})
SELECT coalesce(b.run_at, a.next_run) AS run_at, unnest(coalesce(b.account, a.account)),
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       if(a.id = b.id, list_sort(list_distinct([{_CHANGED_COLUMNS_SQL}])), []) AS changed_columns
FROM (FROM states WHERE next_run IS NOT NULL) a
FULL JOIN (FROM states WHERE previous_run IS NOT NULL) b ON a.id = b.id AND a.next_run = b.run_at
WHERE a.account IS DISTINCT FROM b.account
"""


def snapshot_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest record for each account, soft-deleting those removed from the source.

    Most consumers need one row per account rather than one per account and run.
    """
    target = Workspace(spark).table("account_current")
    target.replace(
        history.get_current_state(read_table(spark, data_dir, "account_runs"), ["id"])
    )
    return target.read()


CURRENT_ACCOUNTS_SQL = f"""
SELECT unnest(account), first_run_at, run_at AS last_run_at, run_count,
       next_run IS NOT NULL AS is_deleted, next_run AS deleted_at
FROM (SELECT *, min(run_at) OVER same AS first_run_at, count(*) OVER same AS run_count
      FROM ({_ACCOUNT_STATES_SQL}) WINDOW same AS (PARTITION BY id) QUALIFY run_at = max(run_at) OVER same)
"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 account history from the earlier runs, then merge in the latest run.

    One row per version holds the same information as the full snapshots, in far fewer rows.
    """
    runs = AccountRuns(spark, data_dir)
    target = Workspace(spark).table("account_history")
    history.merge_history(
        runs.rows.where(F.col("run_at") < literal(runs.latest)), target, ["id"]
    )
    history.merge_history(runs.rows, target, ["id"])
    return target.read()


ACCOUNT_VERSIONS_SQL = f"""
WITH stretches AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY account ORDER BY run_no) AS stretch
    FROM ({_ACCOUNT_STATES_SQL})
)
SELECT unnest(account), row_number() OVER (PARTITION BY id ORDER BY valid_from)::INT AS version_no,
       valid_from, valid_to
FROM (SELECT id, account, min(run_at) AS valid_from, last(next_run ORDER BY run_at) AS valid_to
      FROM stretches GROUP BY id, account, stretch)
"""


def snapshot_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its account in the latest snapshot as of the trade's execution time.

    Joining on the account ID alone would duplicate each trade once per run.
    """
    trade_df, runs_df = read_tables(spark, data_dir, "trade", "account_runs").values()
    trade_keys_df = trade_df.select(
        F.col("id").alias("trade_id"), "account_id", "executed_at"
    )
    state_columns = ["status", "tier", "balance"]
    accounts_df = runs_df.select(
        F.col("id").alias("account_id"), "run_at", *state_columns
    )
    joined_df = history.as_of_join(
        trade_keys_df, accounts_df, ["account_id"], "executed_at"
    )
    return joined_df.select(
        *trade_keys_df.columns,
        "run_at",
        F.col("is_found").alias("account_found"),
        *state_columns,
    )


TRADES_WITH_ACCOUNT_STATE_SQL = f"""
SELECT t.id AS trade_id, account_id, executed_at, r.run_at, a.id IS NOT NULL AS account_found,
       status, tier, balance
FROM trade t
ASOF LEFT JOIN ({RUN_CALENDAR_SQL}) r ON executed_at >= r.run_at
LEFT JOIN (SELECT DISTINCT * FROM account_runs) a ON a.id = account_id AND a.run_at = r.run_at
"""


def range_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key ranges in which the latest account snapshot differs from the previous one.

    Only those ranges need to be copied again.
    """
    runs = AccountRuns(spark, data_dir)
    previous_run_at = runs.before_latest
    return reconcile.diff_key_ranges(
        runs.at(runs.latest), runs.at(previous_run_at), "id"
    )


DIFFERING_RANGES_SQL = f"""
WITH states AS (SELECT *, max(run_no) OVER () - run_no AS age FROM ({_ACCOUNT_STATES_SQL})), compared AS (
    SELECT id, s.account AS source, r.account AS replica,
           unnest([65536, 4096, 256, 16]) AS range_width
    FROM (FROM states WHERE age = 0) s FULL JOIN (FROM states WHERE age = 1) r USING (id)
)
SELECT range_width, id >> log2(range_width)::INT AS range_no,
       count(source) AS source_ids, count(replica) AS replica_ids
FROM compared GROUP BY ALL HAVING bool_or(source IS DISTINCT FROM replica)
"""


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a replica with the previous account snapshot, then resync the key ranges that differ.

    The replica ends up matching the latest snapshot without a full reload.
    """
    runs = AccountRuns(spark, data_dir)
    replica = Workspace(spark).table("account")
    replica.replace(runs.at(runs.before_latest).distinct())
    reconcile.repair_ranges(runs.at(runs.latest).distinct(), replica, "id", width=16)
    return replica.read()


DISTINCT_LATEST_ACCOUNTS_SQL = f"""
SELECT DISTINCT {ACCOUNT_SELECT_LIST} FROM account_runs QUALIFY run_at = max(run_at) OVER ()
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, duplicates, growth, run interval and freshness of each account run.

    Comparing adjacent runs reveals incomplete, duplicated, late or stale loads.
    """
    return history.audit_runs(
        read_table(spark, data_dir, "account_runs"), ["id"], "updated_at"
    )


RUN_STATISTICS_SQL = """
SELECT run_at, row_count, id_count, row_count - id_count AS repeated_rows,
       id_count - lag(id_count) OVER in_order AS id_change,
       (epoch_us(run_at) - epoch_us(lag(run_at) OVER in_order)) // 1000000
           AS seconds_since_previous,
       newest_update
FROM (SELECT run_at, count(*) AS row_count, count(DISTINCT id) AS id_count,
             max(updated_at) AS newest_update FROM account_runs GROUP BY run_at)
WINDOW in_order AS (ORDER BY run_at)
"""


def estimate_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row overlap between each pair of account runs.

    High overlap favours an incremental merge, while low overlap favours a full reload.
    """
    return sketches.estimate_run_overlap(read_table(spark, data_dir, "account_runs"))
