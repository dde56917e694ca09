"""Streaming jobs that replay a stored table as their source and restart halfway through."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.convert import ntz_to_micros
from tableferry.functions.lineage import SOURCE_FILE
from tableferry.operators.json_lines import JsonSink
from tableferry.queries.fragments import PARSED_QUOTES_SQL
from tableferry.queries.replay import Replay
from tableferry.queries.sample import (
    QUOTE_SCHEMA,
    TRADE_COLUMNS,
    TRADE_SELECT_LIST,
    TRADE_VERSIONING,
    Workspace,
    read_table,
)
from tableferry.sinks.table import Table
from tableferry.streaming import changes, feeds, ingest
from tableferry.streaming.runner import StreamConfig

VERSION_COLUMNS = [*TRADE_COLUMNS, "is_deleted"]


def _replay_trade_updates(workspace: Workspace, data_dir: str) -> Replay:
    return Replay(
        workspace,
        read_table(workspace.spark, data_dir, "trade_updates"),
        F.col("batch_no"),
    )


def _lines(workspace: Workspace, data_dir: str) -> Replay:
    lines_df = read_table(workspace.spark, data_dir, "quote_lines")
    return Replay(workspace, lines_df, ntz_to_micros(F.col("written_at")))


def _replay_notifications(workspace: Workspace, data_dir: str) -> Replay:
    notifications_df = read_table(workspace.spark, data_dir, "stage_notices")
    return Replay(workspace, notifications_df, ntz_to_micros(F.col("received_at")))


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines from the quote feeds into a typed table as they arrive.

    Files may be delivered twice, so lines are deduplicated by file path and line number.
    """
    workspace = Workspace(spark)
    sink = JsonSink(
        QUOTE_SCHEMA, workspace.table("quote"), workspace.table("quote_quarantine")
    )
    _lines(workspace, data_dir).through(
        lambda df, config: ingest.ingest_json_lines(df, sink, config)
    )
    return sink.target.read().select(*QUOTE_SCHEMA.names, SOURCE_FILE, "line_no")


ACCEPTED_QUOTES_SQL = f"""
SELECT quote_id, symbol, bid, ask, quoted_at, file_path AS _etl_source_file, line_no
FROM ({PARSED_QUOTES_SQL}) WHERE reason IS NULL
"""


def stream_notified_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each quote file when its first file-created notification arrives.

    Notifications avoid listing the stage, but may be duplicated or arrive out of order.
    """
    workspace = Workspace(spark)
    target = workspace.table("quote_line")
    stage_reader = ingest.make_bucketed_reader(
        read_table(spark, data_dir, "quote_lines")
    )
    _replay_notifications(workspace, data_dir).through(
        lambda df, config: ingest.ingest_on_notification(
            df, stage_reader, target, config
        )
    )
    return target.read().select(SOURCE_FILE, "line_no", "feed", "raw_line")


NOTIFIED_LINES_SQL = """
SELECT DISTINCT file_path AS _etl_source_file, line_no, feed, raw_line FROM quote_lines
WHERE file_path IN (SELECT file_path FROM stage_notices WHERE event_name = 'created')
"""


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each updated trade into a mirror table.

    Deleted trades are kept as tombstones so that an older version cannot reinsert them.
    """
    workspace = Workspace(spark)
    mirror = workspace.table("trade_mirror")
    _replay_trade_updates(workspace, data_dir).through(
        lambda df, config: changes.mirror_versions(df, mirror, TRADE_VERSIONING, config)
    )
    return mirror.read().select(*VERSION_COLUMNS, "extract_seq")


LATEST_VERSIONS_SQL = f"""
SELECT {TRADE_SELECT_LIST}, is_deleted, extract_seq FROM trade_updates
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extract_seq DESC) = 1
"""


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each trade version once, dropping duplicates caused by overlapping polls.

    The resulting change table needs no further deduplication downstream.
    """
    workspace = Workspace(spark)
    target = workspace.table("trade_change")
    _replay_trade_updates(workspace, data_dir).through(
        lambda df, config: changes.append_distinct(
            df.select(*VERSION_COLUMNS), target, config
        )
    )
    return target.read()


DISTINCT_VERSIONS_SQL = (
    f"SELECT DISTINCT {TRADE_SELECT_LIST}, is_deleted FROM trade_updates"
)


def _split_by_lateness(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    workspace = Workspace(spark)
    target = workspace.table("trade_change")
    late_table = workspace.table("trade_change_late")

    def start_query(df: DataFrame, config: StreamConfig) -> StreamingQuery:
        versions_df = df.select(*VERSION_COLUMNS)
        watermark_delay = timedelta(hours=24)
        return changes.append_within_delay(
            versions_df,
            VERSION_COLUMNS,
            "updated_at",
            watermark_delay,
            target,
            late_table,
            config,
        )

    _replay_trade_updates(workspace, data_dir).through(start_query)
    return target, late_table


def stream_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade versions with a 24-hour watermark, then backfill the late rows.

    The target ends up with every version exactly once, as if there had been no watermark.
    """
    target, late_table = _split_by_lateness(spark, data_dir)
    changes.repair_late_rows(target, late_table, VERSION_COLUMNS, "updated_at")
    return target.read()


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade versions with a 24-hour watermark and tag rows with their ``destination``.

    Deduplication state must stay bounded, so rows too late to check are saved for backfill.
    Both on-time and late rows are returned.
    """
    target, late_table = _split_by_lateness(spark, data_dir)
    on_time_df = target.read().withColumn("destination", F.lit("target"))
    return on_time_df.unionByName(
        late_table.read().withColumn("destination", F.lit("late"))
    )


VERSIONS_BY_LATENESS_SQL = f"""
WITH halves AS (
    SELECT *, batch_no <= min(batch_no) OVER () / 2 + max(batch_no) OVER () / 2 AS is_early
    FROM trade_updates
), judged AS (
    SELECT {TRADE_SELECT_LIST}, is_deleted, updated_at IS NULL OR NOT is_early
           AND updated_at < max(updated_at) FILTER (is_early) OVER () - INTERVAL 24 HOUR AS is_late
    FROM halves
)
SELECT DISTINCT * EXCLUDE (is_late), 'target' AS destination FROM judged WHERE is_late IS NOT true
UNION ALL SELECT * EXCLUDE (is_late), 'late' FROM judged WHERE is_late
"""


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly storage notification counts and delivery delays for each feed.

    These metrics reveal a lagging or duplicating feed before missing data is noticed downstream.
    """
    workspace = Workspace(spark)
    metrics_table = workspace.table("ingest_metrics")
    _replay_notifications(workspace, data_dir).through(
        lambda df, config: feeds.track_notification_metrics(df, metrics_table, config)
    )
    return metrics_table.read()


NOTIFICATIONS_PER_HOUR_SQL = """
SELECT feed, date_trunc('hour', event_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT notice_id) AS notices,
       count(DISTINCT file_path) FILTER (event_name = 'created') AS files_created,
       count(*) FILTER (received_at > event_at + INTERVAL 15 MINUTE) AS late_deliveries,
       max(epoch_us(received_at) - epoch_us(event_at)) AS max_delay_micros
FROM stage_notices GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each quote feed's deliveries, starting a new session after a gap over six hours.

    The gaps between a feed's sessions are its outages.
    """
    workspace = Workspace(spark)
    sessions = workspace.table("feed_session")
    activity = workspace.table("feed_activity")
    _lines(workspace, data_dir).through(
        lambda df, config: feeds.track_feed_sessions(df, sessions, activity, config)
    )
    return sessions.read()


FEED_SESSIONS_SQL = """
WITH lines AS (
    SELECT *, written_at > lag(written_at) OVER in_order + INTERVAL 6 HOUR AS follows_pause
    FROM (SELECT DISTINCT file_path, line_no, feed, written_at FROM quote_lines)
    WINDOW in_order AS (PARTITION BY feed ORDER BY written_at)
)
SELECT feed, min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       count(DISTINCT file_path) AS file_count, count(*) AS line_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY feed ORDER BY written_at)
                    AS session
      FROM lines)
GROUP BY feed, session
"""
