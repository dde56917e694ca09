"""Streaming metrics for the feeds that write to the stage. Late rows are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import explode_records
from tableferry.functions.convert import micros_between, ntz_to_micros, micros_to_ntz
from tableferry.operators.joins import lookup_join
from tableferry.operators.json_lines import LINE_KEY
from tableferry.operators.merge import replace_rows, upsert
from tableferry.operators.reconcile import is_file_created_event
from tableferry.scratch import ScratchScope
from tableferry.sinks.table import Table
from tableferry.streaming.changes import KEPT_VERSIONS
from tableferry.streaming.dedup import deduplicate_stream
from tableferry.streaming.runner import StreamConfig

DEFAULT_LATE_THRESHOLD = timedelta(minutes=15)
DEFAULT_SESSION_GAP = timedelta(hours=6)

_MICROSECOND = timedelta(microseconds=1)


def _window_start(timestamp: Column, duration: timedelta) -> Column:
    micros = ntz_to_micros(timestamp)
    return micros_to_ntz(micros - F.pmod(micros, F.lit(duration // _MICROSECOND)))


def track_notification_metrics(
    notifications: DataFrame,
    metrics: Table,
    config: StreamConfig,
    late_threshold: timedelta = DEFAULT_LATE_THRESHOLD,
) -> StreamingQuery:
    """Maintain delivery, notification, new-file and delay metrics per feed and event-time hour.

    Streaming aggregations do not support distinct counts, so notification IDs and file paths are
    deduplicated before counting. Each micro-batch upserts only the hours that changed.
    """
    keys = ["feed", "hour_start"]
    hourly = notifications.withColumn(
        "hour_start", _window_start(F.col("event_at"), timedelta(hours=1))
    )
    delay = micros_between(F.col("event_at"), F.col("received_at"))
    deliveries = hourly.select(
        *keys, F.lit("delivery").alias("kind"), delay.alias("delay")
    )
    exploded_ids = explode_records(
        [
            {"kind": "notice", "name": F.col("notice_id").cast("string")},
            {
                "kind": "file",
                "name": F.when(is_file_created_event(), F.col("file_path")),
            },
        ]
    )
    ids = hourly.select(*keys, exploded_ids).where(F.isnotnull("name"))
    distinct_ids = deduplicate_stream(ids, ids.columns)

    kind = F.col("kind")
    totals = (
        deliveries.unionByName(distinct_ids, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(kind == "delivery").alias("deliveries"),
            F.count_if(kind == "notice").alias("notices"),
            F.count_if(kind == "file").alias("files_created"),
            F.count_if(F.col("delay") > late_threshold // _MICROSECOND).alias(
                "late_deliveries"
            ),
            F.max("delay").alias("max_delay_micros"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_label: str) -> None:
        upsert(batch_df, metrics, keys)
        metrics.tidy(KEPT_VERSIONS)

    return config.start(totals, write_batch, output_mode="update")


def track_feed_sessions(
    lines: DataFrame,
    sessions: Table,
    activity: Table,
    config: StreamConfig,
    gap: timedelta = DEFAULT_SESSION_GAP,
) -> StreamingQuery:
    """Maintain delivery sessions per feed; inactivity longer than ``gap`` ends a session.

    New lines are pre-aggregated into ``activity`` by file and tumbling window of length ``gap``,
    since a session boundary cannot fall within such a window. Each micro-batch then recomputes the
    sessions its lines could affect, so a late file can extend a session or merge two, depending on
    its event time. ``activity`` is partitioned by day, and partitions older than the affected
    sessions are pruned from the read.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        spans = batch_df.groupBy(
            "feed", _window_start(F.col("written_at"), gap).alias("period"), "file_path"
        ).agg(
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            F.count("*").alias("line_count"),
        )
        with ScratchScope(activity.spark) as scratch:
            spans = scratch.keep(spans)
            with activity.change() as txn:
                if txn.notes.get("batch") != batch_label:
                    txn.notes["batch"] = batch_label
                    txn.add_sliced(spans, F.col("first_written_at").cast("date"))
            _refresh_sessions(sessions, activity, spans, gap)
        sessions.tidy(KEPT_VERSIONS)

    projected = lines.select(*LINE_KEY, "feed", "written_at")
    return config.start(deduplicate_stream(projected, LINE_KEY), write_batch)


def _refresh_sessions(
    sessions: Table, activity: Table, new_spans: DataFrame, gap: timedelta
) -> None:
    with sessions.change() as txn, ScratchScope(sessions.spark) as scratch:
        if not txn.paths:
            txn.add(_sessionize(activity.read(), gap))
            return
        start = F.col("first_written_at")
        batch_starts = new_spans.groupBy("feed").agg(F.min(start).alias("since"))
        batch_starts = scratch.keep(batch_starts)
        is_affected = F.col("last_written_at") >= F.col("since") - F.lit(gap)
        existing_sessions = lookup_join(
            txn.read(with_file=True), batch_starts, ["feed"]
        )
        affected_sessions = scratch.keep(existing_sessions.where(is_affected))

        cutoffs = batch_starts.union(affected_sessions.select("feed", start)).groupBy(
            "feed"
        )
        cutoffs = scratch.keep(cutoffs.agg(F.min("since").alias("since")))
        first_day = cutoffs.agg(F.min("since").cast("date").cast("string")).first()[0]
        days = [
            day for day in activity.current().slices() if first_day and day >= first_day
        ]
        spans = lookup_join(activity.read_slices(days), cutoffs, ["feed"])
        recomputed = _sessionize(spans.where(start >= F.col("since")), gap)
        replace_rows(txn, affected_sessions, recomputed, ["feed", "first_written_at"])


def _sessionize(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Group spans into sessions, windowing over one row per feed and period to limit skew."""
    bounds = [
        F.min("first_written_at").alias("first_written_at"),
        F.max("last_written_at").alias("last_written_at"),
    ]
    feed_window = Window.partitionBy("feed").orderBy("period")
    idle_time = F.col("first_written_at") - F.lag("last_written_at").over(feed_window)
    periods = (
        spans.groupBy("feed", "period")
        .agg(*bounds)
        .withColumn("follows_pause", idle_time > F.lit(gap))
        .select(
            "feed",
            "period",
            F.count_if("follows_pause").over(feed_window).alias("session_no"),
        )
    )
    return (
        spans.join(periods, ["feed", "period"])
        .groupBy("feed", "session_no")
        .agg(
            *bounds,
            F.count_distinct("file_path").alias("file_count"),
            F.sum("line_count").alias("line_count"),
        )
        .drop("session_no")
    )
