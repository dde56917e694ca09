"""Tests for streaming queries, with a restart and a micro-batch replay for every new input."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.types import StructType
from tableferry.operators.json_lines import JsonSink
from tableferry.operators.merge import Versioning
from tableferry.storage import Folder
from tableferry.streaming import feeds, ingest
from tableferry.streaming.runner import StreamConfig
from tests.support import to_multiset, session_settings, values

NOTIFICATION_SCHEMA = (
    "notice_id int, feed string, file_path string, event_name string, event_at timestamp_ntz,"
    " received_at timestamp_ntz"
)


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 9) + timedelta(hours=hour)


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Yield a function that appends input rows and runs a streaming query over them twice.

    The last checkpoint commit is deleted before the second run to force a micro-batch replay.
    """

    def run_with_replay(start_query, schema, rows, checkpoint="checkpoint"):
        frame(schema, rows).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        for attempt in range(2):
            if attempt:
                last_batch_id = max(
                    int(commit.name)
                    for commit in tmp_path.glob(f"{checkpoint}/commits/[0-9]*")
                )
                for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                    (tmp_path / checkpoint / "commits" / name).unlink()
            stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
            start_query(
                stream_df, StreamConfig(str(tmp_path / checkpoint))
            ).awaitTermination()

    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run_with_replay


def test_each_line_is_loaded_or_quarantined_exactly_once(deliver, open_table):
    def start_query(lines_df, config):
        sink = JsonSink(StructType.fromDDL("id int"), open_table(), open_table("bad"))
        return ingest.ingest_json_lines(lines_df, sink, config)

    # The truncated line is synthetic test data.
    first_batch = [("a", 1, '{"id":1}'), ("a", 2, '{"id"')]
    for rows in (first_batch * 2, [*first_batch, ("b", 1, '{"ID":1}')], first_batch):
        deliver(start_query, "file_path string, line_no int, raw_line string", rows)
    assert to_multiset(
        open_table().read().dropna().select("id", "_etl_source_file")
    ) == to_multiset([(1, "a"), (1, "b")])
    assert values(open_table("bad").read(), "reason") == ["malformed"]


def test_file_is_loaded_only_on_first_notification(deliver, frame, open_table):
    staged_lines = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("unannounced", 1)]

    def start_query(notifications_df, config):
        reader = ingest.make_table_reader(
            lambda: frame("file_path string, line_no int", staged_lines)
        )
        return ingest.ingest_on_notification(
            notifications_df, reader, open_table(), config
        )

    def notify(*events):
        deliver(start_query, "file_path string, event_name string", events)
        return values(open_table().read(), "_etl_source_file")

    assert notify(("b", "removed"), (None, "created"), ("empty", "created")) == []
    assert notify(("a", "created"), ("a", "created")) == ["a", "a"]
    staged_lines.append(("c", 1))
    assert notify(
        ("a", "created"), ("a", "removed"), ("b", "created"), ("c", "created")
    ) == list("aabc")


def test_notifications_load_only_files_inside_stage_folder(
    spark, deliver, tmp_path, open_table
):
    (tmp_path / "stage/feed").mkdir(parents=True)
    for name in ("stage/feed/a", "stage/feed/unannounced", "outside"):
        (tmp_path / name).write_text("first\nsecond\n")
    reader = ingest.make_folder_reader(Folder(spark, str(tmp_path / "stage")))
    for paths in (["absent", "feed", "../outside"], ["feed/a"]):
        deliver(
            lambda notifications_df, config: ingest.ingest_on_notification(
                notifications_df, reader, open_table(), config
            ),
            "file_path string, event_name string",
            [(path, "created") for path in paths],
        )
    loaded_df = open_table().read().drop("_etl_loaded_timestamp")
    assert to_multiset(loaded_df) == to_multiset(
        [(1, "first", "feed/a"), (2, "second", "feed/a")]
    )


def test_metrics_count_late_and_duplicate_notifications_by_event_hour(
    deliver, open_table
):
    def start_query(notifications_df, config):
        return feeds.track_notification_metrics(notifications_df, open_table(), config)

    deliver(
        start_query,
        NOTIFICATION_SCHEMA,
        2 * [(1, "f", "1", "created", timestamp_at_hour(2), timestamp_at_hour(2.25))],
    )
    deliver(
        start_query,
        NOTIFICATION_SCHEMA,
        [
            (2, "f", "b", "removed", timestamp_at_hour(3), timestamp_at_hour(2.5)),
            (3, "F", None, "created", timestamp_at_hour(999), timestamp_at_hour(999)),
        ],
    )
    deliver(
        start_query,
        NOTIFICATION_SCHEMA,
        [
            (1, "f", "1", "created", timestamp_at_hour(2), timestamp_at_hour(1_002)),
            (4, "f", "c", "created", timestamp_at_hour(2.99), timestamp_at_hour(3)),
        ],
    )
    assert to_multiset(open_table().read()) == to_multiset(
        [
            ("f", timestamp_at_hour(2), 4, 2, 2, 1, 3_600_000_000_000),
            ("f", timestamp_at_hour(3), 1, 1, 0, 0, -1_800_000_000),
            ("F", timestamp_at_hour(999), 1, 1, 0, 0, 0),
        ]
    )


def test_sessions_are_up_to_date_after_each_batch(deliver, open_table):
    def start_query(lines_df, config):
        return feeds.track_feed_sessions(
            lines_df, open_table(), open_table("activity"), config
        )

    def sessionize(lines):
        for feed in {line[2] for line in lines}:
            sorted_lines = sorted(
                (line for line in lines if line[2] == feed), key=lambda line: line[3]
            )
            boundaries = [
                n
                for n in range(1, len(sorted_lines))
                if sorted_lines[n][3] - sorted_lines[n - 1][3]
                > feeds.DEFAULT_SESSION_GAP
            ]
            for session in (
                sorted_lines[a:b]
                for a, b in pairwise([0, *boundaries, len(sorted_lines)])
            ):
                yield feed, session[0][3], session[-1][3], len(
                    {line[0] for line in session}
                ), len(session)

    rng, seen_lines = random.Random(6), set()
    lines = [
        (
            f"file-{rng.randrange(9)}",
            n,
            rng.choice("aabc"),
            timestamp_at_hour(1.5 * rng.randrange(90)),
        )
        for n in range(120)
    ]
    for _ in range(4):
        batch = rng.choices(lines, k=40)
        seen_lines.update(batch)
        deliver(
            start_query,
            "file_path string, line_no int, feed string, written_at timestamp_ntz",
            batch,
        )
        assert to_multiset(open_table().read()) == to_multiset(sessionize(seen_lines))


def test_late_line_at_exact_session_gap_merges_adjacent_sessions(deliver, open_table):
    def start_query(lines_df, config):
        return feeds.track_feed_sessions(
            lines_df, open_table(), open_table("activity"), config
        )

    schema = "file_path string, line_no int, feed string, written_at timestamp_ntz"
    deliver(
        start_query,
        schema,
        [
            ("a", 1, "feed", timestamp_at_hour(0)),
            ("a", 2, "feed", timestamp_at_hour(12)),
        ],
    )
    assert open_table().read().count() == 2
    deliver(start_query, schema, [("b", 1, "feed", timestamp_at_hour(6))])
    assert to_multiset(open_table().read()) == to_multiset(
        [("feed", timestamp_at_hour(0), timestamp_at_hour(12), 2, 3)]
    )


def test_new_batch_skips_activity_files_of_closed_sessions(
    deliver, open_table, monkeypatch
):
    activity_table = open_table("activity")
    scanned_files = set()

    def start_query(lines_df, config):
        return feeds.track_feed_sessions(lines_df, open_table(), activity_table, config)

    def read_and_track_files(*args):
        df = open_table("activity").read(*args)
        scanned_files.update(df.inputFiles())
        return df

    schema = "file_path string, line_no int, feed string, written_at timestamp_ntz"
    deliver(start_query, schema, [("a", 1, "feed", timestamp_at_hour(0))])
    closed_session_files = activity_table.read().inputFiles()
    monkeypatch.setattr(activity_table, "read", read_and_track_files)
    deliver(start_query, schema, [("b", 1, "feed", timestamp_at_hour(72))])
    assert scanned_files and scanned_files.isdisjoint(closed_session_files)
    assert values(open_table().read(), "first_written_at") == [
        timestamp_at_hour(0),
        timestamp_at_hour(72),
    ]
