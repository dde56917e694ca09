"""Test merges, incremental loads and history against plain Python on random and edge-case rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tableferry import TableName
from tableferry.errors import FerryError
from tableferry.operators import history, incremental, merge
from tableferry.operators.incremental import ExtractResult
from tableferry.operators.joins import lookup_join
from tests.support import to_multiset, inject_row_failure, session_settings, values

VERSIONING = merge.Versioning(["id"], ["at", "seq"])
VERSION_SCHEMA = "id int, at int, seq int, v string, is_deleted boolean"
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 8) + timedelta(hours=hours)


@pytest.mark.parametrize("keep_deleted", [False, True])
@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 0, 1)])
def test_merge_keeps_latest_version_per_key_after_each_batch(
    frame, open_table, order, keep_deleted
):
    rng = random.Random(2)
    keys, times = [None, *range(25)], [None, 1, 2, 3]
    rows = [
        (
            rng.choice(keys),
            rng.choice(times),
            seq,
            rng.choice([None, "x"]),
            seq % 3 == 0,
        )
        for seq in range(90)
    ]
    seen = []
    for batch_index in order:
        seen += rows[batch_index * 30 :][:30]
        batch = frame(VERSION_SCHEMA, 2 * seen[-30:])
        merge.merge_versions(batch, open_table(), VERSIONING, keep_deleted)
        latest_by_key = {
            row[0]: row for row in sorted(seen, key=lambda row: (row[1] or 0, row[2]))
        }
        active_rows = [row[:4] for row in latest_by_key.values() if not row[4]]
        assert to_multiset(open_table().read()) == to_multiset(
            latest_by_key.values() if keep_deleted else active_rows
        )


def test_merge_rewrites_only_files_with_changed_rows(frame, target):
    for key in (1, 2, 3):
        target.append(frame("id int, at int, v string", [(key, 5, "old")]))
    original_files = set(target.read().inputFiles())
    rows = [(1, 5, 0, "tie", False), (2, 4, 1, "stale", True), (9, 1, 2, "", True)]

    merge.merge_versions(frame(VERSION_SCHEMA, rows), target, VERSIONING)
    merged_snapshot = target.current()
    assert len(original_files & set(target.read().inputFiles())) == 2
    assert values(target.read(), "v") == ["old", "old", "tie"]
    target.tidy()
    merge.merge_versions(frame(VERSION_SCHEMA, rows), target, VERSIONING)
    assert target.current() == merged_snapshot


def test_single_row_merge_is_immediately_visible_in_sql_views(spark, frame, warehouse):
    target = warehouse.table(TableName("app", "merged"))
    target.replace(
        spark.range(200_000).selectExpr("int(id)", "0 AS at", "md5(string(id)) AS v")
    )
    batches = {(1, 1, 0, "new", False): 200_000, (2, 2, 1, "", True): 199_999}
    for row, expected_count in (batches | {(2, 1, 2, "new", False): 199_999}).items():
        merge.merge_versions(frame(VERSION_SCHEMA, [row]), target, VERSIONING)
        warehouse.create_views()
        counts = spark.sql("SELECT count(*), count_if(v = 'new') FROM app_merged")
        assert counts.first() == (expected_count, 1)


def test_merge_rejects_partitioned_table(frame, target):
    with target.change() as transaction:
        transaction.add_sliced(
            frame(VERSION_SCHEMA, [(1, 1, 1, "a", False)]), F.col("v")
        )
    with pytest.raises(FerryError, match="stored in slices"):
        merge.merge_versions(
            frame(VERSION_SCHEMA, [(1, 2, 2, "a", False)]), target, VERSIONING
        )
    assert target.current().number == 1


def test_refresh_rewrites_only_affected_partitions(frame, target):
    existing_rows = [(1, 5, "a"), (2, 5, "b"), (3, 5, "b"), (4, 5, "c"), (5, 5, None)]
    with target.change() as transaction:
        transaction.add_sliced(
            frame("id int, at int, v string", existing_rows), F.col("v")
        )
    unaffected_files = target.read_slices(["c"]).inputFiles()
    updates = [
        (1, 6, 0, "d", False),
        (2, 5, 1, "x", True),
        (4, None, 2, "c", False),
        (5, 6, 3, "d", False),
    ]
    report = merge.refresh_partitions(
        frame(VERSION_SCHEMA, updates), target, VERSIONING, F.col("v")
    )
    assert to_multiset(report) == to_multiset(
        [("a", 1, 0), ("b", 1, 0), ("d", 0, 2), (None, 1, 0)]
    )
    assert to_multiset(target.read()) == to_multiset(
        [(1, 6, "d"), (3, 5, "b"), (4, 5, "c"), (5, 6, "d")]
    )
    assert set(target.current().slices()) == {"b", "c", "d"}
    assert target.read_slices(["c"]).inputFiles() == unaffected_files


def test_cursor_advances_only_after_successful_append(frame, open_table):
    def poll(source_df):
        return incremental.append_after_cursor(source_df, open_table(), "at")

    initial_rows = [
        (1, timestamp_at_hour(26.5)),
        (1, timestamp_at_hour(26.5)),
        (2, None),
    ]
    updated_df = frame(
        "id int, at timestamp_ntz",
        [*initial_rows, (3, timestamp_at_hour(26.5)), (4, timestamp_at_hour(27))],
    )
    assert poll(frame("id int, at timestamp_ntz", initial_rows[2:])) == ExtractResult(
        None, 0, 0
    )
    assert poll(frame("id int, at timestamp_ntz", initial_rows)) == ExtractResult(
        None, 2, 2
    )
    with pytest.raises(Exception, match="the source went away"):
        poll(inject_row_failure(updated_df, "id = 4"))
    assert poll(updated_df) == ExtractResult("2025-03-09 02:30:00", 1, 1)
    assert poll(updated_df) == ExtractResult("2025-03-09 03:00:00", 0, 0)
    assert values(open_table().read(), "id") == [1, 1, 4]


def test_cursor_reflects_rows_written_by_other_jobs(frame, target):
    incremental.append_after_cursor(frame("n bigint", [1]), target, "n")
    target.append(frame("n bigint", [5]))
    assert incremental.append_after_cursor(
        frame("n bigint", [4, 6]), target, "n"
    ) == ExtractResult("5", 1, 1)


def test_lookback_inserts_late_arriving_rows_once(frame, open_table):
    def poll(rows):
        source = frame("id int, at timestamp_ntz, seq int", rows)
        return incremental.insert_with_lookback(
            source, open_table(), ["id"], "at", "seq", timedelta(hours=24)
        )

    initial_rows = [
        (1, timestamp_at_hour(30), 1),
        (1, timestamp_at_hour(30), 2),
        (2, None, 3),
    ]
    updated_rows = [
        *initial_rows,
        (1, timestamp_at_hour(30), 4),
        (3, timestamp_at_hour(6), 5),
        (4, timestamp_at_hour(5.99), 6),
    ]
    assert poll([]) == ExtractResult(None, 0, 0)
    assert poll(initial_rows) == ExtractResult(None, 2, 1)
    assert poll(updated_rows) == ExtractResult("2025-03-09 06:00:00", 4, 1)
    assert poll(updated_rows) == ExtractResult("2025-03-09 06:00:00", 4, 0)
    assert poll(updated_rows[-1:]) == ExtractResult("2025-03-09 06:00:00", 0, 0)
    assert values(open_table().read(), "seq") == [2, 5]


def test_sync_detects_deletes_and_backdated_inserts(frame, target):
    schema = "id int, at int, v string"
    target.replace(frame(schema, [(1, 5, "old"), (2, 1, "old"), (3, 1, "old")]))
    source = frame(
        schema,
        2 * [(1, 5, "unnoticed"), (2, 6, "new"), (4, None, "new"), (5, 9, "new")],
    )
    changes_df = incremental.sync_with_deletes(source, target, ["id"], "at")
    assert to_multiset(changes_df) == to_multiset(
        [(2, "cursor"), (3, "deleted"), (4, "keys"), (5, "cursor")]
    )
    assert to_multiset(target.read()) == to_multiset(
        [(1, 5, "old"), (2, 6, "new"), (4, None, "new"), (5, 9, "new")]
    )
    assert target.current().number == 2


RUN_TIMESTAMPS = [timestamp_at_hour(n) for n in (0, 26.5, 30, 200, 201, 2_000)]
RUN_SCHEMA = "id int, a string, b int, run_at timestamp_ntz"


@pytest.fixture(scope="module")
def states():
    """Return each run's rows by key, including deleted and reinserted keys and reverted values."""
    rng = random.Random(4)
    choices = [("x", 1)] * 4 + [("X", 1), ("x ", None), (None, None)]
    return {
        run: {k: rng.choice(choices) for k in range(40) if rng.random() < 0.8}
        for run in RUN_TIMESTAMPS
    }


@pytest.fixture
def runs(frame, states):
    rows = [
        (key, *row, run) for run, state in states.items() for key, row in state.items()
    ]
    return frame(RUN_SCHEMA, rows + rows[::3])


def test_snapshot_diff_reports_changes_between_consecutive_runs(states, runs):
    expected = []
    for previous_run, run in pairwise(RUN_TIMESTAMPS):
        before, after = states[previous_run], states[run]
        expected += [(run, k, *after[k], "insert", []) for k in after.keys() - before]
        expected += [(run, k, *before[k], "delete", []) for k in before.keys() - after]
        for key in before.keys() & after:
            if changed_columns := [
                name
                for name, old, new in zip("ab", before[key], after[key])
                if old != new
            ]:
                expected.append((run, key, *after[key], "update", changed_columns))
    assert to_multiset(history.diff_snapshots(runs, ["id"])) == to_multiset(expected)


def test_current_state_flags_keys_missing_from_latest_run(states, runs):
    next_run = dict(pairwise([*RUN_TIMESTAMPS, None]))
    expected = []
    for key in {key for state in states.values() for key in state}:
        runs_with_key = [run for run in RUN_TIMESTAMPS if key in states[run]]
        deleted_at = next_run[runs_with_key[-1]]
        expected.append(
            (
                key,
                *states[runs_with_key[-1]][key],
                runs_with_key[0],
                runs_with_key[-1],
                len(runs_with_key),
                bool(deleted_at),
                deleted_at,
            )
        )
    assert to_multiset(history.get_current_state(runs, ["id"])) == to_multiset(expected)


@pytest.mark.parametrize(
    "arrivals",
    [
        ["012345"],
        ["0", "12", "3", "3", "45"],
        ["15", "3", "0", "024"],
        ["0134", "5", "2"],
    ],
)
def test_history_is_independent_of_arrival_order_and_batching(
    states, runs, open_table, arrivals
):
    for batch in arrivals:
        batch_timestamps = [str(RUN_TIMESTAMPS[int(run_index)]) for run_index in batch]
        history.merge_history(
            runs.where(F.col("run_at").cast("string").isin(batch_timestamps)),
            open_table(),
            ["id"],
        )

    versions = defaultdict(list)
    for key in range(40):
        for row, group in groupby(
            pairwise([*RUN_TIMESTAMPS, None]), lambda period: states[period[0]].get(key)
        ):
            periods = list(group)
            if row:
                versions[key].append(
                    (key, *row, len(versions[key]) + 1, periods[0][0], periods[-1][1])
                )
    assert to_multiset(open_table().read()) == to_multiset(
        row for rows in versions.values() for row in rows
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_as_of_join_returns_state_at_event_time(spark, frame, states, runs, settings):
    times = [
        None,
        timestamp_at_hour(-1),
        *RUN_TIMESTAMPS,
        *(run - datetime.resolution for run in RUN_TIMESTAMPS),
        timestamp_at_hour(99),
        datetime.max,
    ]
    facts = [(key, time) for key in (None, 0, 0, 1, 2, 3, 77) for time in times]
    expected = []
    for key, time in facts:
        run = max((run for run in RUN_TIMESTAMPS if time and run <= time), default=None)
        row = states.get(run, {}).get(key)
        expected.append((key, time, run, row is not None, *(row or (None, None))))
    with session_settings(spark, settings):
        joined = history.as_of_join(
            frame("id int, t timestamp_ntz", facts), runs, ["id"], "t"
        )
        assert to_multiset(
            joined.select("id", "t", "run_at", "is_found", "a", "b")
        ) == to_multiset(expected)


def test_empty_input_produces_no_history(frame, target):
    empty_df = frame(RUN_SCHEMA)
    assert history.merge_history(empty_df, target, ["id"]) == []
    for df in (
        history.diff_snapshots(empty_df, ["id"]),
        history.get_current_state(empty_df, ["id"]),
        target.read(),
    ):
        assert df.count() == 0
    joined = history.as_of_join(
        frame("id int, t date", [(1, date.max)]), empty_df, ["id"], "t"
    )
    assert to_multiset(joined.select("run_at", "is_found")) == to_multiset(
        [(None, False)]
    )


def test_audit_compares_each_run_with_previous_run(frame):
    rows = [
        (1, "", None, timestamp_at_hour(27) + timedelta(seconds=0.9)),
        (1, "", 3, timestamp_at_hour(25)),
        (1, "", 3, timestamp_at_hour(25)),
        (2, "", 4, timestamp_at_hour(25)),
    ]
    assert to_multiset(
        history.audit_runs(frame(RUN_SCHEMA, rows), ["id"], "b")
    ) == to_multiset(
        [
            (timestamp_at_hour(25), 3, 2, 1, None, None, 4),
            (rows[0][3], 1, 1, 0, -1, 7_200, None),
        ]
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    join_key = (
        F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    facts_df = spark.range(0, 64_000, 1, 64).select(join_key)
    lookup_df = spark.range(64_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        rows = (
            lookup_join(facts_df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(rows) == 64_000 and all(
        row.value == (row.key and -row.key) for row in rows
    )
    assert max(to_multiset((row.task,) for row in rows).values()) < 64_000 / 4
