"""Tests for writing and reading run snapshots and daily snapshots."""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry import Stage, TableName
from tableferry.errors import ConcurrentWriteError, SchemaMismatchError
from tableferry.functions.lineage import run_folder, run_started_at
from tableferry.operators.ordering import sort_by_first_column
from tableferry.scratch import materialize
from tableferry.sinks import snapshots
from tableferry.sources.stage import run_id_at, scan_stage
from tests.support import (
    to_multiset,
    inject_row_failure,
    inject_transient_task_failure,
    session_settings,
    values,
)

PEOPLE_TABLE = TableName("hr", "people")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_run_ids_are_utc_and_sort_chronologically():
    noon = datetime(2025, 7, 1, 12, tzinfo=UTC)
    assert run_id_at(noon.astimezone(timezone(timedelta(hours=2)))) == "20250701_120000"
    run_ids = [run_id_at(noon + timedelta(seconds=s)) for s in (0, 1, 60, 86_400)]
    assert run_ids == sorted(set(run_ids))
    assert run_id_at(noon + timedelta(seconds=0.9)) == "20250701_120000"


@pytest.mark.parametrize("rows", [0, 10, 11, 25])
def test_files_and_row_groups_respect_row_limit(spark, tmp_path, rows):
    assert (
        snapshots.write_capped_parquet(
            spark.range(0, rows, 1, 1), str(tmp_path / "t"), 10
        )
        == rows
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("t/*.parquet")
    ]
    assert sum(row_counts) == rows and max(row_counts) <= 10


def test_run_snapshot_is_globally_sorted_with_nulls_last(spark, frame, tmp_path):
    rng = random.Random(1)
    rows = [(rng.choice([None, 5, rng.randint(-99, 99)]), n % 3) for n in range(600)]
    stage = Stage(spark, str(tmp_path), max_rows_per_file=40)
    with session_settings(spark, NO_COALESCE_CONF):
        snapshots.write_run_snapshot(
            frame("k int, v int", rows), stage, PEOPLE_TABLE, "1"
        )

    files = sorted(tmp_path.glob("db-data/schemas/hr/tables/people/run_1/*.parquet"))
    rows_by_file = [
        file_rows for file in files if (file_rows := pq.read_table(file).to_pylist())
    ]
    stored_rows = [
        (n, r["k"], r["v"])
        for n, file_rows in enumerate(rows_by_file, start=1)
        for r in file_rows
    ]
    assert [k for _, k, _ in stored_rows] == sorted(
        (k for k, _ in rows), key=lambda k: (k is None, k)
    )
    assert (
        to_multiset(row[1:] for row in stored_rows) == to_multiset(rows)
        and max(map(len, rows_by_file)) <= 40
    )
    numbered_df = snapshots.read_in_stored_order(stage, PEOPLE_TABLE, "1")
    assert to_multiset(numbered_df) == to_multiset(
        (n, *row) for n, row in enumerate(stored_rows, start=1)
    )


def test_sort_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 32_000, 1, 32).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("k")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        partition_ids = (
            sort_by_first_column(skewed_df).select(F.spark_partition_id()).collect()
        )
    assert max(to_multiset(partition_ids).values()) < 32_000 / 4


def test_sorting_large_table_uses_more_partitions_than_session_default(spark):
    df = materialize(spark.range(50_000).select(F.xxhash64("id").alias("k")))
    sorted_df = sort_by_first_column(df, bytes_per_task=10_000)
    assert sorted_df.rdd.getNumPartitions() >= 40
    assert [row.k for row in sorted_df.collect()] == values(df, "k")


def test_non_orderable_first_column_is_sorted_as_string(frame):
    df = frame("d string", ["[2]", None, "[1]"]).select(F.parse_json("d").alias("d"))
    assert [str(row.d) for row in sort_by_first_column(df).collect()] == [
        "[1]",
        "[2]",
        "None",
    ]


def test_empty_run_preserves_schema(frame, stage):
    assert (
        snapshots.write_run_snapshot(
            frame("id int, doc variant"), stage, PEOPLE_TABLE, "1"
        )
        == 0
    )
    assert scan_stage(stage, PEOPLE_TABLE).dtypes[:2] == [
        ("id", "int"),
        ("doc", "variant"),
    ]


def test_published_run_cannot_be_overwritten(frame, stage):
    stage.publish(frame("id int", [1]), PEOPLE_TABLE, "1")
    with pytest.raises(ConcurrentWriteError):
        stage.publish(frame("id int", [2]), PEOPLE_TABLE, "1")
    assert values(scan_stage(stage, PEOPLE_TABLE), "id") == [1]


def test_failed_export_publishes_nothing_and_can_be_retried(spark, stage):
    with pytest.raises(Exception, match="the source went away"):
        stage.publish(
            inject_row_failure(spark.range(1_000), "id = 999"), PEOPLE_TABLE, "1"
        )
    assert stage.runs(PEOPLE_TABLE) == stage.files(PEOPLE_TABLE) == []
    assert stage.publish(spark.range(1_000), PEOPLE_TABLE, "1") == 1_000


def test_task_retries_write_each_row_exactly_once(spark, stage):
    df = inject_transient_task_failure(
        spark.range(0, 400, 1, 2).select((F.col("id") % 3).alias("k"))
    )
    assert snapshots.write_run_snapshot(df, stage, PEOPLE_TABLE, "sorted") == 400
    assert stage.publish(df, PEOPLE_TABLE, "unsorted") == 400
    assert scan_stage(stage, PEOPLE_TABLE).count() == 800


def test_publish_runs_stages_multiple_runs_and_preserves_timestamps(frame, stage):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 1)]
    df = frame(
        "at timestamp_ntz, run string", 2 * [(ts, run_id_at(ts)) for ts in timestamps]
    )
    assert (
        stage.publish_runs(df, PEOPLE_TABLE, "run")
        == stage.runs(PEOPLE_TABLE)
        == [*map(run_id_at, timestamps)]
    )
    assert to_multiset(
        scan_stage(stage, PEOPLE_TABLE).select("at", run_started_at())
    ) == {(ts, ts): 2 for ts in timestamps}
    with pytest.raises(ConcurrentWriteError):
        stage.publish_runs(df, PEOPLE_TABLE, "run")


def test_scan_stage_rejects_conflicting_column_types(frame, stage):
    stage.publish(frame("id bigint", [1]), PEOPLE_TABLE, "1")
    stage.publish(frame("id double", [1.5]), PEOPLE_TABLE, "2")
    with pytest.raises(SchemaMismatchError, match="run_2.*column id"):
        scan_stage(stage, PEOPLE_TABLE)


def test_scan_stage_merges_schemas_across_runs(frame, stage):
    stage.publish(frame("NAME string, id int", [("b", 2)]), PEOPLE_TABLE, "2")
    stage.publish(frame("id int, name string", [(1, "a")]), PEOPLE_TABLE, "1")
    stage.publish(frame("extra date, id int", [(date.max, 3)]), PEOPLE_TABLE, "3")
    df = scan_stage(stage, PEOPLE_TABLE).select("id", "name", "extra", run_folder())
    assert to_multiset(df) == to_multiset(
        [(1, "a", None, "run_1"), (2, "b", None, "run_2"), (3, None, date.max, "run_3")]
    )


def test_run_is_written_only_when_content_changes(spark, frame, tmp_path):
    cases = [
        ([("a", None), ("b", "c"), ("b", "c")], "0"),
        ([("b", "c"), ("a", None), ("b", "c")], "0"),
        ([("b", "c"), ("a", None), ("a", None)], "2"),
        ([("b", "c"), (None, "a"), (None, "a")], "3"),
        ([("bc", ""), (None, "a"), (None, "a")], "4"),
        ([], "5"),
        ([], "5"),
        ([("a", None), ("b", "c"), ("b", "c")], "7"),
    ]
    for run_number, (rows, expected_run_id) in enumerate(cases):
        stage = Stage(spark, str(tmp_path))
        df = frame("x string, y string", rows)
        assert (
            snapshots.write_run_if_changed(df, stage, PEOPLE_TABLE, str(run_number))
            == expected_run_id
        )
    assert stage.runs(PEOPLE_TABLE) == ["0", "2", "3", "4", "5", "7"]


def test_daily_rerun_overwrites_only_its_date_partition(spark, frame, tmp_path):
    day1, day2 = date(2025, 7, 1), date(2025, 7, 2)

    def list_partition_files(ds: date) -> set[Path]:
        return set(
            tmp_path.glob(f"db-data/schemas/hr/tables/people/ds={ds}/**/*.parquet")
        )

    daily_snapshots = snapshots.DailySnapshots(spark, str(tmp_path), PEOPLE_TABLE)
    snapshots.write_daily_snapshot(frame("id int", [1, 1]), daily_snapshots, day1)
    snapshots.write_daily_snapshot(frame("id int", [2]), daily_snapshots, day2)
    untouched_files = list_partition_files(day1)
    replaced_files = list_partition_files(day2)
    snapshots.write_daily_snapshot(
        frame("id int, v string", [(3, "new")]), daily_snapshots, day2
    )
    assert (
        list_partition_files(day1) == untouched_files
        and list_partition_files(day2)
        and not list_partition_files(day2) & replaced_files
    )
    assert to_multiset(daily_snapshots.read()) == to_multiset(
        [(1, None, day1), (1, None, day1), (3, "new", day2)]
    )
    assert values(daily_snapshots.read(day2), "id") == [3]

    reopened_snapshots = snapshots.DailySnapshots(spark, str(tmp_path), PEOPLE_TABLE)
    snapshots.write_daily_snapshot(frame("id int"), reopened_snapshots, day1)
    assert reopened_snapshots.dates() == [day2] and values(
        reopened_snapshots.read(), "id"
    ) == [3]
