"""Tests that jobs avoid unnecessary reads and shuffles.

Files that should be skipped are corrupted, so any attempt to read them fails the test.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tableferry import ColumnSpec, Table, TableName
from tableferry.operators import conform, incremental, sketches
from tableferry.plans.backfill import backfill_by_month
from tableferry.scratch import PartitionedScratch, materialize
from tableferry.sinks.snapshots import (
    DailySnapshots,
    read_in_stored_order,
    write_daily_snapshot,
    write_run_snapshot,
)
from tableferry.streaming.ingest import make_bucketed_reader
from tests.support import get_physical_plan, session_settings, values

EVENTS_TABLE = TableName("app", "events")
EVENT_SCHEMA = "id int, at timestamp_ntz, seq int"


def path_of(uri):
    return Path(unquote(urlsplit(uri).path))


def corrupt_files(uris):
    for file in map(path_of, uris):
        file.write_bytes(bytes(file.stat().st_size))


def test_enforce_schema_prunes_columns_and_scans_once_without_shuffle(frame, target):
    target.replace(frame("id string, undeclared string", [("1", "x")]))
    df, _ = conform.enforce_schema(
        target.read(), [ColumnSpec("id", "int", required=True)]
    )
    plan = get_physical_plan(df)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<id:string>" in plan


def test_sketches_do_not_shuffle_by_key(frame, target):
    target.replace(frame("id bigint", [1]))
    input_df = target.read()
    for df in (
        sketches.estimate_distinct_counts(input_df),
        sketches.estimate_hot_keys(input_df, ["id"]),
    ):
        assert get_physical_plan(df).count(
            "FileScan"
        ) == 1 and "hashpartitioning" not in get_physical_plan(df)


def test_lookback_insert_skips_files_outside_window(frame, target):
    def poll(*days):
        df = frame(EVENT_SCHEMA, [(day, datetime(2025, 1, day), day) for day in days])
        return incremental.insert_with_lookback(
            df, target, ["id"], "at", "seq", timedelta(1)
        )

    poll(1)
    old_files = target.read().inputFiles()
    poll(1, 9)
    corrupt_files(old_files)
    assert poll(1, 8, 9).rows_inserted == 1


def test_backfill_reads_only_files_of_month_being_loaded(spark, frame, tmp_path):
    for month in (1, 2):
        df = frame(EVENT_SCHEMA, [(month, datetime(2025, month, 1), 0)])
        df.write.parquet(str(tmp_path / f"source/{month}"))
    source_df = spark.read.parquet(str(tmp_path / "source"), recursiveFileLookup=True)

    class JanuaryCorruptingTable(Table):
        def change(self):
            if self.current().paths:
                corrupt_files(
                    file for file in source_df.inputFiles() if "/source/1/" in file
                )
            return super().change()

    target = JanuaryCorruptingTable(spark, str(tmp_path / "target"))
    backfill_by_month(source_df, target, "at")
    assert values(target.read(), "id") == [1, 2]


def test_reading_one_date_prunes_other_partitions(spark, frame, tmp_path):
    daily_snapshots = DailySnapshots(spark, str(tmp_path), EVENTS_TABLE)
    for day in (1, 2):
        write_daily_snapshot(
            frame("id int", [day]), daily_snapshots, date(2025, 1, day)
        )
    corrupt_files(daily_snapshots.read(date(2025, 1, 1)).inputFiles())
    assert values(daily_snapshots.read(date(2025, 1, 2)), "id") == [2]
    assert values(
        daily_snapshots.read().where(F.col("ds") == date(2025, 1, 2)), "id"
    ) == [2]


def test_partitioned_scratch_reads_only_requested_partition(spark):
    for num_partitions in (6, 60):
        scratch = PartitionedScratch(spark.range(600), F.col("id") % num_partitions)
        partition_files = [
            scratch.read(partition_id).inputFiles() for partition_id in scratch.numbers
        ]
        assert len(partition_files) == num_partitions
        assert (
            sum(
                pq.read_metadata(path_of(f)).num_rows
                for files in partition_files
                for f in files
            )
            == 600
        )


def test_backfill_partitions_multi_month_files_once(spark, frame, tmp_path):
    df = frame(
        EVENT_SCHEMA, [(month, datetime(2025, month, 1), 0) for month in range(1, 7)]
    )
    df.coalesce(1).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))

    class SourceCorruptingTable(Table):
        def change(self):
            if self.current().paths:
                corrupt_files(source_df.inputFiles())
            return super().change()

    target = SourceCorruptingTable(spark, str(tmp_path / "target"))
    backfill_by_month(source_df, target, "at")
    assert values(target.read(), "id") == [1, 2, 3, 4, 5, 6]


def test_read_in_stored_order_does_not_shuffle(spark, stage):
    write_run_snapshot(spark.range(50_000), stage, EVENTS_TABLE, "1")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert "partitioning" not in get_physical_plan(
            read_in_stored_order(stage, EVENTS_TABLE, "1")
        )


def test_bucketed_reader_scans_only_buckets_of_notified_files(frame):
    lines_df = frame(
        "file_path string, line_no int", [(f"f{n}", 1) for n in range(200)]
    )
    notified_df = make_bucketed_reader(lines_df, 8)(
        frame("file_path string", ["f7"]), materialize
    )
    assert (
        values(notified_df, "file_path") == ["f7"]
        and len(notified_df.inputFiles()) == 1
    )
