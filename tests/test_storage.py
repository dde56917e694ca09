"""Tests for storage folders, scratch space and parallel execution."""

import threading
import time
from types import SimpleNamespace

import pytest

from tableferry import Stage, Table, TableName
from tableferry.concurrency import for_each_table, run_in_parallel
from tableferry.errors import ConfigurationError, TableFailed
from tableferry.scratch import (
    SCRATCH_DIR_CONF_KEY,
    IterationCheckpointer,
    ScratchScope,
    materialize,
    get_shared_folder,
)
from tableferry.storage import Folder, escape_path_segment, name_of_folder
from tests.support import values


@pytest.mark.parametrize("root", ["plain", "a b+c%20", "é[1]{2}*?"])
def test_relative_paths_handle_special_characters(spark, tmp_path, root):
    file = tmp_path / root / "in +%é" / "x#1.txt"
    file.parent.mkdir(parents=True)
    file.write_text("line")
    (file.parent / "_hidden").write_text("line")
    folder = Folder(spark, f"{tmp_path}/{root}/")

    assert folder.data_files() == ["in +%é/x#1.txt"]
    lines_df = spark.read.text((folder / "in +%é/x#1.txt").pattern)
    assert lines_df.select(folder.relative_file()).first()[0] == "in +%é/x#1.txt"


@pytest.mark.parametrize("wanted", [40, 39])
def test_scan_of_many_files_reads_only_requested_files(spark, tmp_path, wanted):
    (tmp_path / "run").mkdir()
    for i in range(40):
        (tmp_path / f"run/{i}").write_text(f"run/{i}")
    files = sorted(f"run/{i}" for i in range(wanted))
    lines_df = Folder(spark, str(tmp_path)).scan(spark.read.format("text"), files)
    assert values(lines_df, "value") == files


def test_publish_record_does_not_overwrite_existing_record(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.publish_record("1.json", {"a": "é"})
    assert not folder.publish_record("1.json", {"a": 2})
    assert folder.read_record("1.json") == {"a": "é"}
    assert not list(tmp_path.glob("_draft*"))


def test_only_library_created_folders_can_be_deleted(spark, tmp_path):
    user_folder = Folder(spark, str(tmp_path))
    assert not hasattr(user_folder, "discard")
    assert not hasattr(user_folder / "child", "discard")
    owned_folder = user_folder.fresh("work")
    owned_folder.create()
    owned_folder.discard()
    assert user_folder.exists() and not owned_folder.exists()


@pytest.mark.parametrize("relative", ["..", "a/../b", "", "/etc"])
def test_folder_rejects_path_traversal(spark, tmp_path, relative):
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)) / relative


@pytest.mark.parametrize("name", ["orders", "a/b", "..", "_migrations", "50%", "a:b"])
def test_escaped_name_is_single_non_hidden_segment_and_round_trips(name):
    segment = escape_path_segment(name)
    assert "/" not in segment and not segment.startswith(("_", "."))
    assert name_of_folder(segment) == name


def test_materialize_writes_to_scratch_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(SCRATCH_DIR_CONF_KEY) in file
        for file in materialized_df.inputFiles()
    )
    assert values(materialized_df, "id") == [0, 1, 2]


def test_cluster_requires_configured_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=SCRATCH_DIR_CONF_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_files_are_deleted_when_no_longer_needed(spark):
    with ScratchScope(spark) as scratch:
        scoped_file = scratch.keep(spark.range(3)).inputFiles()[0]
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.keep(spark.range(3))
    first_file = first_df.inputFiles()[0]
    second_df = checkpointer.keep(first_df.where("id > 0"))

    assert (
        not Folder(spark, scoped_file).exists()
        and not Folder(spark, first_file).exists()
    )
    assert values(second_df, "id") == [1, 2]


def test_run_in_parallel_limits_concurrency_and_preserves_order(spark):
    running = set()
    running_counts = []
    barrier = threading.Barrier(3)

    def process_item(item):
        running.add(item)
        barrier.wait(timeout=30)
        running_counts.append(len(running))
        running.discard(item)
        return -item

    assert run_in_parallel(spark, process_item, range(9), max_parallel=3) == [
        -n for n in range(9)
    ]
    assert max(running_counts) == 3


def test_worker_threads_inherit_spark_local_properties(spark):
    spark.sparkContext.setLocalProperty("team", "data")
    try:
        assert (
            run_in_parallel(spark, spark.sparkContext.getLocalProperty, ["team"] * 2)
            == ["data"] * 2
        )
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_failure_reports_table_name_and_skips_pending_tables(spark):
    tables = [TableName("s", name) for name in "abcd"]
    barrier = threading.Barrier(2)

    def process_table(table):
        barrier.wait(timeout=10)
        if table.name == "b":
            raise OSError("disk full")
        time.sleep(0.2)
        return 1

    with pytest.raises(TableFailed, match="s.b: disk full") as exc_info:
        for_each_table(spark, process_table, tables, max_parallel=2)
    assert exc_info.value.finished == {tables[0]: 1}
