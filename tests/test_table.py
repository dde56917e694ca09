"""Tests for warehouse tables and full-extract write operations."""

import pytest
from pyspark.sql import functions as F

from tableferry import TableName, frames
from tableferry.errors import ConcurrentWriteError, FerryError, SchemaMismatchError
from tableferry.operators.conform import enforce_schema
from tableferry.operators.evolution import append_with_schema_evolution
from tableferry.operators.projection import union_batches
from tests.support import to_multiset, values


def test_reopened_table_loads_latest_version(frame, open_table):
    assert not open_table().exists()
    writer = open_table().create("id int")
    for version in range(2, 21):
        with writer.change() as txn:
            txn.notes["n"] = version
        assert (
            open_table().current().number
            == open_table().current().notes["n"]
            == version
        )


def test_readers_are_isolated_from_uncommitted_changes(frame, open_table):
    open_table().append(frame("id int", [1]))
    snapshot_df = open_table().read()
    with open_table().change() as txn:
        txn.clear()
        txn.add(frame("id int", [2]))
        assert values(open_table().read(), "id") == [1]
    assert values(open_table().read(), "id") == [2]
    assert values(snapshot_df, "id") == [1]


def test_concurrent_write_conflict_rolls_back_transaction(frame, open_table):
    with pytest.raises(ConcurrentWriteError), open_table().change() as txn:
        txn.add(frame("id int", [1]))
        open_table().append(frame("id int", [2]))
    assert values(open_table().read(), "id") == [2]
    assert open_table().unused_files() == []


def test_unreported_metrics_time_out(spark, monkeypatch):
    monkeypatch.setattr(frames, "MEASURES_TIMEOUT", 0.05)
    _, metrics = frames.observe_metrics(spark.range(1))
    with pytest.raises(FerryError, match="did not report"):
        metrics["rows"]


def test_partition_values_support_special_characters_and_null(frame, target):
    partition_values = ["a/b", "c d", "50%", "é", "k=v", None]
    with target.change() as txn:
        txn.add_sliced(frame("label string", partition_values), F.col("label"))
    assert set(target.current().slices()) == set(partition_values)
    for partition_value in partition_values:
        assert values(target.read_slices([partition_value]), "label") == [
            partition_value
        ]
    with target.change() as txn:
        txn.put_slice(frame("label string", ["new"]), "a/b")
    assert values(target.read_slices(["a/b"]), "label") == ["new"]


def test_cleanup_removes_only_unused_files_written_by_same_job(frame, open_table):
    open_table().replace(frame("id int", [1]))
    snapshot_df = open_table().read()
    table = open_table()
    table.replace(frame("id int", [2]))
    table.replace(frame("id int", [3]))
    assert len(table.unused_files()) == 2
    table.tidy()
    assert len(table.unused_files()) == 1
    assert values(snapshot_df, "id") == [1] and values(table.read(), "id") == [3]


@pytest.mark.parametrize(
    "other", ["id bigint, v int", "v int, id int", "id int", "ID int, v int"]
)
def test_union_batches_rejects_mismatched_schemas(frame, other):
    with pytest.raises(SchemaMismatchError, match="extract 2"):
        union_batches([frame("id int, v int"), frame(other)])


def test_schema_evolution_adds_columns_and_widens_types_without_rewriting_files(
    frame, open_table
):
    open_table().replace(frame("id smallint, Name string, n int", [(1, "a", 5)]))
    original_files = set(open_table().read().inputFiles())
    append_with_schema_evolution(
        frame("flag boolean, ID bigint, n smallint", [(True, 2**40, 6)]), open_table()
    )

    result_df = open_table().read()
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("Name", "string"),
        ("n", "int"),
        ("flag", "boolean"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(1, "a", 5, None), (2**40, None, 6, True)]
    )
    assert original_files < set(result_df.inputFiles())
    assert values(result_df.where(F.col("id") > 2**35), "n") == [6]
    assert values(result_df.where(F.col("id") == 1), "n") == [5]


@pytest.mark.parametrize(
    "schema", ["id double, new int", "id string", "id int, ID int"]
)
def test_schema_evolution_rejects_incompatible_changes(spark, frame, target, schema):
    target.replace(frame("id int", [1]))
    with pytest.raises(SchemaMismatchError, match="column id"):
        append_with_schema_evolution(frame(schema), target)
    assert target.current().number == 1


def test_warehouse_lists_tables_and_creates_sql_views(spark, frame, warehouse):
    table_names = [TableName("hr", "_people"), TableName("sales", "orders")]
    for table_name in reversed(table_names):
        warehouse.table(table_name).replace(frame("id int", [1, 2]))
    warehouse.table(TableName("hr", "never_written"))
    assert warehouse.names() == table_names
    assert warehouse.create_views() == ["hr__people", "sales_orders"]
    assert spark.sql("SELECT sum(id) FROM sales_orders").first()[0] == 3
