"""End-to-end tests for jobs and their entry points, using a small database dump."""

from datetime import UTC, date, datetime

import pytest

from tableferry import (
    DumpSource,
    ParquetSource,
    Selection,
    Stage,
    TableName,
)
from tableferry.errors import TableFailed
from tableferry.frames import create_local_df
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE, run_started_at
from tableferry.operators.history import get_current_state
from tableferry.operators.splits import build_split_key_report
from tableferry.plans import backfill, staged
from tableferry.scratch import materialize
from tableferry.sinks.snapshots import DailySnapshots
from tests.support import to_multiset, values

HR_A, HR_B, HR_BARE, HR_EMPTY = (
    TableName("hr", name) for name in ("a", "b", "bare", "empty")
)
SALES_A_TABLE = TableName("sales", "a")


@pytest.fixture(scope="module")
def dump(spark, tmp_path_factory):
    """Write a small Parquet database dump and return its path.

    ``hr.b`` violates its declared schema, ``hr.empty`` has no files and ``hr.bare`` has no columns.
    """
    dump_dir = tmp_path_factory.mktemp("dump")
    base_tables = [
        SALES_A_TABLE,
        HR_A,
        HR_B,
        HR_BARE,
        HR_EMPTY,
        TableName("pg_catalog", "x"),
    ]
    tables = {
        "catalog_tables": (
            "table_schema string, table_name string, table_type string",
            [*((*name, "BASE TABLE") for name in base_tables), ("hr", "v", "VIEW")],
        ),
        "catalog_columns": (
            "table_schema string, table_name string, column_name string, ordinal_position int,"
            " data_type string, is_nullable string, character_maximum_length int,"
            " numeric_precision int, numeric_scale int",
            [
                (*HR_A, "doc", 5, "JSONB", "yes", None, None, None),
                (*HR_A, "absent", 7, "numeric", "YES", None, 5, 1),
                (*HR_A, "id", 1, "integer", "NO", None, 32, 0),
                (*HR_B, "code", 1, "char", None, 2, None, None),
                (*HR_EMPTY, "id", 1, "bigint", "NO", None, None, None),
                (*SALES_A_TABLE, "id", 1, None, "YES", None, None, None),
            ],
        ),
        "a": (
            "id bigint, extra int, doc string",
            [(2, 0, "[1]"), (1, None, None), (1, None, None)],
        ),
        "b": ("code string", [("abc",), (None,)]),
    }
    for name, (schema, rows) in tables.items():
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(dump_dir / f"{name}.parquet")
        )
    return str(dump_dir)


@pytest.fixture
def source(spark, dump):
    return DumpSource(spark, dump)


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [HR_A, HR_B, HR_BARE, HR_EMPTY, SALES_A_TABLE]),
        (
            Selection(include=[" ", ""], exclude=["bare", "empty"]),
            [HR_A, HR_B, SALES_A_TABLE],
        ),
        (Selection(include=[" a "]), [HR_A, SALES_A_TABLE]),
        (Selection(include=["a"], exclude=["sales.a"]), [HR_A]),
        (Selection(schemas=["sales", "pg_catalog"]), [SALES_A_TABLE]),
        (Selection(include=["A", "v", "x"]), []),
    ],
)
def test_selection_filters_tables(source, selection, expected):
    assert list(source.scan_database(selection)) == expected


def test_selection_rejects_string_instead_of_list():
    with pytest.raises(TypeError):
        Selection(include="salary")


def test_split_key_report_includes_tables_without_split_key(source):
    assert to_multiset(
        build_split_key_report(source, Selection(["hr"]))
    ) == to_multiset(
        [
            (*HR_A, "id", 1, 2, True),
            (*HR_B, None, None, None, False),
            (*HR_BARE, None, None, None, False),
            (*HR_EMPTY, "id", None, None, False),
        ]
    )


@pytest.mark.parametrize(
    "replicate", [staged.replicate_staged, staged.replicate_concurrent]
)
def test_replication_appends_one_snapshot_per_run_and_is_idempotent(
    source, stage, warehouse, replicate
):
    row_counts = {HR_A: 3, HR_B: 2, HR_EMPTY: 0, SALES_A_TABLE: 3}
    for run_id, is_new in (("1", True), ("1", False), ("2", True)):
        report_df = replicate(source, stage, warehouse, run_id)
        assert to_multiset(report_df) == to_multiset(
            (*name, count * is_new) for name, count in row_counts.items()
        )
    assert {
        name: warehouse.table(name).read().count() / 2 for name in warehouse.names()
    } == row_counts


def test_current_state_deduplicates_loaded_runs_by_key(source, stage, warehouse):
    for run_id in ("20250701_020000", "20250702_020000"):
        staged.replicate_staged(source, stage, warehouse, run_id, Selection(["sales"]))
    loaded_df = warehouse.table(SALES_A_TABLE).read()
    snapshots_df = loaded_df.withColumn("run_at", run_started_at()).drop(
        LOADED_AT, SOURCE_FILE
    )
    state_df = get_current_state(snapshots_df, ["id"]).select(
        "id", "run_count", "last_run_at"
    )
    assert to_multiset(state_df) == to_multiset(
        (key, 2, datetime(2025, 7, 2, 2)) for key in (1, 2)
    )


def test_replication_can_skip_unchanged_tables_and_evolve_schema(
    frame, tmp_path, stage, warehouse
):
    def replicate_row(run_id, schema, row, **options):
        frame(schema, [row]).write.parquet(f"{tmp_path}/{run_id}")
        source = ParquetSource(stage.spark, "hr", {"a": f"{tmp_path}/{run_id}"})
        return staged.replicate_staged(
            source, stage, warehouse, run_id, **options
        ).first()[2]

    assert replicate_row("1", "id int", 1, skip_unchanged=True) == 1
    assert replicate_row("2", "id int", 1, skip_unchanged=True) == 0
    with pytest.raises(TableFailed, match="run_3: column id is bigint, not int"):
        replicate_row("3", "id bigint, new string", (2**40, "x"))
    assert replicate_row("4", "ID smallint", 3, evolve=True) == 2
    assert stage.runs(HR_A) == ["1", "3", "4"]
    loaded_df = warehouse.table(HR_A).read().drop(LOADED_AT, SOURCE_FILE)
    assert to_multiset(loaded_df) == to_multiset([(1, None), (2**40, "x"), (3, None)])


@pytest.mark.parametrize("root", ["stage", "stage/odd [1] {a}"])
def test_restarted_export_detects_missing_run_file(spark, source, tmp_path, root):
    stage = Stage(spark, f"{tmp_path}/{root}")
    staged.export_database(source, stage, "1", Selection(["sales"]))
    next(tmp_path.glob("stage/**/run_1/*.parquet")).unlink()
    with pytest.raises(TableFailed, match="not whole"):
        staged.export_database(source, stage, "1", Selection(["sales"]))


def test_verify_run_detects_missing_and_modified_rows(source, stage, warehouse):
    staged.export_database(source, stage, "1")
    staged.load_tables(stage, warehouse, [HR_A, HR_B, HR_EMPTY])
    modified_table = warehouse.table(HR_B)
    modified_table.replace(modified_table.read().fillna("", ["code"]))
    assert to_multiset(
        staged.verify_run(stage, warehouse, "1").drop("problem")
    ) == to_multiset(
        [
            (*HR_A, 3, 3, True),
            (*HR_B, 2, 2, False),
            (*HR_EMPTY, 0, 0, True),
            (*SALES_A_TABLE, 3, 0, False),
        ]
    )


@pytest.mark.parametrize("zone", [None, UTC])
def test_backfill_resumes_after_completed_months(frame, open_table, zone):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    timestamps = [
        ts.replace(tzinfo=zone)
        for ts in [*timestamps, datetime(2025, 3, 31), datetime(9999, 12, 30)]
    ]
    df = frame(
        f"id int, at {'timestamp' if zone else 'timestamp_ntz'}",
        enumerate([*timestamps, None]),
    )
    fails_in_march_df = materialize(df).selectExpr(
        "if(id = 3, raise_error('gone'), id) AS id", "at"
    )
    with pytest.raises(Exception, match="gone"):
        backfill.backfill_by_month(fails_in_march_df, open_table(), "at")
    assert values(open_table().read(), "id") == [0, 1]
    committed_files = set(open_table().read().inputFiles())

    assert backfill.backfill_by_month(df, open_table(), "at") == [
        "2025-03-01",
        "9999-12-01",
        "undated",
    ]
    assert to_multiset(open_table().read()) == to_multiset(
        df
    ) and committed_files < set(open_table().read().inputFiles())
    assert dict(backfill.read_backfill_progress(open_table()).collect()) == {
        date(2024, 12, 1): 1,
        date(2025, 1, 1): 1,
        date(2025, 3, 1): 2,
        date(9999, 12, 1): 2,
        None: 2,
    }
