"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def data_dir(name: str) -> str:
    """Return the path to the named sample database under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(
        _to_hashable(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[column] for row in df.collect()), key=lambda value: (value is None, value)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def inject_row_failure(df: DataFrame, condition: str) -> DataFrame:
    """Wrap ``df`` to simulate a source failure on any row matching ``condition``."""
    return df.where(F.assert_true(~F.expr(condition), "the source went away").isNull())


def inject_transient_task_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so each task fails on its first attempt, after emitting all its rows."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        to_multiset(zip(*(c.to_pylist() for c in t.columns)))
        for t in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        is_tz_aware = pa.types.is_timestamp(data_type) and data_type.tz
        return "instant" if is_tz_aware else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
