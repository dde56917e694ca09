"""Shared fixtures: a session-scoped SparkSession and isolated storage for each test."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tableferry import Database, Stage, Table, Warehouse
from tableferry.frames import create_local_df
from tableferry.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        {
            # Allow two attempts per task so tests can check the side effects of retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to catch code that assumes a UTC session.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a DDL schema and rows; single-column rows may be scalars."""

    def create_df(schema: str, rows=()) -> DataFrame:
        return create_local_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def stage(spark, tmp_path) -> Stage:
    return Stage(spark, str(tmp_path / "stage"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def open_table(spark, tmp_path) -> Callable[..., Table]:
    """Return a factory that reopens a table on each call, simulating a job restart."""
    return lambda name="target": Table(spark, str(tmp_path / name))


@pytest.fixture
def target(open_table) -> Table:
    return open_table()


@pytest.fixture
def database(spark) -> Database:
    return Database.in_memory(spark)
