"""Helpers for reading the sample database and replicating it into a temporary workspace."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tableferry.concurrency import run_in_parallel
from tableferry.frames import collect_distinct_values, union_all
from tableferry.functions.columns import all_true, explode_records, column, literal
from tableferry.functions.convert import ntz_to_micros
from tableferry.model import TableName
from tableferry.operators.merge import Versioning
from tableferry.scratch import PartitionedScratch, create_scratch_folder
from tableferry.sinks.database import DatabaseTable
from tableferry.sinks.table import Table
from tableferry.sinks.warehouse import Warehouse
from tableferry.sources.database import Database
from tableferry.sources.dialects import quote_table_name, quote
from tableferry.sources.formats import PARQUET, FileFormat
from tableferry.sources.jdbc import JdbcSource
from tableferry.sources.stage import Stage, run_id_at

JDBC_URL_CONF_KEY = "spark.tableferry.workspace.jdbcUrl"
# Substring present in every workspace path.
WORKSPACE_PATH_MARKER = "/tableferry-workspace-"

FIRST_RUN_ID = "20250701_020000"
SECOND_RUN_ID = "20250702_020000"

ACCOUNT = TableName("bank", "account")
SALARY = TableName("employees", "salary")

EMPLOYEE_TABLES = ("department", "department_employee", "employee", "salary")
DATA_TABLES = (*EMPLOYEE_TABLES, "instrument", "trade")

ACCOUNT_SELECT_LIST = (
    "id, holder_name, email, status, tier, balance, opened_on, updated_at"
)
ACCOUNT_COLUMNS = ACCOUNT_SELECT_LIST.split(", ")
TRADE_SELECT_LIST = "id, account_id, instrument_id, side, quantity, price, executed_at, updated_at, details"
TRADE_COLUMNS = TRADE_SELECT_LIST.split(", ")
TRADE_VERSIONING = Versioning(keys=["id"], order=["updated_at", "extract_seq"])

QUOTE_SCHEMA = StructType(
    [
        StructField("quote_id", LongType()),
        StructField("symbol", StringType()),
        StructField("bid", DecimalType(12, 4)),
        StructField("ask", DecimalType(12, 4)),
        StructField("quoted_at", TimestampNTZType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    dfs = run_in_parallel(spark, lambda name: read_table(spark, data_dir, name), names)
    return dict(zip(names, dfs, strict=True))


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with ``table_name`` first."""
    spark = next(iter(tables.values())).sparkSession
    reports = zip(
        tables, run_in_parallel(spark, report_fn, tables.values()), strict=True
    )
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports
    )


def column_report(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal position, type, row count and null count."""
    return df.agg(
        explode_records(
            {
                "column_name": field.name,
                "column_no": position,
                "column_type": field.dataType.simpleString(),
                "row_count": F.count("*"),
                "null_count": F.count_if(column(field.name).isNull()),
            }
            for position, field in enumerate(df.schema, start=1)
        )
    )


class Workspace:
    """Temporary stages, tables and databases scoped to the lifetime of the application."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_folder(spark, "workspace")

    def location(self, name: str) -> str:
        return (self._folder / name).uri

    def stage(self, file_format: FileFormat = PARQUET) -> Stage:
        return Stage(self.spark, self.location("stage"), file_format)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.location("warehouse"))

    def table(self, name: str) -> Table:
        return Table(self.spark, self.location(f"tables/{name}"))

    def database(self) -> Database:
        """Return the configured scratch database, or else an in-memory one (local mode only)."""
        url = self.spark.conf.get(JDBC_URL_CONF_KEY, None)
        return Database(self.spark, url) if url else Database.in_memory(self.spark)


def create_jdbc_source(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[JdbcSource, list[TableName]]:
    """Copy sample tables unchanged into a scratch database, indexing each on its first column."""
    database = Workspace(spark).database()
    schema = f"sample_{uuid.uuid4().hex}"
    for name, df in read_tables(spark, data_dir, *tables).items():
        if "department_id" in df.columns:
            # Derby can only group by a string column that has a declared length.
            max_length = df.agg(F.max(F.length("department_id"))).first()[0] or 1
            df = df.withMetadata(
                "department_id", {"required": True, "max_length": max_length}
            )
        table = TableName(schema, name)
        index = quote(f"{name}_key")
        DatabaseTable(database, table).replace(df)
        database.execute(
            f"CREATE INDEX {index} ON {quote_table_name(table)} ({quote(df.columns[0])})"
        )
    return JdbcSource(database, may_copy=True), [
        TableName(schema, name) for name in tables
    ]


class AccountRuns:
    """The full snapshots of the account table stored in ``account_runs``, one per run.

    Run IDs have second precision, or microsecond precision if ``exact_ids`` is set.
    """

    def __init__(self, spark: SparkSession, data_dir: str, exact_ids: bool = False):
        self.rows = read_table(spark, data_dir, "account_runs")
        self.schema = self.rows.drop("run_at").schema
        self._exact_ids = exact_ids
        self.earliest, self.latest = self.rows.agg(
            F.min("run_at"), F.max("run_at")
        ).first()

    @cached_property
    def ids(self) -> dict[datetime, str]:
        """Run IDs keyed by run timestamp, for jobs that create one folder per snapshot."""
        run_times = collect_distinct_values(self.rows, "run_at")
        return {
            ts: run_id_at(ts) + (f"_{ts:%f}" if self._exact_ids else "")
            for ts in run_times
        }

    @cached_property
    def before_latest(self) -> datetime | None:
        earlier_df = self.rows.where(F.col("run_at") < literal(self.latest))
        return earlier_df.agg(F.max("run_at")).first()[0]

    def states(self) -> Iterator[tuple[datetime, DataFrame]]:
        """Yield each snapshot in time order, partitioning once to avoid repeated full scans."""
        partitions = PartitionedScratch(self.rows, ntz_to_micros(F.col("run_at")))
        for micros in partitions.numbers:
            run_at = datetime(1970, 1, 1) + timedelta(microseconds=micros)
            yield run_at, partitions.read(micros).drop("run_at")
        partitions.discard()

    def of_run(self, run_at: datetime | None) -> DataFrame:
        return self.rows.where(F.col("run_at") == literal(run_at))

    def at(self, run_at: datetime | None) -> DataFrame:
        """Return the account snapshot taken at ``run_at``."""
        return self.of_run(run_at).drop("run_at")

    def in_folder_of(self, run_at: datetime | None) -> DataFrame:
        """Return the rows of all snapshots that have the same run ID as ``run_at``."""
        has_same_run_id = self._id(F.col("run_at")) == self._id(literal(run_at))
        return self.rows.where(has_same_run_id).drop("run_at")

    def stage(self, stage: Stage, without: Collection[datetime] = ()) -> None:
        """Publish each snapshot to its run folder, skipping the folders of runs in ``without``."""
        df = self.rows.withColumn("run_id", self._id(F.col("run_at"))).drop("run_at")
        is_included = all_true(
            F.col("run_id") != self._id(literal(ts)) for ts in without
        )
        stage.publish_runs(df.where(is_included), ACCOUNT, "run_id")
        if self.latest is None:
            # If there are no runs, publish an empty one so that loads can still read the schema.
            stage.publish(self.at(None), ACCOUNT, FIRST_RUN_ID)

    def _id(self, run_at: Column) -> Column:
        """Build the run ID from the wall-clock string, independent of the session time zone."""
        digits = F.translate(run_at.cast("string"), " .-:", "__")
        if not self._exact_ids:
            return F.substring(digits, 1, 15)
        micros = F.rpad(F.substring(digits, 17, 6), 6, "0")
        return F.concat(F.substring(digits, 1, 15), F.lit("_"), micros)
