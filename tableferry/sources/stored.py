"""Sources whose tables are stored as Parquet.

The files do not change while they are read, so every scan is a consistent snapshot. Reads are
partitioned by Spark's file splits instead of by key range.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tableferry.concurrency import run_in_parallel
from tableferry.errors import ConfigurationError
from tableferry.frames import create_empty_df, create_local_df
from tableferry.functions.columns import column
from tableferry.model import ALL_TABLES, ColumnSpec, Selection, SourceTable, TableName
from tableferry.scratch import Materializer, materialize
from tableferry.sources.base import Source, read_catalog, filter_table_names
from tableferry.storage import Folder, escape_path_segment

PARQUET_SUFFIX = ".parquet"
CATALOG_TABLES = "catalog_tables"
CATALOG_COLUMNS = "catalog_columns"


class _StoredSource(Source):
    def scan_snapshot(
        self, table: SourceTable, materializer: Materializer = materialize
    ) -> DataFrame:
        return self.scan_partitioned(table)

    def key_bounds(self, table: SourceTable, key: str) -> DataFrame:
        df = self.scan_partitioned(table)
        if key not in df.columns or not isinstance(
            df.schema[key].dataType, IntegralType
        ):
            return create_local_df(self.spark, [(None, None)], "lo bigint, hi bigint")
        key_col = column(key).cast("bigint")
        return df.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi"))


class DumpSource(_StoredSource):
    """A database dump: a folder with one ``<table>.parquet`` per table, plus catalog files.

    ``catalog_tables.parquet`` and ``catalog_columns.parquet`` follow the schemas of
    ``information_schema.tables`` and ``.columns``. A cataloged table with no files reads as empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def discover(
        self, selection: Selection = ALL_TABLES
    ) -> dict[TableName, SourceTable]:
        tables_df, columns_df = run_in_parallel(
            self.spark, self._read, (CATALOG_TABLES, CATALOG_COLUMNS)
        )
        if tables_df is None:
            raise ConfigurationError(
                f"{self.folder} has no {CATALOG_TABLES}{PARQUET_SUFFIX}"
            )
        return read_catalog(tables_df, columns_df, selection)

    def scan_partitioned(self, table: SourceTable) -> DataFrame:
        df = self._read(table.name.name)
        return create_empty_df(self.spark, table.warehouse_schema) if df is None else df

    def _read(self, name: str) -> DataFrame | None:
        table_path = self.folder / f"{escape_path_segment(name)}{PARQUET_SUFFIX}"
        return (
            self.spark.read.parquet(table_path.pattern) if table_path.exists() else None
        )


class ParquetSource(_StoredSource):
    """Parquet tables without a catalog, exposed under one database schema with their stored types."""

    def __init__(self, spark: SparkSession, schema: str, locations: Mapping[str, str]):
        self.spark = spark
        self._locations = {
            TableName(schema, name): path for name, path in locations.items()
        }
        self._schemas: dict[TableName, StructType] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, schema: str, folder: str, table_names: Iterable[str]
    ) -> ParquetSource:
        """Create a source for the given tables, each stored in ``folder`` as ``<table>.parquet``."""
        root = Folder(spark, folder)
        return cls(
            spark,
            schema,
            {name: (root / f"{name}{PARQUET_SUFFIX}").pattern for name in table_names},
        )

    def discover(
        self, selection: Selection = ALL_TABLES
    ) -> dict[TableName, SourceTable]:
        table_names = filter_table_names(self.spark, self._locations, selection)
        tables = run_in_parallel(self.spark, self._describe, table_names)
        return {table.name: table for table in tables}

    def scan_partitioned(self, table: SourceTable) -> DataFrame:
        return self.spark.read.load(
            self._locations[table.name], "parquet", self._schemas.get(table.name)
        )

    def _describe(self, name: TableName) -> SourceTable:
        schema = self._schemas[name] = self.spark.read.parquet(
            self._locations[name]
        ).schema
        return SourceTable(name, tuple(ColumnSpec.of_field(field) for field in schema))


def open_stored_source(spark: SparkSession, location: str, schema: str) -> Source:
    """Open a location as a dump if it has a catalog, otherwise as Parquet tables under ``schema``.

    If the location ends in ``.parquet``, its last path segment is a glob that selects the tables.
    """
    if location.endswith(PARQUET_SUFFIX):
        parent, pattern = posixpath.split(location)
        matches = Folder(spark, parent or ".").glob(pattern)
    elif (Folder(spark, location) / f"{CATALOG_TABLES}{PARQUET_SUFFIX}").exists():
        return DumpSource(spark, location)
    else:
        matches = Folder(spark, location).glob(f"*{PARQUET_SUFFIX}")
    if not matches:
        raise ConfigurationError(f"there are no Parquet tables at {location}")
    return ParquetSource(
        spark, schema, {t.name.removesuffix(PARQUET_SUFFIX): t.pattern for t in matches}
    )
