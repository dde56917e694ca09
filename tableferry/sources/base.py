"""Common interface for table sources, whether backed by a live database or by files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.concurrency import run_in_parallel
from tableferry.frames import create_local_df
from tableferry.model import ALL_TABLES, ColumnSpec, Selection, SourceTable, TableName
from tableferry.operators.ordering import sort_by_first_column
from tableferry.scratch import Materializer, ScratchScope, materialize


class Source(ABC):
    """A source database to extract tables from."""

    spark: SparkSession

    @abstractmethod
    def discover(
        self, selection: Selection = ALL_TABLES
    ) -> dict[TableName, SourceTable]:
        """Return current catalog metadata for the selected base tables, sorted by name."""

    @abstractmethod
    def scan_partitioned(self, table: SourceTable) -> DataFrame:
        """Read all rows and columns of a table, in parallel where possible."""

    @abstractmethod
    def scan_snapshot(
        self, table: SourceTable, materializer: Materializer = materialize
    ) -> DataFrame:
        """Read a point-in-time snapshot of a table that yields the same rows on every evaluation.

        If that requires storing the rows, ``materializer`` stores them and controls their lifetime.
        """

    @abstractmethod
    def key_bounds(self, table: SourceTable, key: str) -> DataFrame:
        """Return one row ``(lo, hi)`` with the min and max of an integer column, or nulls."""

    @contextmanager
    def sorted_snapshot(self, table: SourceTable) -> Iterator[DataFrame]:
        """Yield a snapshot globally sorted by its first column, valid only inside the block."""
        with ScratchScope(self.spark) as scratch:
            yield sort_by_first_column(self.scan_snapshot(table, scratch.keep))

    def copyable(
        self, selection: Selection = ALL_TABLES
    ) -> dict[TableName, SourceTable]:
        """Return the selected tables, skipping those with no columns to copy."""
        return {
            name: table
            for name, table in self.discover(selection).items()
            if table.columns
        }

    def describe(self, name: TableName) -> SourceTable:
        """Return the catalog metadata for one base table."""
        tables = self.discover(Selection([name.schema], [name.name]))
        if name not in tables:
            raise LookupError(f"the source has no base table {name}")
        return tables[name]

    def scan_database(
        self, selection: Selection = ALL_TABLES
    ) -> dict[TableName, DataFrame]:
        """Return one DataFrame per selected base table, sorted by table name."""
        tables = self.discover(selection)
        dfs = run_in_parallel(self.spark, self.scan_partitioned, tables.values())
        return dict(zip(tables, dfs, strict=True))


def select_base_tables(tables_df: DataFrame, selection: Selection) -> list[TableName]:
    """Return the selected base table names from rows shaped like ``information_schema.tables``."""
    selected_df = tables_df.where(
        (F.col("table_type") == "BASE TABLE") & selection.condition()
    )
    rows = selected_df.select("table_schema", "table_name").collect()
    return sorted({TableName(*row) for row in rows})


def filter_table_names(
    spark: SparkSession, names: Iterable[TableName], selection: Selection
) -> list[TableName]:
    """Apply ``selection`` to table names that do not come from a catalog, and sort the matches."""
    rows = [(*name, "BASE TABLE") for name in names]
    schema = "table_schema string, table_name string, table_type string"
    return select_base_tables(create_local_df(spark, rows, schema), selection)


def get_declared_columns(
    columns_df: DataFrame, selection: Selection
) -> dict[TableName, list[ColumnSpec]]:
    """Return each selected table's ordered columns from ``information_schema.columns``-style rows.

    A column is required unless declared nullable, so a missing ``is_nullable`` means required.
    """
    columns_by_table = defaultdict(list)
    rows = columns_df.where(selection.condition()).collect()
    for row in sorted(
        set(rows), key=lambda row: (row.ordinal_position, row.column_name)
    ):
        columns_by_table[TableName(row.table_schema, row.table_name)].append(
            ColumnSpec(
                name=row.column_name,
                data_type=row.data_type,
                max_length=_to_optional_int(row.character_maximum_length),
                required=(row.is_nullable or "NO").upper() != "YES",
                precision=_to_optional_int(row.numeric_precision),
                scale=_to_optional_int(row.numeric_scale),
            )
        )
    return dict(columns_by_table)


def read_catalog(
    tables_df: DataFrame, columns_df: DataFrame | None, selection: Selection
) -> dict[TableName, SourceTable]:
    """Build metadata for the selected base tables from the two ``information_schema`` views."""
    columns_by_table = (
        {} if columns_df is None else get_declared_columns(columns_df, selection)
    )
    names = select_base_tables(tables_df, selection)
    return {
        name: SourceTable(name, tuple(columns_by_table.get(name, ()))) for name in names
    }


def _to_optional_int(value: object) -> int | None:
    return None if value is None else int(value)
