"""A warehouse of tables on shared storage, organized by schema."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tableferry.functions.columns import quote_identifier
from tableferry.model import TableName
from tableferry.sinks.table import Table
from tableferry.storage import Folder, escape_path_segment, name_of_folder


class Warehouse:
    """Tables stored as ``<root>/<schema>/<table>``. A schema is created with its first table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._tables: dict[TableName, Table] = {}

    def table(self, name: TableName) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        folder = (
            self.root
            / escape_path_segment(name.schema)
            / escape_path_segment(name.name)
        )
        return self._tables.setdefault(name, self._open(name, folder))

    def names(self) -> list[TableName]:
        """Return the sorted names of all existing tables."""
        candidates = (
            TableName(name_of_folder(schema), name_of_folder(table))
            for schema in self.root.names()
            for table in (self.root / schema).names()
        )
        return sorted(name for name in candidates if self.table(name).exists())

    def create_views(self) -> list[str]:
        """Register each table's current version as a temp view named ``<schema>_<table>``."""
        views = {f"{name.schema}_{name.name}": name for name in self.names()}
        for view, name in views.items():
            self.table(name).read().createOrReplaceTempView(quote_identifier(view))
        return list(views)

    def _open(self, name: TableName, folder: Folder) -> Table:
        return Table(self.spark, folder)
