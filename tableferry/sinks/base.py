"""Common interfaces for target tables in a warehouse, SQL database or Spark catalog."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.model import TableName

# Validation that runs after rows are read and before they are published. Raise to abort the write.
AuditHook = Callable[[], None]


class Target(Protocol):
    """A target table. Each write creates it if missing and returns the number of rows written."""

    @property
    def schema(self) -> StructType: ...

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Overwrite both the schema and the data."""

    def replace_rows(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Overwrite the data with rows that match the table schema."""

    def append(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Append rows that match the table schema."""


class Destination(Protocol):
    """A collection of target tables, looked up by name."""

    def table(self, name: TableName) -> Target: ...
