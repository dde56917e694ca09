"""Replicate relational databases into analytics tables with PySpark."""

from tableferry.model import ColumnSpec, Selection, SourceTable, TableName
from tableferry.sinks.table import Table
from tableferry.sinks.warehouse import Warehouse
from tableferry.sources.database import Database
from tableferry.sources.formats import CsvFormat, ParquetFormat
from tableferry.sources.stage import Stage
from tableferry.sources.stored import DumpSource, ParquetSource

__all__ = [
    "ColumnSpec",
    "CsvFormat",
    "Database",
    "DumpSource",
    "ParquetFormat",
    "ParquetSource",
    "Selection",
    "SourceTable",
    "Stage",
    "Table",
    "TableName",
    "Warehouse",
]
