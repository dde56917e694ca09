"""Errors that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class FerryError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SchemaMismatchError(FerryError):
    """Columns cannot be mapped to the target schema without ambiguity or data loss."""


class ConcurrentWriteError(FerryError):
    """Another writer committed first. No part of the failed write is visible."""


class ConfigurationError(FerryError):
    """A job was started with missing or invalid settings."""


class RowValidationError(FerryError):
    """Rows violate their declared schema. ``faults`` maps ``column:failure`` to a row count."""

    def __init__(self, faults: Mapping[str, int]):
        self.faults = dict(faults)
        summary = ", ".join(
            f"{fault} ({count} rows)" for fault, count in sorted(faults.items())
        )
        super().__init__(f"rows break their declaration: {summary}")


class TableFailed(FerryError):
    """A job failed on ``table``. ``finished`` holds the results of the tables that completed."""

    def __init__(self, table: object, cause: Exception, finished: Mapping):
        self.table = table
        self.cause = cause
        self.finished = dict(finished)
        super().__init__(f"stopped at table {table}: {cause}")
