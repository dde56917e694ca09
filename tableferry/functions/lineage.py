"""Lineage columns that record each row's load time and staged source file."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LOADED_AT = "_etl_loaded_timestamp"
SOURCE_FILE = "_etl_source_file"

LINEAGE_FIELDS = (
    StructField(LOADED_AT, TimestampType()),
    StructField(SOURCE_FILE, StringType()),
)

# Source file paths have the form db-data/schemas/<schema>/tables/<table>/<run folder>/<file>.
_RUN_FOLDER_DEPTH = 6


def with_lineage_fields(schema: StructType) -> StructType:
    """Return the schema with any missing lineage columns appended."""
    existing_names = {name.lower() for name in schema.names}
    return StructType(
        [*schema, *(f for f in LINEAGE_FIELDS if f.name not in existing_names)]
    )


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return one timestamp literal for a whole load, defaulting to now. Naive values are UTC."""
    loaded_at = loaded_at or datetime.now(UTC)
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=UTC)
    return F.lit(loaded_at.isoformat()).cast(TimestampType())


def run_folder() -> Column:
    """Extract the run folder name from a row's source file path."""
    run_path = F.substring_index(SOURCE_FILE, "/", _RUN_FOLDER_DEPTH)
    return F.substring_index(run_path, "/", -1)


def run_started_at() -> Column:
    """Parse the UTC start time from the run id as ``timestamp_ntz``, or null if it has none."""
    pattern = r"^run_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d).*"
    return F.regexp_replace(run_folder(), pattern, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
