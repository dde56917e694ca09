"""The staging area between a source and the warehouse, organized as versioned run folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import ConcurrentWriteError, FerryError, SchemaMismatchError
from tableferry.frames import create_local_df
from tableferry.functions.columns import columns
from tableferry.functions.convert import is_same_type
from tableferry.functions.lineage import SOURCE_FILE, run_started_at
from tableferry.model import ALL_TABLES, Selection, TableName
from tableferry.sources.base import filter_table_names
from tableferry.sources.formats import (
    MAX_ROWS_PER_FILE,
    PARQUET,
    FileFormat,
    SchemaGroup,
)
from tableferry.storage import (
    Folder,
    ManagedFolder,
    escape_path_segment,
    name_of_folder,
    hash_file_names,
)

RUN_PREFIX = "run_"
# Run manifest key that lists the columns the source declares as JSON.
JSON_COLUMNS_KEY = "json_columns"

_SCHEMAS_DIR = "db-data/schemas"
_RUN_MANIFEST_FILE = "_run.json"
_DATA_FILE_GLOB = "part-*"
_RUN_PLANS_DIR = "_runs"
_STARTED_MARKER = "_begun"
_DRAFT_NAME = "_draft"
_EXPIRED_MARKER = "_expired"
_RUN_ID_COLUMN = "ferry_run_id"


def run_id_at(moment: datetime | None = None) -> str:
    """Return the ID of a run started at ``moment`` (default: now, in UTC). IDs sort by time."""
    moment = moment or datetime.now(UTC)
    return f"{moment.astimezone(UTC) if moment.tzinfo else moment:%Y%m%d_%H%M%S}"


def table_prefix(table: TableName) -> str:
    """Return the path to a table's snapshots, relative to the stage root."""
    return f"{_SCHEMAS_DIR}/{escape_path_segment(table.schema)}/tables/{escape_path_segment(table.name)}"


def run_prefix(table: TableName, run_id: str) -> str:
    """Return the path to one run of a table, relative to the stage root."""
    return f"{table_prefix(table)}/{escape_path_segment(RUN_PREFIX + run_id)}"


def is_from_run(table: TableName, run_id: str) -> Column:
    """Return a predicate matching loaded rows whose source file is in the run's folder."""
    return F.col(SOURCE_FILE).startswith(f"{run_prefix(table, run_id)}/")


class Stage:
    """A staging area, defined by a root folder and a file format.

    Each run is written to a hidden temporary folder and then renamed, so readers never see a
    partial run. Published runs are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: FileFormat = PARQUET,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format
        self.max_rows_per_file = max_rows_per_file
        self._written: dict[tuple[TableName, str], ManagedFolder] = {}

    def tables(self, selection: Selection = ALL_TABLES) -> list[TableName]:
        """List the selected tables that have a folder in the stage, sorted by name."""
        schemas_dir = self.root / _SCHEMAS_DIR
        staged_tables = [
            TableName(name_of_folder(schema), name_of_folder(table))
            for schema in schemas_dir.names()
            for table in (schemas_dir / schema / "tables").names()
        ]
        return filter_table_names(self.spark, staged_tables, selection)

    def runs(self, table: TableName) -> list[str]:
        """List the IDs of a table's published runs, oldest first."""
        return sorted(
            _list_run_ids(self.root / table_prefix(table)) - self._expired(table)
        )

    def has_run(self, table: TableName, run_id: str) -> bool:
        return (self.root / run_prefix(table, run_id)).exists()

    def run_times(self, table: TableName) -> DataFrame:
        """Return ``run_at`` for each published run, even if empty, whose ID starts with a timestamp."""
        folders = [(RUN_PREFIX + run_id,) for run_id in self.runs(table)]
        times_df = create_local_df(self.spark, folders, f"{SOURCE_FILE} string").select(
            run_started_at()
        )
        return times_df.toDF("run_at").dropna()

    def run_record(self, table: TableName, run_id: str) -> dict:
        """Return the run's manifest (counts and metadata from :meth:`publish`), or ``{}`` if absent."""
        return self._record(run_prefix(table, run_id))

    def checked_record(self, folder: str) -> dict | None:
        """Return the manifest of a folder relative to the root, or None if the run is incomplete.

        On stores without atomic directory renames, an interrupted publish can leave only some of
        the files, with or without the manifest. Folders from external writers have no manifest and
        are treated as complete.
        """
        parent, _, name = folder.rpartition("/")
        if manifest := self._record(folder):
            return (
                manifest
                if (self.root / folder).count(_DATA_FILE_GLOB) >= manifest["files"]
                else None
            )
        return None if (self.root / parent / _STARTED_MARKER / name).exists() else {}

    def finished_rows(self, table: TableName, run_id: str) -> int:
        """Return the row count of a run written by :meth:`publish`. Raise if it is incomplete."""
        if not (manifest := self.checked_record(run_prefix(table, run_id))):
            raise FerryError(
                f"run {run_id} of {table} is not whole; expire it and start a new run"
            )
        return manifest["rows"]

    def announce(
        self, run_id: str, tables: Iterable[TableName], unchanged: bool = False
    ) -> None:
        """Record the tables a run plans to export, or those it skips as ``unchanged``."""
        plan = {"unchanged" if unchanged else "planned": list(tables)}
        self._plans(run_id).publish_record(f"{uuid.uuid4().hex}.json", plan)

    def tables_of(self, run_id: str) -> list[TableName]:
        """List a run's published and planned tables by name, omitting those where it has expired."""
        plans = [
            self._plans(run_id).read_record(name)
            for name in self._plans(run_id).names()
        ]
        planned, unchanged = (
            {TableName(*table) for plan in plans for table in plan.get(status, ())}
            for status in ("planned", "unchanged")
        )
        tables = (planned - unchanged) | {
            t for t in self.tables() if self.has_run(t, run_id)
        }
        return sorted(table for table in tables if run_id not in self._expired(table))

    def files(self, table: TableName, run_id: str | None = None) -> list[str]:
        """Return the files from :meth:`listing`, excluding those of incomplete runs."""
        files = self.listing(table, run_id)
        folders = {file.rpartition("/")[0] for file in files}
        complete_folders = {
            folder for folder in folders if self.checked_record(folder) is not None
        }
        return [file for file in files if file.rpartition("/")[0] in complete_folders]

    def listing(self, table: TableName, run_id: str | None = None) -> list[str]:
        """List the data files of a table or run in one parallel pass, relative to the root."""
        expired = self._expired(table)
        if run_id in expired:
            return []
        prefix = table_prefix(table) if run_id is None else run_prefix(table, run_id)
        excluded = {
            escape_path_segment(RUN_PREFIX + run) for run in expired if run_id is None
        }
        return [
            f"{prefix}/{file}" for file in (self.root / prefix).data_files(excluded)
        ]

    def read(self, group: SchemaGroup) -> DataFrame:
        """Read a group of staged files that share a schema."""
        return self.file_format.read(self.root, group)

    def publish(
        self,
        df: DataFrame,
        table: TableName,
        run_id: str,
        metadata: Mapping | None = None,
    ) -> int:
        """Write ``df`` as a new run, preserving row order, and return the row count."""
        self._require_new(table, run_id)
        with self._draft(table) as temp_dir:
            row_count = self.file_format.write(df, temp_dir.uri, self.max_rows_per_file)
            self._reveal(
                temp_dir,
                table,
                run_id,
                df.schema,
                {**(metadata or {}), "rows": row_count},
            )
        return row_count

    def publish_runs(
        self, df: DataFrame, table: TableName, run_id_col: str
    ) -> list[str]:
        """Publish one run per value of ``run_id_col`` in a single pass, and return the run IDs."""
        with self._draft(table) as temp_dir:
            runs_df = df.withColumnRenamed(run_id_col, _RUN_ID_COLUMN)
            self.file_format.write_split(
                runs_df, temp_dir.uri, _RUN_ID_COLUMN, self.max_rows_per_file
            )
            run_dirs = {
                name_of_folder(name.partition("=")[2]): name
                for name in temp_dir.names()
            }
            for run_id in run_dirs:
                self._require_new(table, run_id)
            for run_id, name in run_dirs.items():
                self._reveal(
                    temp_dir.part(name),
                    table,
                    run_id,
                    runs_df.drop(_RUN_ID_COLUMN).schema,
                    {},
                )
            temp_dir.discard()
        return list(run_dirs)

    def expire(self, table: TableName, run_id: str) -> None:
        """Mark a run as expired, excluding it from future scans and loads.

        Its folder is deleted only if this instance wrote it. Folders from earlier jobs remain in
        storage and are listed by :meth:`unused_folders`.
        """
        markers_dir = self.root / table_prefix(table) / _EXPIRED_MARKER
        markers_dir.publish_record(escape_path_segment(RUN_PREFIX + run_id), {})
        if run_dir := self._written.pop((table, run_id), None):
            run_dir.discard()

    def unused_folders(self, table: TableName) -> list[str]:
        """List the URIs of expired runs and incomplete exports that are still in storage.

        In-progress exports are included, so call this only while no job is writing.
        """
        expired_dirs = (
            self.root / run_prefix(table, run) for run in sorted(self._expired(table))
        )
        temp_dirs = (self.root / table_prefix(table)).glob(f"{_DRAFT_NAME}-*")
        return [folder.uri for folder in (*expired_dirs, *temp_dirs) if folder.exists()]

    def _require_new(self, table: TableName, run_id: str) -> None:
        if self.has_run(table, run_id) or run_id in self._expired(table):
            raise ConcurrentWriteError(
                f"run {run_id} of {table} has been published before"
            )

    @contextmanager
    def _draft(self, table: TableName) -> Iterator[ManagedFolder]:
        temp_dir = (self.root / table_prefix(table)).fresh(_DRAFT_NAME)
        try:
            yield temp_dir
        except Exception:
            temp_dir.discard()
            raise

    def _reveal(
        self,
        temp_dir: ManagedFolder,
        table: TableName,
        run_id: str,
        schema: StructType,
        metadata: Mapping,
    ) -> None:
        file_names = temp_dir.names()
        manifest = {"files": len(file_names), "names": hash_file_names(file_names)}
        manifest["columns"] = schema.toNullable().jsonValue()
        temp_dir.publish_record(_RUN_MANIFEST_FILE, {**metadata, **manifest})
        markers_dir = self.root / table_prefix(table) / _STARTED_MARKER
        markers_dir.publish_record(escape_path_segment(RUN_PREFIX + run_id), {})
        run_dir = temp_dir.publish_as(self.root / run_prefix(table, run_id))
        if run_dir is None:
            raise ConcurrentWriteError(
                f"run {run_id} of {table} was published by another job"
            )
        self._written[table, run_id] = run_dir

    def _record(self, folder: str) -> dict:
        run_dir = self.root / folder
        return (
            run_dir.read_record(_RUN_MANIFEST_FILE)
            if (run_dir / _RUN_MANIFEST_FILE).exists()
            else {}
        )

    def _plans(self, run_id: str) -> Folder:
        return self.root / _RUN_PLANS_DIR / escape_path_segment(RUN_PREFIX + run_id)

    def _expired(self, table: TableName) -> set[str]:
        return _list_run_ids(self.root / table_prefix(table) / _EXPIRED_MARKER)


def _list_run_ids(folder: Folder) -> set[str]:
    names = map(name_of_folder, folder.names())
    return {
        name.removeprefix(RUN_PREFIX) for name in names if name.startswith(RUN_PREFIX)
    }


def scan_stage(stage: Stage, table: TableName, run_id: str | None = None) -> DataFrame:
    """Read the staged rows of a table, or of one run, adding ``_etl_source_file``.

    Files are unioned by case-insensitive column name, with nulls for missing columns. Raises
    ``SchemaMismatchError`` if files have conflicting types for a column.
    """
    files = stage.files(table, run_id)
    if not files:
        raise LookupError(f"the stage has no files of {table}")
    column_types, dfs = {}, []
    for group in stage.file_format.layouts(stage.root, files):
        for field in group.columns:
            if not is_same_type(
                column_types.setdefault(field.name.lower(), field.dataType),
                field.dataType,
            ):
                raise SchemaMismatchError(
                    f"{group.files[0]}: column {field.name} has changed its type"
                )
        source_file = stage.root.relative_file().alias(SOURCE_FILE)
        column_names = [
            field.name for field in group.columns if field.name.lower() != SOURCE_FILE
        ]
        dfs.append(stage.read(group).select(*columns(column_names), source_file))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
