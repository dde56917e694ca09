"""A warehouse table: Parquet files plus a versioned manifest that lists the active ones.

Overwriting plain Parquet is not atomic, so a failed job would expose a partial table to readers.
Instead, each transaction writes new files and then commits the next manifest. The manifest also
holds metadata (``notes``), such as a cursor, which is committed atomically with the data.

Rows may be stored in labelled partitions (``slices``), such as one per date, which can be read
and overwritten individually.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import ConcurrentWriteError, FerryError, SchemaMismatchError
from tableferry.frames import create_empty_df, observe_metrics
from tableferry.functions.convert import is_same_type
from tableferry.sinks.base import AuditHook
from tableferry.storage import (
    Folder,
    ManagedFolder,
    escape_path_segment,
    name_of_folder,
    percent_decode,
)

STORED_FILE_COLUMN = "_stored_file"

_VERSIONS_DIR = "_versions"
_ATTACHMENTS_DIR = "_attached"
_PARTITION_COLUMN = "ferry_slice"
_BATCH_PREFIX = "batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType | None = None
    paths: tuple[str, ...] = ()
    notes: Mapping[str, object] = field(default_factory=dict)

    def slices(self) -> dict[str | None, list[str]]:
        """Group folder and file paths by partition label, with unpartitioned paths under None."""
        paths_by_label = defaultdict(list)
        for path in self.paths:
            paths_by_label[parse_partition_label(path)].append(path)
        return dict(paths_by_label)

    def paths_of(self, labels: Iterable[str | None]) -> list[str]:
        labels = set(labels)
        return [path for path in self.paths if parse_partition_label(path) in labels]


def parse_partition_label(path: str) -> str | None:
    """Extract the partition label from a folder or file path."""
    label = path.partition("=")[2].partition("/")[0]
    return None if label in ("", _NULL_PARTITION) else name_of_folder(label)


def partition_label_column() -> Column:
    """Return an expression that extracts the partition label from ``_stored_file``."""
    label = F.substring_index(
        F.split_part(STORED_FILE_COLUMN, F.lit("="), F.lit(2)), "/", 1
    )
    return F.when(~label.isin("", _NULL_PARTITION), percent_decode(label))


def is_batch_partition(path: str) -> bool:
    """Check if a path is in a batch partition, which exists only to make an append idempotent."""
    return path.startswith(f"{_BATCH_PREFIX}=")


def in_batch_partition() -> Column:
    """Return the column equivalent of :func:`is_batch_partition`, applied to ``_stored_file``."""
    return F.col(STORED_FILE_COLUMN).startswith(f"{_BATCH_PREFIX}=")


def collect_stored_files(df: DataFrame) -> list[str]:
    """Collect the distinct ``_stored_file`` values, bounded by the table's file count."""
    return [
        file for (file,) in df.select(STORED_FILE_COLUMN).dropna().distinct().collect()
    ]


class Table:
    """A versioned table at ``location``. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str | Folder):
        self.spark = spark
        self.folder = (
            location if isinstance(location, Folder) else Folder(spark, location)
        )
        self._known = TableVersion()
        self._written: dict[str, ManagedFolder] = {}

    def __str__(self) -> str:
        return self.folder.uri

    def current(self) -> TableVersion:
        """Find the latest version by exponential search, as there may be too many to list."""
        number, step = self._known.number, 1
        while step:
            if (
                self.folder / _VERSIONS_DIR / _version_file_name(number + step)
            ).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self.version(number)
        return self._known

    def version(self, number: int) -> TableVersion:
        manifest = (self.folder / _VERSIONS_DIR).read_record(_version_file_name(number))
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(number, schema, tuple(manifest["paths"]), manifest["notes"])

    def exists(self) -> bool:
        return self.current().number > 0

    @property
    def schema(self) -> StructType:
        return self._existing().schema

    def read(
        self, paths: Iterable[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the current version, or only the given folders and files of the table.

        ``with_file`` adds a ``_stored_file`` column with the path of each row's data file.
        """
        version = self._existing()
        paths = version.paths if paths is None else paths
        return _scan_files(self.folder, version.schema, paths, with_file)

    def read_slices(
        self, labels: Iterable[str | None], with_file: bool = False
    ) -> DataFrame:
        """Read the given partitions without listing the folders of any others."""
        return self.read(self._existing().paths_of(labels), with_file)

    @contextmanager
    def change(self) -> Iterator[TableTransaction]:
        """Open a transaction that commits atomically on exit, or rolls back if the block raises."""
        txn = TableTransaction(self, self.current())
        try:
            yield txn
        except Exception:
            txn.abandon()
            raise
        self._publish(txn)

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not exist."""
        with self.change() as txn:
            if txn.schema is None:
                txn.schema = (
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                )
        return self

    def append(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Append rows that match the table schema, creating the table if it does not exist."""
        with self.change() as txn:
            return txn.add(df, audit=audit)

    def replace_rows(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Overwrite the data with rows that match the table schema, and clear ``notes``."""
        with self.change() as txn:
            txn.clear()
            return txn.add(df, audit=audit)

    def replace(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Overwrite both the schema and the data."""
        with self.change() as txn:
            txn.clear()
            txn.schema = df.schema
            return txn.add(df, audit=audit)

    def put_batch(self, df: DataFrame, label: str) -> int:
        """Append a batch idempotently, replacing any earlier attempt with the same label."""
        with self.change() as txn:
            return txn.put_slice(df, label, _BATCH_PREFIX)

    def tidy(self, keep_versions: int = 1) -> None:
        """Vacuum folders written by this instance that the retained versions no longer reference.

        This invalidates DataFrames read from older versions. Files written by earlier jobs are
        never deleted; see :meth:`unused_files`.
        """
        latest_number = self.current().number
        referenced_paths = set()
        for number in range(
            max(latest_number - keep_versions, 0) + 1, latest_number + 1
        ):
            version = self.version(number)
            for path in (
                *version.paths,
                *version.notes.get(_ATTACHMENTS_DIR, {}).values(),
            ):
                referenced_paths |= {path, path.rpartition("/")[0]}
        for path in set(self._written) - referenced_paths:
            self._written.pop(path).discard()

    def unused_files(self) -> list[str]:
        """Return the URIs of data files that the current version does not reference.

        This includes files from uncommitted transactions, so call it only when no job is writing.
        """
        referenced_paths = set(self.current().paths)
        files = self.folder.data_files()
        return [
            (self.folder / f).uri
            for f in files
            if not {f, f.rpartition("/")[0]} & referenced_paths
        ]

    def left_on_storage(self) -> list[str]:
        """Like :meth:`unused_files`, but report a fully unreferenced folder as a single URI."""
        active_folders = {
            (self.folder / path).uri.rpartition("/")[0] for path in self.current().paths
        }
        folder_by_file = {file: file.rpartition("/")[0] for file in self.unused_files()}
        return sorted(
            {
                file if folder in active_folders else folder
                for file, folder in folder_by_file.items()
            }
        )

    def _existing(self) -> TableVersion:
        version = self.current()
        if version.schema is None:
            raise LookupError(f"there is no table at {self}")
        return version

    def _publish(self, txn: TableTransaction) -> None:
        base = txn.base
        version = TableVersion(base.number + 1, txn.schema, tuple(txn.paths), txn.notes)
        if (version.schema, version.paths, version.notes) == (
            base.schema,
            base.paths,
            base.notes,
        ):
            return
        manifest = {
            "schema": txn.schema.jsonValue(),
            "paths": txn.paths,
            "notes": txn.notes,
        }
        if not (self.folder / _VERSIONS_DIR).publish_record(
            _version_file_name(version.number), manifest
        ):
            txn.abandon()
            raise ConcurrentWriteError(f"another job changed {self} first")
        self._known = version
        self._written.update(txn.written)


class TableTransaction:
    """Uncommitted changes to a table. ``schema`` and ``notes`` may be set directly."""

    def __init__(self, table: Table, base: TableVersion):
        self.base = base
        self.schema = base.schema
        self.paths = list(base.paths)
        self.notes = dict(base.notes)
        self.written: dict[str, ManagedFolder] = {}
        self.folder = table.folder
        self._drafts: list[ManagedFolder] = []

    def read(
        self, paths: Iterable[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Like :meth:`Table.read`, but read the base version with this transaction's schema."""
        paths = self.base.paths if paths is None else paths
        return _scan_files(self.folder, self.schema, paths, with_file)

    def add(self, df: DataFrame, audit: AuditHook | None = None) -> int:
        """Write ``df`` as new data files and return the row count."""
        row_count = self._write(df, self.folder)
        if audit:
            audit()
        return row_count

    def add_sliced(
        self, df: DataFrame, label: Column | str, regroup: bool = True
    ) -> int:
        """Write ``df`` partitioned by ``label``, such as a date, with one folder per value.

        ``label`` is an expression or the name of an extra column that is not stored. ``regroup``
        rebalances the data so that a small partition gets one file and a large one is split across
        tasks. Disable it to avoid the shuffle when the rows are already clustered by ``label``.
        """
        is_column_name = isinstance(label, str)
        df = (
            df.withColumnRenamed(label, _PARTITION_COLUMN)
            if is_column_name
            else df.withColumn(_PARTITION_COLUMN, label)
        )
        return self._write(
            df.hint("rebalance", _PARTITION_COLUMN) if regroup else df, self.folder
        )

    def put_slice(
        self, df: DataFrame, label: str, kind: str = _PARTITION_COLUMN
    ) -> int:
        """Overwrite one partition with ``df``, stored in the folder ``<kind>=<label>``."""
        self.drop_slices([label])
        return self._write(df, self.folder / f"{kind}={escape_path_segment(label)}")

    def attach(self, name: str, df: DataFrame) -> None:
        """Store metadata too large for the manifest as a Parquet sidecar, hidden from readers."""
        pending_folder = (self.folder / _ATTACHMENTS_DIR).fresh(name)
        self._drafts.append(pending_folder)
        df.write.parquet(pending_folder.uri)
        path = f"{_ATTACHMENTS_DIR}/{pending_folder.name}"
        self.written[path] = pending_folder
        self.notes[_ATTACHMENTS_DIR] = {
            **self.notes.get(_ATTACHMENTS_DIR, {}),
            name: path,
        }

    def attached(self, name: str, schema: StructType) -> DataFrame:
        """Read the latest attachment with this name, or return an empty DataFrame if none."""
        path = self.notes.get(_ATTACHMENTS_DIR, {}).get(name)
        return _scan_files(self.folder, schema, [path] if path else [], with_file=False)

    def clear(self) -> None:
        self.paths, self.notes = [], {}

    def drop_slices(self, labels: Iterable[str | None]) -> None:
        labels = set(labels)
        self.paths = [
            path for path in self.paths if parse_partition_label(path) not in labels
        ]

    def drop_files(self, files: Iterable[str]) -> None:
        """Drop files by their ``_stored_file`` path, keeping the other files in their folders."""
        files = set(files)
        affected_folders = {file.rpartition("/")[0] for file in files}
        paths = []
        for path in self.paths:
            if path in affected_folders:
                paths += [
                    f"{path}/{name}" for name in (self.folder / path).data_files()
                ]
            else:
                paths.append(path)
        self.paths = [path for path in paths if path not in files]

    def replace_files(self, files: Collection[str], df: DataFrame) -> int:
        """Replace the given files with ``df``. They must be unpartitioned or in a batch partition."""
        self.require_unsliced(files)
        self.drop_files(files)
        return self.add(df)

    def require_unsliced(self, paths: Iterable[str]) -> None:
        if any(
            parse_partition_label(path) is not None and not is_batch_partition(path)
            for path in paths
        ):
            raise FerryError(
                f"{self.folder} is stored in slices, which this change would not keep"
            )

    def abandon(self) -> None:
        """Roll back by deleting the files that this transaction wrote."""
        for pending_folder in self._drafts:
            pending_folder.discard()

    def _write(self, df: DataFrame, parent: Folder) -> int:
        is_partitioned = _PARTITION_COLUMN in df.columns
        self._require_columns(
            StructType([f for f in df.schema if f.name != _PARTITION_COLUMN])
        )
        pending_folder = parent.fresh("rows")
        self._drafts.append(pending_folder)
        df, metrics = observe_metrics(df)
        df.write.parquet(
            pending_folder.uri,
            partitionBy=_PARTITION_COLUMN if is_partitioned else None,
        )
        if not metrics["rows"]:
            pending_folder.discard()
            return 0
        for folder in (
            map(pending_folder.part, pending_folder.names())
            if is_partitioned
            else [pending_folder]
        ):
            path = folder.uri.removeprefix(f"{self.folder.uri}/")
            self.paths.append(path)
            self.written[path] = folder
        return metrics["rows"]

    def _require_columns(self, schema: StructType) -> None:
        if self.schema is None:
            self.schema = schema
        elif not is_same_type(schema, self.schema):
            actual = schema.simpleString()
            expected = self.schema.simpleString()
            raise SchemaMismatchError(
                f"rows of {actual} do not fit a table of {expected}"
            )


def _scan_files(
    root: Folder, schema: StructType, paths: Iterable[str], with_file: bool
) -> DataFrame:
    if patterns := [(root / path).pattern for path in paths]:
        df = root.spark.read.schema(schema).parquet(*patterns, recursiveFileLookup=True)
        return (
            df.withColumn(STORED_FILE_COLUMN, root.relative_file()) if with_file else df
        )
    df = create_empty_df(root.spark, schema)
    return (
        df.withColumn(STORED_FILE_COLUMN, F.lit(None).cast("string"))
        if with_file
        else df
    )


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"
