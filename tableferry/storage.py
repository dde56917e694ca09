"""Folder operations on any file system Spark supports, through the Hadoop FileSystem API.

This module handles only paths and small JSON records; table data always goes through Spark.

A :class:`Folder` cannot delete anything. Deletion requires a :class:`ManagedFolder`, obtained
through :meth:`Folder.fresh`, so the library can only delete what it created in the current run.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

_MANY_FILES_THRESHOLD = 32


def escape_path_segment(name: str) -> str:
    """Percent-encode a name as a single, non-hidden path segment. Ordinary names are unchanged."""
    return re.sub(r"[%/:=]|^[._]", lambda match: f"%{ord(match[0]):02X}", name)


def name_of_folder(segment: str) -> str:
    """Decode a path segment encoded by :func:`escape_path_segment`."""
    return unquote(segment)


def hash_file_names(names: Iterable[str]) -> str:
    """Return an order-independent SHA-256 digest of the file names."""
    return hashlib.sha256("/".join(sorted(names)).encode()).hexdigest()


def percent_decode(path: Column) -> Column:
    """Decode the ``%XX`` escapes in a path. Paths without any skip the expensive decoding."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


class _FileSystem:
    """The Hadoop file system client for a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.client = self.path(location).getFileSystem(hadoop_conf)


class Folder:
    """A location given as a path or URI. It need not exist yet."""

    def __init__(
        self, spark: SparkSession, location: str, _fs: _FileSystem | None = None
    ):
        self.spark = spark
        self.uri = str(location)
        self._files = _fs or _FileSystem(spark, self.uri)
        if _fs is None:
            self.uri = self._files.client.makeQualified(self._path()).toString()

    def __truediv__(self, relative_path: str) -> Folder:
        return Folder(self.spark, self._child(relative_path), self._files)

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, as Spark's readers require."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def exists(self) -> bool:
        return self._files.client.exists(self._path())

    def is_file(self) -> bool:
        return self._files.client.isFile(self._path())

    def create(self) -> None:
        self._files.client.mkdirs(self._path())

    def contents(self) -> tuple[list[str], list[str]]:
        """Return the sorted names of non-hidden direct children as ``(folders, files)``."""
        folders, files = [], []
        for entry in (
            self._files.client.listStatus(self._path()) if self.exists() else []
        ):
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                (folders if entry.isDirectory() else files).append(name)
        return sorted(folders), sorted(files)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden direct children."""
        return sorted(name for names in self.contents() for name in names)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the paths under this folder that match a glob."""
        uris = (entry.getPath().toString() for entry in self._matches(pattern))
        return [Folder(self.spark, uri, self._files) for uri in uris]

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob, without fetching their names."""
        return len(self._matches(pattern))

    def data_files(self, exclude: Collection[str] = ()) -> list[str]:
        """Recursively list non-hidden files as relative paths, using Spark's parallel listing.

        Direct subfolders named in ``exclude`` are skipped.
        """
        roots = (
            [self / name for name in self.names() if name not in exclude]
            if exclude
            else [self]
        )
        if not (roots and self.exists()):
            return []
        patterns = [root.pattern for root in roots]
        listing_df = self.spark.read.load(
            patterns, "binaryFile", recursiveFileLookup=True
        )
        return self._files_read_by(listing_df)

    def scan(self, reader: DataFrameReader, files: Sequence[str]) -> DataFrame:
        """Read exactly the given files, whose paths are relative to this folder.

        Spark looks up each path individually, so a folder with many requested files is loaded by
        its folder path instead. If that picks up any extra files, fall back to the explicit list.
        """

        def resolve(path: str) -> Folder:
            return self / path if path else self

        def load(paths: Iterable[str]) -> DataFrame:
            return reader.load(
                [resolve(path).pattern for path in paths], recursiveFileLookup=True
            )

        file_counts = Counter(map(posixpath.dirname, files))
        large_dirs = (
            folder
            for folder, count in file_counts.items()
            if count > _MANY_FILES_THRESHOLD
        )
        if bulk_dirs := {
            name
            for name in large_dirs
            if len(resolve(name).data_files()) == file_counts[name]
        }:
            df = load(
                [
                    *bulk_dirs,
                    *(
                        file
                        for file in files
                        if posixpath.dirname(file) not in bulk_dirs
                    ),
                ]
            )
            if self._files_read_by(df) == sorted(files):
                return df
        return load(files)

    def date_files(self, modified_at: datetime) -> None:
        """Set the modification time of all data files under this folder."""
        for file in self.data_files():
            self._files.client.setTimes(
                (self / file)._path(), int(modified_at.timestamp() * 1000), -1
            )

    def relative_file(self) -> Column:
        """Return each row's source file path relative to this folder, for a scan of files under it."""
        start = len(self._path().toUri().toString().rstrip("/").encode()) + 2
        # Slice as bytes: finding a character offset in every row would be ten times slower.
        path = F.col("_metadata.file_path").cast("binary")
        return percent_decode(F.substr(path, F.lit(start)).cast("string"))

    def read_record(self, name: str) -> Any:
        """Read and parse the JSON file ``name`` in this folder."""
        stream = self._files.client.open((self / name)._path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_record(self, name: str, record: Any) -> bool:
        """Atomically write the JSON file ``name``. If it exists, leave it as is and return False."""
        temp_file = self.fresh("_draft")
        stream = self._files.client.create(temp_file._path(), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if temp_file.publish_as(self / name) is None:
            temp_file.discard()
            return False
        return True

    def fresh(self, prefix: str) -> ManagedFolder:
        """Return a new, uniquely named path under this folder, owned by the caller."""
        return ManagedFolder(
            self.spark, self._child(f"{prefix}-{uuid.uuid4().hex}"), self._files
        )

    def _child(self, relative_path: str) -> str:
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(
                f"{relative_path!r} does not name something inside {self.uri}"
            )
        return f"{self.uri.rstrip('/')}/{relative_path}"

    def _path(self):
        return self._files.path(self.uri)

    def _matches(self, pattern: str):
        return (
            self._files.client.globStatus(self._files.path(f"{self.pattern}/{pattern}"))
            or []
        )

    def _files_read_by(self, df: DataFrame) -> list[str]:
        start = len(self._path().toUri().getRawPath().rstrip("/")) + 1
        # Join the URIs in the JVM, because fetching an array takes one Py4J call per element.
        string_utils = self.spark._jvm.org.apache.hadoop.util.StringUtils
        uris = string_utils.join(" ", df._jdf.inputFiles()).split(" ")
        return sorted(unquote(urlsplit(uri).path[start:]) for uri in uris if uri)


class ManagedFolder(Folder):
    """A location created by the current run, which can therefore publish or delete it."""

    def part(self, name: str) -> ManagedFolder:
        """Return a managed handle to a child that the current run wrote in this folder."""
        return ManagedFolder(self.spark, self._child(name), self._files)

    def publish_as(self, destination: Folder) -> ManagedFolder | None:
        """Rename to ``destination``. Return None if it already exists or the rename fails."""
        if destination.exists() or not self._files.client.rename(
            self._path(), destination._path()
        ):
            return None
        return ManagedFolder(self.spark, destination.uri, self._files)

    def discard(self) -> None:
        self._files.client.delete(self._path(), True)

    def discard_at_exit(self) -> None:
        """Create the folder now and delete it when the application exits."""
        self.create()
        self._files.client.deleteOnExit(self._path())
