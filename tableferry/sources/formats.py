"""Stage file formats: reading and writing staged files, and inferring their schemas."""

from __future__ import annotations

import csv
import uuid
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import SchemaMismatchError
from tableferry.frames import observe_metrics
from tableferry.functions.columns import column
from tableferry.functions.convert import TIME_FORMATS, format_as_text
from tableferry.session import clone_session
from tableferry.storage import Folder

MAX_ROWS_PER_FILE = 250_000

_UNUSED_COLUMN_PREFIX = "_unused_column_"


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share a read schema. The schema may have column names that differ only in case."""

    schema: StructType
    files: tuple[str, ...]

    @property
    def columns(self) -> list[StructField]:
        """The columns in use, stripped of any writer metadata."""
        used = (
            field
            for field in self.schema
            if not field.name.startswith(_UNUSED_COLUMN_PREFIX)
        )
        return [StructField(field.name, field.dataType) for field in used]

    def keeping(self, names: Collection[str]) -> SchemaGroup:
        """Return a copy with columns not in ``names`` renamed as unused, to avoid collisions."""
        fields = [
            StructField(
                field.name if field.name in names else f"{_UNUSED_COLUMN_PREFIX}{i}",
                field.dataType,
            )
            for i, field in enumerate(self.schema)
        ]
        return SchemaGroup(StructType(fields), self.files)


class FileFormat(ABC):
    """Base class for stage file formats."""

    # Whether the files store column types. If not, types come from the target table definition.
    is_typed: bool

    def write(
        self, df: DataFrame, uri: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> int:
        """Write ``df`` to a new folder, limiting rows per file, and return the row count."""
        if max_rows_per_file < 1:
            raise ValueError("max_rows_per_file must be at least 1")
        df, metrics = observe_metrics(df)
        self._writer(df).option("maxRecordsPerFile", max_rows_per_file).save(uri)
        return metrics["rows"]

    def write_split(
        self, df: DataFrame, uri: str, partition_col: str, max_rows_per_file: int
    ) -> None:
        """Write ``df`` partitioned into ``<partition_col>=<value>`` folders, limiting rows per file."""
        writer = self._writer(df, partition_col).option(
            "maxRecordsPerFile", max_rows_per_file
        )
        writer.save(uri, partitionBy=partition_col)

    def read(self, root: Folder, group: SchemaGroup) -> DataFrame:
        return root.scan(
            self._reader(root.spark.read).schema(group.schema), group.files
        )

    @abstractmethod
    def layouts(self, root: Folder, files: Sequence[str]) -> list[SchemaGroup]:
        """Group files by read schema. Paths are relative to ``root``."""

    @abstractmethod
    def _reader(self, reader: DataFrameReader) -> DataFrameReader: ...

    @abstractmethod
    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter: ...


@dataclass(frozen=True)
class ParquetFormat(FileFormat):
    """Parquet files. Row groups never exceed the per-file row limit."""

    compression: str = "snappy"
    is_typed = True

    def layouts(self, root: Folder, files: Sequence[str]) -> list[SchemaGroup]:
        """Group files by schema. Spark can usually merge all footers into a single schema.

        If files conflict on a column's type or casing, bisect them until each group is compatible.
        """
        # A case-insensitive merge would collapse columns such as id and ID into one.
        session = clone_session(root.spark, {"spark.sql.caseSensitive": "true"})

        def try_merge_schemas(paths: Sequence[str]) -> StructType | None:
            try:
                return root.scan(
                    self._reader(session.read).option("mergeSchema", True), paths
                ).schema
            except Py4JJavaError as error:
                if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
                    raise
                return None

        def group_by_schema(paths: Sequence[str]) -> list[SchemaGroup]:
            schema = try_merge_schemas(paths)
            if schema is not None:
                duplicates = _find_duplicate_names(schema.names)
                if not duplicates or duplicates == _find_duplicate_names(
                    try_merge_schemas(paths[:1]).names
                ):
                    return [SchemaGroup(schema, tuple(paths))]
            return group_by_schema(paths[: len(paths) // 2]) + group_by_schema(
                paths[len(paths) // 2 :]
            )

        return group_by_schema(files)

    def _reader(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("parquet")

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        return df.write.format("parquet").option("compression", self.compression)


@dataclass(frozen=True)
class CsvFormat(FileFormat):
    """UTF-8 delimited text with a header line. Any string round-trips unchanged.

    Embedded quotes are doubled. Null is an empty field, and an empty string is a pair of quotes.
    """

    delimiter: str = ","
    quote: str = '"'
    line_separator: str = "\n"
    is_typed = False

    def layouts(self, root: Folder, files: Sequence[str]) -> list[SchemaGroup]:
        """Group files by header line, typing every column as a string."""
        reader = root.spark.read.format("text").option("lineSep", self.line_separator)
        lines_df = root.scan(reader, files)
        first_blocks_df = lines_df.where(
            F.col("_metadata.file_block_start") == 0
        ).select(
            root.relative_file().alias("file"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
        by_header = defaultdict(list)
        for file, header in (
            first_blocks_df.groupBy("file").agg(F.min_by("value", "place")).collect()
        ):
            by_header[header.removeprefix("\ufeff")].append(file)
        return [
            self._layout(header, sorted(paths))
            for header, paths in sorted(by_header.items())
        ]

    def _layout(self, header: str, files: Sequence[str]) -> SchemaGroup:
        if "\r" in header or "\n" in header:
            raise SchemaMismatchError(
                f"lines do not end in the format's {self.line_separator!r}"
            )
        names = next(
            csv.reader([header], delimiter=self.delimiter, quotechar=self.quote)
        )
        schema = StructType([StructField(name, StringType()) for name in names])
        return SchemaGroup(schema, tuple(files)).keeping(set(names) - {""})

    def _options(self) -> dict[str, object]:
        return {
            "header": True,
            "encoding": "UTF-8",
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "lineSep": self.line_separator,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            **TIME_FORMATS,
        }

    def _reader(self, reader: DataFrameReader) -> DataFrameReader:
        # Spark reads any value equal to nullValue as null, even if it is quoted. Use a random
        # sentinel that appears in no file, so that only unquoted empty fields are null.
        strict_options = {
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        options = {
            **self._options(),
            **strict_options,
            "charToEscapeQuoteEscaping": self.quote,
        }
        return reader.format("csv").options(**options)

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        text_df = df.select(
            *[
                format_as_text(column(f.name), f.dataType).alias(f.name)
                for f in df.schema
            ]
        )
        if len(df.columns) - len(partition_cols) == 1:
            # A null in a single-column file would be a blank line, which is skipped on read.
            # Pad with an unnamed column, which is not loaded.
            text_df = text_df.withColumn("", F.lit(None).cast("string"))
        return text_df.write.format("csv").options(
            **self._options(), emptyValue=self.quote * 2
        )


PARQUET = ParquetFormat()


def _find_duplicate_names(names: Sequence[str]) -> set[str]:
    """Return the lowercased names that occur more than once, ignoring case."""
    return {name for name, count in Counter(map(str.lower, names)).items() if count > 1}
