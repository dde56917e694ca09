"""Load JSON lines into a typed table by column name and quarantine invalid lines.

Input rows have ``file_path``, ``line_no`` and ``raw_line``, from a table or :func:`read_lines`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tableferry.concurrency import run_in_parallel
from tableferry.frames import create_local_df
from tableferry.functions.columns import any_true, columns
from tableferry.functions.convert import parse_text
from tableferry.functions.json import json_members
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE, load_timestamp
from tableferry.operators.joins import filter_by_keys
from tableferry.operators.load_history import LoadHistory
from tableferry.scratch import Materializer, ScratchScope, materialize
from tableferry.sinks.table import TableTransaction, Table
from tableferry.storage import Folder

LINE_KEY = ("file_path", "line_no")

MALFORMED = "malformed"
AMBIGUOUS = "ambiguous"
BAD_VALUE = "bad_value"

# JSON value kinds accepted for each Spark type family. Unlisted types accept strings.
_ACCEPTED_JSON_KINDS = {
    IntegralType: ("number",),
    FractionalType: ("number", "string"),
    BooleanType: ("boolean",),
    ArrayType: ("array",),
    MapType: ("object",),
    StructType: ("object",),
}


def read_lines(
    root: Folder, files: Sequence[str], materializer: Materializer = materialize
) -> DataFrame:
    """Read text files into numbered lines. Paths in ``files`` are relative to ``root``.

    Large files are still read in splits. A first pass counts the lines in each split to compute
    its starting line number; ``materializer`` persists those counts.
    """
    if not files:
        return create_local_df(
            root.spark, [], "file_path string, line_no int, raw_line string"
        )
    lines_df = root.scan(
        root.spark.read.format("text").option("lineSep", "\n"), files
    ).select(
        root.relative_file().alias("file_path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    split_keys = ["file_path", "start", "length"]
    file_window = Window.partitionBy("file_path").orderBy("start")
    splits_df = materializer(
        lines_df.groupBy(*split_keys)
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .withColumn("lines_before", F.sum("lines").over(file_window) - F.col("lines"))
    )
    offset = F.col("place") - F.col("first_place")
    line_no = F.when(
        offset.between(0, F.col("lines") - 1), F.col("lines_before") + offset + 1
    )
    checked_line_no = line_no.otherwise(
        F.raise_error("the files were split differently in the two passes")
    )
    return lines_df.join(splits_df, split_keys, "left").select(
        "file_path", checked_line_no.cast("int").alias("line_no"), "raw_line"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a typed ``row`` and a rejection ``reason``, which is null if valid.

    Top-level keys match columns case-insensitively. Extra keys are dropped, and a missing key or
    JSON null yields null. The first applicable reason is reported: ``malformed`` if the line is not
    exactly one object, ``ambiguous`` if two keys match one column, ``bad_value`` if a value cannot
    be converted to its column's type.
    """
    passthrough_cols = [*LINE_KEY, "raw_line"]
    fields = list(enumerate(schema))

    def find_members(name: str) -> Column:
        return F.filter(
            "members", lambda member: F.lower(member["key"]) == name.lower()
        )

    matched_df = lines_df.select(
        *passthrough_cols, json_members(F.col("raw_line")).alias("members")
    ).select(
        *passthrough_cols,
        F.col("members").isNull().alias("is_malformed"),
        *[find_members(field.name).alias(f"matches_{i}") for i, field in fields],
    )
    members = [F.get(f"matches_{i}", 0) for i, _ in fields]
    typed_df = matched_df.withColumns(
        {f"value_{i}": _value(members[i], f.dataType) for i, f in fields}
    )
    is_ambiguous = any_true(F.size(f"matches_{i}") > 1 for i, _ in fields)
    has_bad_value = any_true(
        (members[i]["kind"] != "null") & F.isnull(f"value_{i}") for i, _ in fields
    )
    reason = F.when(F.col("is_malformed"), MALFORMED).when(is_ambiguous, AMBIGUOUS)
    return typed_df.select(
        *passthrough_cols,
        reason.when(has_bad_value, BAD_VALUE).alias("reason"),
        F.struct(*[F.col(f"value_{i}").alias(field.name) for i, field in fields]).alias(
            "row"
        ),
    )


def _value(member: Column, target_type: DataType) -> Column:
    kind, text = member["kind"], member["text"]
    if isinstance(target_type, StringType):
        return F.when(kind == "string", text)
    if isinstance(target_type, VariantType):
        return F.when(kind == "string", text.cast(target_type)).otherwise(
            parse_text(text, target_type)
        )
    accepted_kinds = (
        kinds
        for base_type, kinds in _ACCEPTED_JSON_KINDS.items()
        if isinstance(target_type, base_type)
    )
    is_compatible = kind.isin(*next(accepted_kinds, ("string",))) & (
        F.trim(text) == text
    )
    return F.when(is_compatible, parse_text(text, target_type))


@dataclass(frozen=True)
class JsonSink:
    """A ``target`` table typed by ``schema`` and a ``quarantine`` table for rejected lines."""

    schema: StructType
    target: Table
    quarantine: Table

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines with this sink's schema, retaining ``raw_line`` only for rejected ones."""
        rejected_text = F.when(F.isnotnull("reason"), F.col("raw_line"))
        return parse_lines(lines_df, self.schema).withColumn("raw_line", rejected_text)

    def store(
        self, parsed_df: DataFrame, batch_id: str, loaded_at: datetime | None = None
    ) -> None:
        """Write parsed lines to both tables under ``batch_id``, replacing any earlier attempt."""
        lineage_cols = [
            load_timestamp(loaded_at).alias(LOADED_AT),
            F.col("file_path").alias(SOURCE_FILE),
            "line_no",
        ]
        valid_df = parsed_df.where(F.col("reason").isNull()).select(
            "row.*", *lineage_cols
        )
        rejected_df = parsed_df.where(F.col("reason").isNotNull()).select(
            *lineage_cols, "raw_line", "reason"
        )
        run_in_parallel(
            self.target.spark,
            lambda table_and_df: table_and_df[0].put_batch(table_and_df[1], batch_id),
            [(self.target, valid_df), (self.quarantine, rejected_df)],
        )


def load_json_lines(
    lines_df: DataFrame,
    sink: JsonSink,
    report_table: Table,
    loaded_at: datetime | None = None,
) -> int:
    """Load lines from files not yet listed in ``report_table`` and return the number of files.

    Input lines are deduplicated. One row per file is appended to ``report_table``.
    """
    with report_table.change() as txn, ScratchScope(report_table.spark) as scratch:
        lines_df = lines_df.select(*LINE_KEY, "raw_line")
        if txn.paths:
            lines_df = filter_by_keys(
                lines_df, txn.read().select("file_path"), present=False
            )
        return _load_parsed_lines(
            scratch.keep(sink.parse(lines_df.distinct())), sink, txn, loaded_at
        )


def load_json_files(
    stage_root: str,
    sink: JsonSink,
    report_table: Table,
    loaded_at: datetime | None = None,
) -> int:
    """Load a folder's files like :func:`load_json_lines`, without opening already loaded files."""
    root = Folder(report_table.spark, stage_root)
    with report_table.change() as txn, ScratchScope(report_table.spark) as scratch:
        history = LoadHistory(txn)
        new_files = history.unseen(root.data_files())
        if not new_files:
            return 0
        history.record(new_files)
        lines_df = read_lines(root, new_files, scratch.keep)
        return _load_parsed_lines(
            scratch.keep(sink.parse(lines_df)), sink, txn, loaded_at
        )


def _load_parsed_lines(
    parsed_df: DataFrame,
    sink: JsonSink,
    report_txn: TableTransaction,
    loaded_at: datetime | None,
) -> int:
    """Write parsed lines and their file report, and return the number of files.

    The report commits last and determines the batch ID, so a retry overwrites an interrupted load.
    """
    file_count = report_txn.add(_build_file_report(parsed_df))
    if file_count:
        report_id = uuid.uuid5(uuid.NAMESPACE_URL, report_txn.folder.uri).hex
        sink.store(parsed_df, f"{report_id}-{report_txn.base.number + 1}", loaded_at)
    return file_count


def _build_file_report(parsed_df: DataFrame) -> DataFrame:
    reason, line_no = columns(["reason", "line_no"])
    return parsed_df.groupBy("file_path").agg(
        F.count("*").alias("line_count"),
        F.count_if(reason.isNull()).alias("loaded_rows"),
        *[
            F.count_if(reason == r).alias(f"{r}_lines")
            for r in (MALFORMED, AMBIGUOUS, BAD_VALUE)
        ],
        F.min(F.when(reason.isNotNull(), line_no)).alias("first_bad_line"),
    )
