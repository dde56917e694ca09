"""Streaming ingestion of staged files."""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.concurrency import run_in_parallel
from tableferry.frames import estimate_size_bytes
from tableferry.functions.lineage import LOADED_AT, SOURCE_FILE, load_timestamp
from tableferry.operators.joins import filter_by_keys
from tableferry.operators.json_lines import LINE_KEY, JsonSink, read_lines
from tableferry.operators.reconcile import is_file_created_event
from tableferry.scratch import Materializer, PartitionedScratch, ScratchScope
from tableferry.sinks.table import Table
from tableferry.storage import Folder
from tableferry.streaming.dedup import deduplicate_stream
from tableferry.streaming.runner import StreamConfig

# Takes a DataFrame of distinct paths and returns those files' lines, with `file_path` and
# `line_no`. The second argument can be used to materialize intermediate results.
StageReader = Callable[[DataFrame, Materializer], DataFrame]

_BYTES_PER_BUCKET = 8 << 20
_MAX_BUCKETS = 1 << 16


def ingest_json_lines(
    lines: DataFrame, sink: JsonSink, config: StreamConfig
) -> StreamingQuery:
    """Load a stream of JSON lines into a typed table, dropping duplicates however late they arrive.

    Invalid lines go to the sink's quarantine and never fail the stream.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with ScratchScope(sink.target.spark) as scratch:
            sink.store(scratch.keep(sink.parse(batch_df)), batch_label)

    return config.start(
        deduplicate_stream(lines.select(*LINE_KEY, "raw_line"), LINE_KEY), write_batch
    )


def ingest_on_notification(
    notifications: DataFrame,
    stage_reader: StageReader,
    target: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Load each file's lines when its first file-created notification arrives.

    Duplicate notifications, other event types and paths with no lines are ignored. The state store
    holds one entry per file.
    """

    def write_batch(paths_df: DataFrame, batch_label: str) -> None:
        with ScratchScope(target.spark) as scratch:
            lines = stage_reader(scratch.keep(paths_df), scratch.keep)
            with_lineage = lines.withColumns(
                {LOADED_AT: load_timestamp(), SOURCE_FILE: F.col("file_path")}
            )
            target.put_batch(with_lineage.drop("file_path"), batch_label)

    created_files = notifications.where(is_file_created_event()).select("file_path")
    return config.start(deduplicate_stream(created_files, ["file_path"]), write_batch)


def make_folder_reader(root: Folder) -> StageReader:
    """Create a reader for text files under ``root`` that opens only the files listed in a batch."""

    def file_exists(path: str) -> bool:
        try:
            return (root / path).is_file()
        except ValueError:
            return False

    def read_batch(paths_df: DataFrame, materialize: Materializer) -> DataFrame:
        paths = [path for (path,) in paths_df.toLocalIterator()]
        exists_mask = run_in_parallel(root.spark, file_exists, paths)
        return read_lines(root, list(compress(paths, exists_mask)), materialize)

    return read_batch


def make_table_reader(read_table: Callable[[], DataFrame]) -> StageReader:
    """Create a reader for a growing table of lines, calling ``read_table`` for each batch."""
    return lambda paths_df, _materialize: filter_by_keys(
        read_table(), paths_df
    ).dropDuplicates(list(LINE_KEY))


def make_bucketed_reader(
    lines: DataFrame, num_buckets: int | None = None
) -> StageReader:
    """Create a reader for static lines, bucketed once by path so each batch can prune buckets."""
    num_buckets = num_buckets or min(
        estimate_size_bytes(lines) // _BYTES_PER_BUCKET + 1, _MAX_BUCKETS
    )
    bucket = F.pmod(F.xxhash64("file_path"), num_buckets)
    partitions = PartitionedScratch(lines, bucket)

    def read_batch(paths_df: DataFrame, materialize: Materializer) -> DataFrame:
        bucket_ids = [
            bucket_id for (bucket_id,) in paths_df.select(bucket).distinct().collect()
        ]
        return make_table_reader(lambda: partitions.read(*bucket_ids))(
            paths_df, materialize
        )

    return read_batch
