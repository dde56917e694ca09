"""Remove passages that also appear in an earlier document, using a distributed suffix array.

Suffixes are range-partitioned by prefix using sampled splitters. Each bucket is sorted with
multikey quicksort, and duplicates are found from the longest common prefix (LCP) of adjacent
suffixes. A hot prefix is salted over several buckets, so its suffixes are also compared across
buckets. The suffix array is sparse but the result is exact; see :mod:`tableferry.llm.suffixes`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.llm.arrays import mix64, run_offsets
from tableferry.llm.corpus import (
    DOCUMENT_KEY,
    CheckpointScope,
    hint_exploded_join,
    with_document_key,
    store,
    select_texts,
)
from tableferry.llm.suffixes import (
    PREFIX_BYTES,
    Anchors,
    iter_anchors,
    compare_suffixes,
    record_type,
)
from tableferry.scratch import Materializer

_SAMPLES_PER_RANGE = 32
_SPAN_SCHEMA = "rank long, text_hash long, start int, end int, unsettled binary"

# Matches a truncated UTF-8 sequence at the start or end of bytes decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
)


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum length of a duplicate passage. The other settings only affect
    performance and never change the result.

    ``bucket_suffixes`` is the target number of suffixes per bucket. If more than ``max_ranges``
    buckets are needed, each range is sub-partitioned by hash to keep the splitter array small.
    Buckets are sorted in ``waves`` passes, each of which scans the corpus once and writes only its
    own share of the suffixes to disk.
    """

    min_bytes: int = 50
    bucket_suffixes: int = 60_000
    max_ranges: int = 16_384
    waves: int = 3

    def __post_init__(self) -> None:
        if not PREFIX_BYTES < self.min_bytes < 256:
            raise ValueError(f"min_bytes must be between {PREFIX_BYTES + 1} and 255")


def remove_repeated_passages(
    docs: DataFrame, repeats: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove every window of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    ``(start, end)`` UTF-8 byte offsets, the remaining ``kept_bytes``, and those bytes decoded as
    ``text``, without any partial characters left at span boundaries. Windows are matched against
    the original input and never cross document boundaries.

    Duplicates within a document are not removed. Rows that share an id are not deduplicated
    against each other, and each produces an output row. Null ids sort last. Null text is treated
    as empty, and text shorter than ``min_bytes`` is unchanged.
    """
    spans = F.coalesce("spans", F.array())
    data, size = F.col("data"), F.length("data")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.array_append(spans["start"], size)
    kept_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )

    def trim_partial_utf8(segment: Column) -> Column:
        trimmed = F.regexp_replace(
            F.decode(segment, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        return F.encode(trimmed, "ISO-8859-1")

    def concat_segments(segments: Column) -> Column:
        return F.concat_ws("", segments.cast("array<string>"))

    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        with_document_key(docs)
        .select("doc_id", *DOCUMENT_KEY, F.col("text").cast("binary").alias("data"))
        .join(_find_repeated_spans(docs, repeats), DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            size.cast("long").alias("n_bytes"),
            n_removed.cast("long").alias("n_removed"),
            spans.alias("spans"),
            concat_segments(kept_segments).cast("binary").alias("kept_bytes"),
            concat_segments(F.transform(kept_segments, trim_partial_utf8)).alias(
                "text"
            ),
        )
    )


def _find_repeated_spans(docs: DataFrame, repeats: SuffixDedupConfig) -> DataFrame:
    """Materialize and return the sorted duplicate ``spans`` of each document that has any."""
    texts = select_texts(docs, *DOCUMENT_KEY)
    splitters, lanes = _sample_splitters(texts, repeats)
    splitters_bc = docs.sparkSession.sparkContext.broadcast(splitters)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_bucket(batches, repeats)

    with CheckpointScope(docs.sparkSession) as checkpoints:
        wave_dfs = []
        for wave in range(min(repeats.waves, (len(splitters) + 1) * lanes)):
            partition_fn = partial(
                _partition_suffixes,
                repeats=repeats,
                splitters=splitters_bc,
                lanes=lanes,
                wave=wave,
            )
            buckets = texts.mapInArrow(
                partition_fn, "bucket long, suffixes binary"
            ).groupBy("bucket")
            wave_dfs.append(
                checkpoints.keep(buckets.applyInArrow(sort_bucket, _SPAN_SCHEMA))
            )
        splitters_bc.destroy()
        spans = union_all(wave_dfs)
        local_spans = spans.where("unsettled IS NULL").drop("unsettled")
        cross_bucket_spans = _find_cross_bucket_spans(
            spans.where("unsettled IS NOT NULL"), repeats, checkpoints.keep
        )
        return store(_merge_spans(local_spans.unionByName(cross_bucket_spans)))


def _sample_splitters(
    texts: DataFrame, repeats: SuffixDedupConfig
) -> tuple[np.ndarray, int]:
    """Return the boundary prefixes of evenly sized ranges and the number of buckets per range."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_suffixes = 2 * n_bytes // (repeats.min_bytes - PREFIX_BYTES + 2)
    n_buckets = estimated_suffixes // repeats.bucket_suffixes + 1
    n_ranges = min(n_buckets, repeats.max_ranges)
    sample_size = n_ranges * _SAMPLES_PER_RANGE
    sample_interval = max(1, estimated_suffixes // sample_size)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors in iter_anchors(batches, repeats.min_bytes):
            if len(sample_idx := np.flatnonzero(anchors.draws % sample_interval == 0)):
                prefixes = pa.array(anchors.leads[sample_idx].tolist(), pa.binary())
                yield pa.record_batch(
                    {"draw": anchors.draws[sample_idx], "lead": prefixes}
                )

    sample_df = (
        texts.mapInArrow(sample_prefixes, "draw long, lead binary")
        .orderBy("draw")
        .limit(2 * sample_size)
    )
    prefixes = np.sort(
        np.array(sample_df.toArrow()["lead"].to_pylist(), f"S{PREFIX_BYTES}")
    )
    splitter_idx = (
        np.arange(1, n_ranges if len(prefixes) else 1) * len(prefixes) // n_ranges
    )
    return prefixes[splitter_idx], -(-n_buckets // n_ranges)


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    repeats: SuffixDedupConfig,
    splitters: Broadcast,
    lanes: int,
    wave: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes for one pass, packed by bucket so that Spark shuffles few, large rows."""
    buckets, records, n_buffered = [], [], 0
    for anchors in iter_anchors(batches, repeats.min_bytes):
        bucket_ids, is_salted = _assign_buckets(anchors, splitters.value, lanes)
        wave_idx = np.flatnonzero(bucket_ids % repeats.waves == wave)
        buckets.append(bucket_ids[wave_idx])
        records.append(anchors.records(wave_idx, is_salted))
        n_buffered += len(wave_idx)
        if n_buffered >= 2 * repeats.bucket_suffixes:
            yield _pack_by_bucket(buckets, records)
            buckets, records, n_buffered = [], [], 0
    if n_buffered:
        yield _pack_by_bucket(buckets, records)


def _assign_buckets(
    anchors: Anchors, splitters: np.ndarray, lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's bucket id and whether its prefix is a hot key salted across buckets."""
    range_ids = np.searchsorted(splitters, anchors.leads)
    tokens = anchors.leads.view(np.uint64).reshape(-1, 2)
    sub_bucket = (mix64(mix64(tokens[:, 0]) + tokens[:, 1]) % lanes).astype(np.int64)
    bounded_idx = np.flatnonzero(range_ids < len(splitters))
    tied_idx = bounded_idx[
        splitters[range_ids[bounded_idx]] == anchors.leads[bounded_idx]
    ]
    # A prefix that occurs n times among the splitters has enough suffixes to fill about n ranges.
    n_ranges = (
        np.searchsorted(splitters, anchors.leads[tied_idx], side="right")
        - range_ids[tied_idx]
    )
    sub_bucket[tied_idx] = anchors.draws[tied_idx] % (n_ranges * lanes)
    is_salted = np.zeros(len(range_ids), bool)
    is_salted[tied_idx] = n_ranges * lanes > 1
    return range_ids * lanes + sub_bucket, is_salted


def _pack_by_bucket(
    buckets: list[np.ndarray], records: list[np.ndarray]
) -> pa.RecordBatch:
    bucket_ids = np.concatenate(buckets)
    record_size = records[0].itemsize
    order = np.argsort(bucket_ids, kind="stable")
    data = np.concatenate([chunk.view(np.uint8) for chunk in records]).reshape(
        -1, record_size
    )[order]
    offsets = run_offsets(bucket_ids[order])
    buffers = [
        None,
        pa.py_buffer((offsets * record_size).astype(np.int32)),
        pa.py_buffer(data),
    ]
    suffixes = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]], "suffixes": suffixes}
    )


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], repeats: SuffixDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield its duplicate spans and unresolved suffixes.

    A bucket far above its target size is sorted in chunks, which the cross-bucket step compares.
    """
    window_size = repeats.min_bytes
    record_dtype = record_type(repeats.min_bytes)
    buffer, is_whole = bytearray(), True
    for batch in batches:
        for packed in batch["suffixes"]:
            if len(buffer) > 4 * repeats.bucket_suffixes * record_dtype.itemsize:
                yield from compare_suffixes(
                    np.frombuffer(buffer, record_dtype), window_size, is_whole=False
                )
                buffer, is_whole = bytearray(), False
            buffer += packed.as_buffer()
    yield from compare_suffixes(
        np.frombuffer(buffer, record_dtype), window_size, is_whole
    )


def _find_cross_bucket_spans(
    unresolved: DataFrame, repeats: SuffixDedupConfig, materialize: Materializer
) -> DataFrame:
    """Find duplicate spans among suffixes whose prefix is spread over several buckets or chunks.

    Periodic text has the same suffix at many positions, so suffixes are deduplicated before their
    windows are compared.
    """
    suffix_key = ["rank", "unsettled"]
    window_size = repeats.min_bytes
    offset = F.explode(F.sequence(F.lit(0), F.length("unsettled") - window_size)).alias(
        "offset"
    )
    window = F.substring("unsettled", F.col("offset") + 1, F.lit(window_size))
    windows = (
        unresolved.select(suffix_key)
        .distinct()
        .select("*", offset)
        .withColumn("window", window)
    )
    rank_bounds = windows.groupBy("window").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    shared_windows = hint_exploded_join(materialize(rank_bounds.where("first < last")))
    duplicates = (
        windows.join(shared_windows, "window").where("rank > first").groupBy(suffix_key)
    )
    span_bounds = materialize(
        duplicates.agg(
            F.min("offset").alias("low"), (F.max("offset") + window_size).alias("high")
        )
    )
    spans = unresolved.join(span_bounds, suffix_key)
    return spans.selectExpr(
        *DOCUMENT_KEY, "start + low AS start", "start + high AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("is_apart").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
