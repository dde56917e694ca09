"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is a partition-based edit-distance join. The segments of all lines form an index, every line
probes it with the substrings selected by :mod:`tableferry.llm.segments`, and lines that collide in
a bucket are verified by edit distance. Candidate generation shuffles only hashes; text is fetched
just for the candidate lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.llm.arrays import expand_counts, list_array, mix64, rebatch_by_key
from tableferry.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    CheckpointScope,
    rank_to_doc_id,
    restore_input_columns,
    with_document_key,
    store,
    select_texts,
)
from tableferry.llm.edit_distance import common_prefix_length
from tableferry.llm.segments import (
    LineMatchConfig,
    SubstringSelections,
    find_earliest_close_lines,
    select_line_substrings,
    select_substrings,
)
from tableferry.llm.texts import split_batches
from tableferry.llm.tiles import assign_tiles
from tableferry.scratch import Materializer

# The two halves of a line's 128-bit hash. Candidate generation identifies a line by `tag` alone.
_DIGEST_COLUMNS = ["tag", "check"]
_POSITION_TYPE = "struct<rank: long, text_hash: long, line_no: int>"
# One line in a bucket (see `SubstringSelections`). `rest` excludes the bucket's shared segment.
_MEMBER_SCHEMA = (
    f"position {_POSITION_TYPE}, line string, bucket long, active boolean, surplus long, edits long, "
    "rest string"
)
_MAX_REFINEMENT_ROUNDS = 3


def find_repeated_lines(
    docs: DataFrame, closeness: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Find exact and near-duplicate lines, pairing each with its earliest match (its source).

    Returns ``doc_id``, ``line_no``, ``source_doc_id``, ``source_line_no`` and edit ``distance``.
    Lines are split on ``\\n``, numbered from zero, and ordered by id and then by line number.
    Matching runs on the original input, so a source may itself be a duplicate. Lines without a word
    never match. Null ids sort last. Rows with the same id and text count as one document; different
    texts with the same id are ordered by their hash.
    """
    return _compute_repeats(docs, closeness).select(
        rank_to_doc_id(F.col("rank")).alias("doc_id"),
        "line_no",
        rank_to_doc_id(F.col("source.rank")).alias("source_doc_id"),
        F.col("source.line_no").alias("source_line_no"),
        "distance",
    )


def dedup_lines(
    docs: DataFrame, closeness: LineMatchConfig = LineMatchConfig(), min_copies: int = 2
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, minus the lines from :func:`find_repeated_lines`.

    ``n_removed`` counts the removed lines, and ``n_inexact`` those that differ from their source.
    Duplicates are removed only if they and their source total at least ``min_copies`` lines. A null
    text stays null, and a text with all of its lines removed becomes empty.
    """
    return _remove_repeated_lines(docs, closeness, min_copies).drop("row")


def drop_repeated_lines(
    docs: DataFrame,
    closeness: LineMatchConfig = LineMatchConfig(),
    min_copies: int = 2,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`dedup_lines` to the input rows, dropping those it strips of all their words.

    ``groups`` maps each ``doc_id`` to a ``component_id``, the smallest id in its group. A duplicate
    line is kept if it and its source are in different documents of the same group.
    """
    deduped = _remove_repeated_lines(docs, closeness, min_copies, groups)
    retained = deduped.where(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return retained.select(restore_input_columns(docs, {"text": F.col("text")}))


def _remove_repeated_lines(
    docs: DataFrame,
    closeness: LineMatchConfig,
    min_copies: int,
    groups: DataFrame | None = None,
) -> DataFrame:
    repeats = _compute_repeats(docs, closeness)
    if min_copies > 2:
        frequent_sources = store(
            repeats.groupBy("source").count().where(F.col("count") + 1 >= min_copies)
        )
        repeats = repeats.join(frequent_sources, "source", "left_semi")
    if groups is not None:
        repeats = _exclude_intra_group_repeats(repeats, groups)
    removals = repeats.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("line_no").alias("removed"),
        F.count_if(F.col("distance") > 0).alias("n_inexact"),
    )
    lines = F.col("lines")
    split_text = F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    joined = with_document_key(docs).drop("text").join(removals, DOCUMENT_KEY, "left")
    return joined.withColumn("lines", split_text).select(
        "doc_id",
        F.coalesce(deduped_text, "row.text").alias("text"),
        F.size(F.coalesce("removed", F.array())).cast("long").alias("n_removed"),
        F.coalesce("n_inexact", F.lit(0)).alias("n_inexact"),
        "row",
    )


def _exclude_intra_group_repeats(repeats: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter out repeats whose source is in a different document of the same group."""
    non_root_members = groups.where("doc_id != component_id").select(
        "doc_id", "component_id"
    )
    non_root_members = store(non_root_members.distinct())
    labelled = (
        repeats.withColumn("source_rank", F.col("source.rank"))
        .join(
            non_root_members.toDF("source_rank", "source_component"),
            "source_rank",
            "left",
        )
        .join(non_root_members.toDF("rank", "component"), "rank", "left")
    )
    is_same_group = F.col("component").eqNullSafe(
        F.coalesce("source_component", "source_rank")
    )
    is_same_document = F.col("rank") == F.col("source_rank")
    return labelled.where(is_same_document | ~is_same_group).select(repeats.columns)


def _compute_repeats(docs: DataFrame, closeness: LineMatchConfig) -> DataFrame:
    """Materialise the position, ``source`` and ``distance`` of each repeated line."""
    schema = (
        "rank long, text_hash long, line_no int, tag long, check long, "
        "segments array<long>, probes array<long>"
    )
    position = F.struct(*DOCUMENT_KEY, "line_no")
    with CheckpointScope(docs.sparkSession) as checkpoints:
        fingerprint = partial(_fingerprint_lines, closeness=closeness)
        lines = checkpoints.keep(
            select_texts(docs, *DOCUMENT_KEY).mapInArrow(fingerprint, schema)
        )
        distinct_lines = lines.groupBy(*_DIGEST_COLUMNS).agg(
            F.min(position).alias("position"), F.count("*").alias("copies")
        )
        candidates = distinct_lines.join(
            _find_colliding_keys(lines, checkpoints.keep), "tag", "left"
        )
        candidates = checkpoints.keep(
            candidates.where("copies > 1 OR keys IS NOT NULL")
        )

        fuzzy_candidates = _with_line_text(candidates.where("keys IS NOT NULL"), docs)
        members = fuzzy_candidates.mapInArrow(
            partial(_assign_line_buckets, closeness=closeness), _MEMBER_SCHEMA
        )
        matches = _find_earliest_matches(
            checkpoints.keep(members), closeness, checkpoints.keep
        )
        sources = candidates.join(matches, "position", "left").select(
            *_DIGEST_COLUMNS,
            F.coalesce("match.source", "position").alias("source"),
            F.coalesce("match.distance", F.lit(0)).alias("distance"),
        )
        repeats = lines.join(checkpoints.keep(sources), _DIGEST_COLUMNS).where(
            position != F.col("source")
        )
        return store(
            repeats.select(*DOCUMENT_KEY, "line_no", "source", "distance").distinct()
        )


def _find_colliding_keys(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Collect each ``tag``'s colliding ``keys``. A collision needs at least one indexed segment."""
    segments = lines.select("tag", F.explode("segments").alias("key"))
    probes = lines.select("tag", F.explode("probes").alias("key"))
    # Materialise so that both sides of each join are shuffled and Spark can split skewed keys.
    index = materialize(
        segments.groupBy("key").agg((F.min("tag") < F.max("tag")).alias("is_shared"))
    )
    probe_hits = materialize(probes.join(index, "key", "left_semi"))
    colliding_keys = materialize(
        index.where("is_shared")
        .select("key")
        .union(probe_hits.select("key"))
        .distinct()
    )
    collisions = probe_hits.unionByName(
        segments.join(colliding_keys, "key", "left_semi")
    )
    return collisions.groupBy("tag").agg(F.collect_set("key").alias("keys"))


def _with_line_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    lines_by_doc = lines.groupBy(
        *[F.col("position")[name].alias(name) for name in DOCUMENT_KEY]
    ).agg(F.collect_list(F.struct("position", "keys")).alias("wanted"))
    matched_docs = (
        with_document_key(docs)
        .select(*DOCUMENT_KEY, "text")
        .join(lines_by_doc, DOCUMENT_KEY)
    )
    return (
        matched_docs.dropDuplicates(DOCUMENT_KEY)
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
        .select(
            "position", F.col("lines")[F.col("position.line_no")].alias("line"), "keys"
        )
    )


def _find_earliest_matches(
    members: DataFrame, closeness: LineMatchConfig, materialize: Materializer
) -> DataFrame:
    """Find the earliest matching line, if any, for each ``position`` across all of its buckets.

    Lines generated from one template skew the buckets of its fixed text. Shared text cannot add to
    their edit distance, so it is stripped and the join is repeated on the remainder. Buckets that
    are still oversized after that are compared in tiles.
    """
    finalized_members = []
    for _ in range(_MAX_REFINEMENT_ROUNDS):
        min_slack = F.min(
            F.when(F.col("active"), F.length("rest") - F.col("edits"))
        ).alias("room")
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("lines"), min_slack
        )
        oversized_buckets = materialize(
            bucket_stats.where(f"lines > {closeness.bucket_lines} AND room > 1")
        )
        if oversized_buckets.isEmpty():
            break
        finalized_members.append(members.join(oversized_buckets, "bucket", "left_anti"))
        members = materialize(
            _split_buckets(
                members.join(oversized_buckets, "bucket", "left_semi"), materialize
            )
        )

    members = union_all([*finalized_members, members]).select(
        "bucket", "active", "position", "line"
    )
    tiles = assign_tiles(
        members, "position", F.lit(1), closeness.bucket_lines, materialize
    )
    matches = tiles.sortWithinPartitions("tile", "position").mapInArrow(
        partial(_verify_candidates, closeness=closeness),
        f"position {_POSITION_TYPE}, source {_POSITION_TYPE}, distance int",
    )
    return matches.groupBy("position").agg(
        F.min(F.struct("source", "distance")).alias("match")
    )


def _split_buckets(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, and re-bucket by its segments."""
    rest = F.col("rest")
    # The common prefix of a set of strings equals that of its lexicographic minimum and maximum.
    bounds = members.groupBy("bucket").agg(
        F.array(F.min(rest), F.max(rest)).alias("heads"),
        F.array(F.min(F.reverse(rest)), F.max(F.reverse(rest))).alias("tails"),
        F.min(F.length(rest) - F.col("surplus")).alias("shortest"),
    )
    affix_lengths = materialize(
        bounds.mapInArrow(_compute_common_affixes, "bucket long, head long, tail long")
    )
    stripped = F.substring(
        rest, F.col("head") + 1, F.length(rest) - F.col("head") - F.col("tail")
    )
    return (
        members.join(affix_lengths, "bucket")
        .withColumn("rest", stripped)
        .mapInArrow(_refine_buckets, _MEMBER_SCHEMA)
    )


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], closeness: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each line's position, digest and keys. Only the first copy in a batch gets keys."""
    for batch in split_batches(batches):
        split_texts = pc.split_pattern(batch["text"], "\n")
        doc_index, line_no = expand_counts(pc.list_value_length(split_texts).to_numpy())
        non_blank = np.flatnonzero(
            pc.binary_length(pc.ascii_trim_whitespace(split_texts.flatten()))
        )
        lines = split_texts.flatten().take(non_blank)
        encoded = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, encoded))
        tag, check = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()

        selections = select_line_substrings(
            lines, np.sort(np.unique(tag, return_index=True)[1]), closeness
        )
        columns = {
            name: batch[name].take(doc_index[non_blank]) for name in DOCUMENT_KEY
        }
        columns |= {
            "line_no": line_no[non_blank].astype(np.int32),
            "tag": tag,
            "check": check,
        }
        for name, mask in ("segments", selections.active), (
            "probes",
            ~selections.active,
        ):
            counts = np.bincount(selections.row[mask], minlength=len(lines))
            columns[name] = list_array(selections.bucket[mask], counts)
        yield pa.record_batch(columns)


def _assign_line_buckets(
    batches: Iterator[pa.RecordBatch], closeness: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Assign candidate lines to the buckets of their colliding keys."""
    for batch in split_batches(batches, column="line"):
        selections = select_line_substrings(
            batch["line"], np.arange(len(batch)), closeness
        )
        has_collision = np.isin(selections.bucket, batch["keys"].flatten())
        yield _build_member_batch(batch, "line", selections.where(has_collision))


def _compute_common_affixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix and suffix lengths that can be stripped from every string in a bucket."""
    for batch in batches:
        prefix_len, suffix_len = (
            np.array(
                [common_prefix_length(*pair) for pair in batch[name].to_pylist()],
                np.int64,
            )
            for name in ("heads", "tails")
        )
        min_len = batch["shortest"].to_numpy()
        prefix_len = np.minimum(prefix_len, min_len)
        suffix_len = np.minimum(suffix_len, min_len - prefix_len)
        yield pa.record_batch(
            {"bucket": batch["bucket"], "head": prefix_len, "tail": suffix_len}
        )


def _refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, column="line"):
        surplus = batch["surplus"].to_numpy()
        edits = batch["edits"].to_numpy()
        selections = select_substrings(
            batch["rest"], np.arange(len(batch)), surplus, edits
        )
        bucket = (
            selections.bucket
            + mix64(batch["bucket"].to_numpy()).view(np.int64)[selections.row]
        )
        active = selections.active & np.asarray(batch["active"])[selections.row]
        yield _build_member_batch(
            batch, "rest", selections._replace(bucket=bucket, active=active)
        )


def _build_member_batch(
    batch: pa.RecordBatch, text_column: str, selections: SubstringSelections
) -> pa.RecordBatch:
    strings = batch[text_column].to_pylist()
    spans = zip(
        selections.row.tolist(), selections.start.tolist(), selections.stop.tolist()
    )
    remainders = [
        strings[row][:start] + strings[row][stop:] for row, start, stop in spans
    ]
    columns = {name: batch[name].take(selections.row) for name in ("position", "line")}
    columns |= {
        name: getattr(selections, name)
        for name in ("bucket", "active", "surplus", "edits")
    }
    return pa.record_batch(columns | {"rest": pa.array(remainders, batch["line"].type)})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], closeness: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each line's earliest match within its tile. Input must be sorted by tile and position."""
    for rows in rebatch_by_key(split_batches(batches, column="line"), "tile"):
        if matches := list(find_earliest_close_lines(rows, closeness)):
            repeat_indices, source_indices, distances = np.array(
                matches, np.int32
            ).T.copy()
            positions = rows["position"].combine_chunks()
            columns = [
                positions.take(repeat_indices),
                positions.take(source_indices),
                distances,
            ]
            yield pa.record_batch(columns, names=["position", "source", "distance"])
