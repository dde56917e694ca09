"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document has a few *half
keys*, and each pair of half keys forms the key of one table (Andoni and Indyk, 2006), so the number
of minhashes grows with the square root of the number of tables.

Documents that share a table key are candidates, and every edge is verified on the full shingle
sets. To avoid an all-pairs comparison in large buckets, candidates are resolved in three steps:

1. Compare each candidate with the most central document it shares a key with. This connects a
   cluster of near-identical documents in linear time.
2. Among documents that still share a key with another component, prune those with too few shingles
   in other components to reach the threshold. This eliminates buckets caused by boilerplate.
3. Compare the remaining documents exhaustively, in tiles of bounded size.

No step drops an edge that would change the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    group_sums,
    list_array,
    mix64,
    run_offsets,
    rebatch_by_key,
)
from tableferry.llm.components import connected_components, local_connected_components
from tableferry.llm.corpus import (
    CheckpointScope,
    hint_exploded_join,
    restore_input_columns,
    with_document_key,
    pack_non_text_columns,
    filter_by_ids,
    store,
    select_texts,
)
from tableferry.llm.texts import RaggedArray, TextBuffer, ngram_hashes, split_batches
from tableferry.llm.tiles import assign_tiles
from tableferry.scratch import Materializer

# A shingle set is keyed by its first document's id and text hash, so different texts with the same
# id are searched separately.
_TEXT_KEY = ["node", "text_hash"]
_SET_COLUMNS = [*_TEXT_KEY, "n_shingles"]
_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, low long, high long, halves array<long>"

# Fixed per-document overhead, in shingles, added when computing a tile's weight.
_DOCUMENT_WEIGHT = 200
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match at a Jaccard similarity of at least ``percent``.

    The defaults build 378 tables from 84 minhashes, where standard banding would need 2,268. The
    false negative rate is 1 in 200,000 at the threshold and 1 in 8 billion at 85 percent.
    """

    percent: int = 75
    shingle_words: int = 5
    half_keys: int = 28
    hashes_per_half: int = 3
    block_shingles: int = 100_000
    seed: int = 0

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that a pair with this similarity shares fewer than two half keys."""
        p_match = jaccard**self.hashes_per_half
        return (1 - p_match) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * p_match
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is represented by the 64-bit hashes of its distinct shingles after ASCII
    lowercasing. A document shorter than one shingle uses all its words as a single shingle. The
    component id is the smallest document id in the component, and that document is kept. Texts that
    are null or have no words match nothing. Rows with the same id count as one document, which can
    match through any of its texts. Rows with a null id get a null component and are kept.
    """
    with CheckpointScope(docs.sparkSession) as checkpoints:
        sketch_fn = partial(_compute_sketches, similarity=similarity)
        sketches = checkpoints.keep(
            select_texts(docs, "doc_id", "text_hash").mapInArrow(
                sketch_fn, _SKETCH_SCHEMA
            )
        )

        # Deduplicate identical shingle sets by digest, so only the first of each is searched.
        eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_cols = ["low", "high"]
        shingle_sets = eligible.groupBy(*digest_cols, "n_shingles").agg(
            F.min(F.struct(F.col("doc_id").alias("node"), "text_hash")).alias("first"),
            F.count("*").alias("copies"),
            F.first("halves").alias("halves"),
        )
        shingle_sets = checkpoints.keep(
            shingle_sets.select("*", "first.*").drop("first")
        )
        exact_duplicates = eligible.join(
            shingle_sets.where("copies > 1").select(*digest_cols, "node"), digest_cols
        )
        edges = _find_duplicate_edges(
            docs, shingle_sets, similarity, checkpoints.keep
        ).union(exact_duplicates.select("doc_id", "node"))
        labels = connected_components(checkpoints.keep(edges), checkpoints.keep).toDF(
            "doc_id", "component"
        )

        component = F.coalesce("component", "doc_id")
        return store(
            sketches.join(labels, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, plus all rows with a null id.

    If several rows share the kept id, the one whose text sorts last is retained.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    rows = pack_non_text_columns(docs)
    first_per_id = (
        rows.where("doc_id IS NOT NULL")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    deduplicated = first_per_id.join(duplicate_ids, "doc_id", "left_anti").drop("place")
    columns = restore_input_columns(docs, {"text": F.col("text")})
    return deduplicated.unionByName(rows.where("doc_id IS NULL")).select(columns)


def _find_duplicate_edges(
    docs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same components as verifying every candidate pair."""
    candidates = materialize(_filter_shared_half_keys(shingle_sets, materialize))
    texts = with_document_key(docs).select(
        F.col("doc_id").alias("node"), "text_hash", "text"
    )
    texts = materialize(filter_by_ids(texts, candidates.select("node")).distinct())

    def verify_buckets(members: DataFrame) -> DataFrame:
        weight = F.col("n_shingles") + _DOCUMENT_WEIGHT
        tiles = assign_tiles(
            materialize(members),
            "text_hash",
            weight,
            similarity.block_shingles,
            materialize,
        )
        verify_fn = partial(_verify_candidates, similarity=similarity)
        return tiles.sortWithinPartitions("tile").mapInArrow(
            verify_fn, "a long, b long"
        )

    centre_edges = materialize(
        verify_buckets(
            _bucket_by_centre(candidates, materialize).join(texts, _TEXT_KEY)
        )
    )
    labels = connected_components(centre_edges, materialize)
    component = F.coalesce("component", "node").alias("component")
    labelled = materialize(
        candidates.join(labels, "node", "left").select(
            *_SET_COLUMNS, "halves", component
        )
    )

    unresolved = materialize(
        _find_unresolved_sets(labelled, materialize).join(texts, _TEXT_KEY)
    )
    remaining = materialize(
        _prune_by_overlap_bound(unresolved, similarity, materialize)
    )
    edges = labels.toDF("a", "b")
    if remaining.isEmpty():
        return edges
    return edges.union(verify_buckets(_bucket_by_shared_hubs(remaining, materialize)))


def _filter_shared_half_keys(
    shingle_sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Drop half keys unique to one set, then keep the sets that have at least two left.

    A table key built from an unshared half key cannot collide. A lower ``remoteness`` means a set's
    half keys are more widely shared; its low bits come from the text hash and break ties.
    """
    half_keys = shingle_sets.select(*_SET_COLUMNS, F.explode("halves").alias("half"))
    shared_keys = materialize(half_keys.groupBy("half").count().where("count > 1"))
    centrality = F.sum(F.floor(16 * F.log2("count")))
    remoteness = F.pmod("text_hash", 1 << 40) - F.shiftleft(centrality, 40)
    return (
        half_keys.join(hint_exploded_join(shared_keys), "half")
        .groupBy(*_SET_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("half")).alias("halves"),
            remoteness.alias("remoteness"),
        )
        .where(F.size("halves") > 1)
    )


def _find_mixed_buckets(
    candidates: DataFrame, col_name: str, materialize: Materializer
) -> DataFrame:
    """Return members of buckets where ``col_name`` varies, with the bucket minimum as ``least``."""
    later_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    members = (
        candidates.select("*", F.posexplode("halves").alias("place", "first"))
        .select("*", F.explode(later_halves).alias("second"))
        .select(
            *candidates.drop("halves").columns,
            F.xxhash64("first", "second").alias("key"),
        )
    )
    ranges = members.groupBy("key").agg(
        F.min(col_name).alias("least"), F.max(col_name).alias("most")
    )
    # Materialize so that both sides of the join are shuffled and Spark can split skewed keys.
    return members.join(
        hint_exploded_join(materialize(ranges.where("least < most").drop("most"))),
        "key",
    )


def _bucket_by_centre(candidates: DataFrame, materialize: Materializer) -> DataFrame:
    """Bucket each set with the most central set it shares a key with. Only centres are active."""
    non_central = _find_mixed_buckets(candidates, "remoteness", materialize).where(
        "least < remoteness"
    )
    members = materialize(
        non_central.groupBy(*_SET_COLUMNS).agg(F.min("least").alias("bucket"))
    )
    centres = candidates.select(*_SET_COLUMNS, F.col("remoteness").alias("bucket"))
    centres = centres.join(members.select("bucket").distinct(), "bucket", "left_semi")
    members = members.withColumn("active", F.lit(False))
    return members.unionByName(centres.withColumn("active", F.lit(True)))


def _find_unresolved_sets(
    candidates: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the sets that share a key with another component.

    ``hubs`` holds the minimum component id of each such bucket, so any two sets in the same bucket
    share a hub.
    """
    members = _find_mixed_buckets(candidates, "component", materialize)
    return members.groupBy(*_SET_COLUMNS, "component").agg(
        F.collect_set("least").alias("hubs")
    )


def _prune_by_overlap_bound(
    unresolved: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Keep the sets that share enough shingles with other components to reach the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], similarity)
            shingles = pa.array(shingle_sets.values.view(np.int64))
            yield batch.drop_columns("text").take(shingle_sets.owners).append_column(
                "shingle", shingles
            )

    # A text hash collision would merge the counts, which can only let more sets through.
    texts = unresolved.select("text_hash", "component", "text")
    shingles = texts.mapInArrow(
        explode_shingles, "text_hash long, component long, shingle long"
    )
    is_cross_component = (F.min("component") < F.max("component")).alias("is_foreign")
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(is_cross_component).where("is_foreign")
    )
    overlap_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("text_hash")
        .count()
    )
    can_reach_threshold = 100 * F.col("count") >= similarity.percent * F.col(
        "n_shingles"
    )
    return (
        unresolved.join(overlap_counts, "text_hash")
        .where(can_reach_threshold)
        .drop("count")
    )


def _bucket_by_shared_hubs(
    unresolved: DataFrame, materialize: Materializer
) -> DataFrame:
    """Put sets connected through shared hubs in one bucket, to avoid comparing a pair per table.

    The largest component in each bucket is inactive, as its members need not be compared with each
    other.
    """
    hub_edges = unresolved.selectExpr("component AS a", "explode(hubs) AS b")
    component_buckets = connected_components(hub_edges, materialize).toDF(
        "component", "bucket"
    )
    component_sizes = (
        unresolved.groupBy("component").count().join(component_buckets, "component")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.count("*").alias("n_components"),
    )
    mixed_buckets = component_buckets.join(
        materialize(bucket_stats.where("n_components > 1")), "bucket"
    )
    is_active = (F.col("component") != F.col("largest")).alias("active")
    return unresolved.join(mixed_buckets, "component").select(
        *_SET_COLUMNS, "text", "bucket", is_active
    )


def _build_shingle_sets(strings: pa.Array, similarity: SimilarityConfig) -> RaggedArray:
    word_hashes = TextBuffer(pc.ascii_lower(strings)).word_hashes()
    shingles = ngram_hashes(word_hashes, similarity.shingle_words, pad=True)
    for text_idx in range(len(strings)):
        shingles.of(text_idx).sort()
    distinct_idx = run_offsets(shingles.owners, shingles.values)[:-1]
    return RaggedArray(
        shingles.values[distinct_idx], np.searchsorted(distinct_idx, shingles.offsets)
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit digest and half keys of each document's shingle set."""
    shape = (similarity.half_keys, similarity.hashes_per_half)
    multipliers = (
        np.random.default_rng(similarity.seed).integers(0, 1 << 64, shape, np.uint64)
        | 1
    )
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], similarity)
        non_empty = np.flatnonzero(shingle_sets.counts)
        starts = shingle_sets.offsets[non_empty]
        permuted = np.empty_like(shingle_sets.values)
        half_keys = np.zeros((len(batch), len(multipliers)), np.uint64)
        for key_idx, key_multipliers in enumerate(multipliers):
            half_key = mix64(np.full(len(non_empty), key_idx + 1))
            for multiplier in key_multipliers:
                np.multiply(shingle_sets.values, multiplier, out=permuted)
                half_key = mix64(half_key + np.minimum.reduceat(permuted, starts))
            half_keys[non_empty, key_idx] = half_key
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": shingle_sets.counts,
                "low": group_sums(
                    shingle_sets.values.view(np.int64), shingle_sets.offsets
                ),
                "high": group_sums(
                    mix64(shingle_sets.values).view(np.int64), shingle_sets.offsets
                ),
                "halves": list_array(
                    half_keys.view(np.int64).ravel(), np.full(len(batch), shape[0])
                ),
            }
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify the pairs in each tile and yield at most one edge per member, to its component root."""
    for rows in rebatch_by_key(split_batches(batches), "tile"):
        shingle_sets = _build_shingle_sets(rows["text"], similarity)
        nodes = rows["node"].to_numpy()
        is_active = rows["active"].to_numpy()
        roots = nodes.copy()
        sizes = shingle_sets.counts
        offsets = shingle_sets.offsets
        for start, stop in pairwise(run_offsets(rows["tile"].to_numpy())):
            set_sizes = sizes[start:stop]
            active_idx = np.flatnonzero(is_active[start:stop])
            intersections = _count_intersections(
                shingle_sets.values[offsets[start] : offsets[stop]],
                set_sizes,
                active_idx,
            )
            # Equivalent to 100 * intersection >= percent * union.
            threshold = similarity.percent * (set_sizes[active_idx, None] + set_sizes)
            left, right = np.nonzero(
                (100 + similarity.percent) * intersections >= threshold
            )
            roots[start:stop] = nodes[
                start
                + local_connected_components(active_idx[left], right, len(set_sizes))
            ]
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, active_idx: np.ndarray
) -> np.ndarray:
    """Count the shingles each active set shares with every other set, using incidence matrices."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    # Skip shingles that occur in only one set, as they cannot be in any intersection.
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersections = np.zeros((len(active_idx), len(sizes)), np.int64)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        counts = doc_freqs[start : start + _MATRIX_COLUMNS]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[set_idx[: len(columns)], columns] = 1
        intersections += (incidence[active_idx] @ incidence.T).astype(np.int64)
        set_idx = set_idx[len(columns) :]
    return intersections
