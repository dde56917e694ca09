"""Mix the sources of a corpus to target weights, with a cap on the epochs of each source.

A word budget is allocated by weight. A source that would exceed the epoch limit is capped, and its
shortfall is redistributed among the other sources until all targets can be met. Each source then
contributes full epochs of all its documents, plus a seeded sample for the final partial epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.frames import ensure_parallelism
from tableferry.llm.corpus import (
    WORD_PATTERN,
    CheckpointScope,
    with_document_key,
    store,
)
from tableferry.operators.joins import null_safe_join, lookup_join
from tableferry.scratch import Materializer

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "source"]


@dataclass(frozen=True)
class MixConfig:
    """Target ``budget`` times the corpus word count, using each document at most ``max_epochs`` times."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of zero or more, and at least one epoch"
            )


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code-point order, nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # Number the rows of each range partition separately, so that no single task gets all sources.
    partitioned = store(sorted_sources.withColumn("range", F.spark_partition_id()))
    partition_sizes = partitioned.groupBy("range").count()
    offsets = partition_sizes.select(
        "range", _before("count", Window.orderBy("range")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy(F.asc_nulls_last("source"))
    )
    cycle_index = ((F.col("offset") + row_number - 1) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(value) for value in weight_cycle]), cycle_index).alias(
        "weight"
    )
    return partitioned.join(offsets, "range").select("source", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how often each document appears in the mix, given ``(source, weight)`` rows.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, ``source`` and ``repetitions``. Documents are never split, so a source can miss its
    target by up to half a document. Sampling is deterministic for a given seed and set of rows.

    Null is a valid source or id. Rows with the same id, source and text count as one document.
    Multiple weights for a source are summed, and a source without a positive weight contributes
    nothing. A null or empty text has size zero and is never sampled. If all sources are capped, the
    mix stays below its budget.
    """
    return _build_mix_plan(docs, weights, config).drop("text_hash")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each document according to :func:`plan_mix`, numbering its copies from 1 in ``epoch``.

    An existing ``epoch`` column is replaced.
    """
    sampled = _build_mix_plan(docs, weights, config).where("repetitions > 0")
    keyed_docs = with_document_key(docs).select(
        "doc_id", "text_hash", "row.source", "row"
    )
    # Deduplicate and join on the same key, so that the texts are shuffled only once.
    join_key = F.to_json(F.struct(*_DOCUMENT_COLUMNS)).alias("key")
    epoch = F.explode(F.sequence(F.lit(1), "repetitions")).alias("epoch")
    return (
        keyed_docs.select(join_key, "row")
        .dropDuplicates(["key"])
        .join(sampled.select(join_key, "repetitions"), "key")
        .select("row", epoch)
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each ``(source_size, weight)`` row by water-filling.

    The level, in words per unit of weight, rises as the shortfall of capped sources is redistributed.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            # Sum as decimals, so that the level does not depend on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        next_level = (
            (config.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    with CheckpointScope(docs.sparkSession) as checkpoints:
        doc_sizes = with_document_key(ensure_parallelism(docs)).select(
            "doc_id", "text_hash", "row.source", word_count
        )
        doc_sizes = checkpoints.keep(doc_sizes.distinct())
        sources = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
        )
        positive_weights = weights.where("weight > 0 AND NOT isnan(weight)")
        source_weights = positive_weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = null_safe_join(sources, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
        targets = water_fill(checkpoints.keep(sources), config)
        docs_with_targets = lookup_join(
            doc_sizes, targets, ["source"], match_nulls=True
        )

        size = F.col("size")
        target = F.col("target")
        source_size = F.col("source_size")
        full_epochs = F.floor(F.try_divide(target, source_size))
        is_in_partial_epoch = (
            F.col("words_before") + size / 2 < target - full_epochs * source_size
        )
        repetitions = F.when(
            size > 0, full_epochs + is_in_partial_epoch.cast("long")
        ).otherwise(0)
        return store(
            _with_cumulative_words(
                docs_with_targets, config.seed, checkpoints.keep
            ).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (repetitions * size).alias("taken"),
                "source",
                repetitions.cast("int").alias("repetitions"),
                "text_hash",
            )
        )


def _with_cumulative_words(
    doc_sizes: DataFrame, seed: int, materialize: Materializer
) -> DataFrame:
    """Add ``words_before``, the words preceding each document in a seeded ordering of its source.

    A source of n documents is hashed into sqrt(n) slices, so neither running sum has a window
    partition of more than about sqrt(n) rows, however large the source is.
    """
    seeded_hash = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    sliced = doc_sizes.withColumn(
        "slice", F.pmod(seeded_hash, F.ceil(F.sqrt("n_documents")))
    )
    slice_totals = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    slice_offset = _before("words", Window.partitionBy("source").orderBy("slice"))
    offsets = materialize(
        slice_totals.select("source", "slice", slice_offset.alias("offset"))
    )
    offset_in_slice = _before(
        "size",
        Window.partitionBy("source", "slice").orderBy(seeded_hash, *_DOCUMENT_COLUMNS),
    )
    docs_with_offsets = null_safe_join(sliced, offsets, ["source", "slice"], "inner")
    return docs_with_offsets.withColumn(
        "words_before", F.col("offset") + offset_in_slice
    )


def _before(column_name: str, window: WindowSpec) -> Column:
    """Return the running sum of a column over the window, excluding the current row."""
    return F.sum(column_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(column_name)
