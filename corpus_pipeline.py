"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet on shared storage
and read back by the next stage, so losing an executor recomputes at most part of one stage. Every
stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.corpus import store
from tableferry.llm.decontamination import decontaminate
from tableferry.llm.line_dedup import drop_repeated_lines
from tableferry.llm.mixing import cyclic_weights, mix_sources
from tableferry.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tableferry.llm.quality_rules import filter_by_rules
from tableferry.llm.queries import SOURCE_WEIGHTS
from tableferry.queries.sample import read_table
from tableferry.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including null and empty texts."""
    return filter_by_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines within edit distance 2, keeping the first, and recompute ``n_chars``.

    Lines shared within a near-duplicate group are left for the next stage, which drops the whole
    duplicate document; otherwise its edited lines would survive as a fragment. Documents left with
    no words are dropped. Null and empty texts pass through unchanged, and duplicate rows are
    cleaned identically.
    """
    return _recompute_n_chars(
        drop_repeated_lines(docs, groups=near_duplicate_groups(docs))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    Rows with a null id or no words are kept, as are documents that were near-duplicates only
    because of their boilerplate. Duplicate lines that the previous stage left in those documents
    are removed here, so none reach later stages.
    """
    return _recompute_n_chars(drop_repeated_lines(store(drop_near_duplicates(docs))))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights, numbering repeats by ``epoch``.

    Null is treated as its own source, duplicate rows count as one document, and texts with no
    words are excluded.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.keep(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
