"""Queries that run each training-data operator on a full sample table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.chat import format_conversations
from tableferry.llm.classifier import classify, train_classifier
from tableferry.llm.decontamination import find_contamination
from tableferry.llm.line_dedup import dedup_lines
from tableferry.llm.mixing import cyclic_weights, plan_mix
from tableferry.llm.near_dedup import near_duplicate_groups
from tableferry.llm.quality_rules import (
    METRIC_COLUMNS,
    MINIMAL_POLICY,
    apply_policy,
    evaluate_rules,
)
from tableferry.llm.suffix_dedup import remove_repeated_passages
from tableferry.llm.warc import WarcArchive
from tableferry.queries.sample import read_table
from tableferry.scratch import create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY_SCORE = 0.3


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it passes the current policy, and any failed rules."""
    results = apply_policy(evaluate_rules(read_table(spark, data_dir, "documents")))
    base_failed = (MINIMAL_POLICY.failures() != 0).alias("base_failed")
    return results.select(
        "doc_id",
        *METRIC_COLUMNS[:5],
        base_failed,
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train_classifier(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )
    score = F.col("probabilities")[1]
    return classify(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with details of the best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(
        F.struct("lcs_share", "kind", "answer_found", "cosine", "item_id")
    ).alias("best")
    contaminated_docs = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(contaminated_docs, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.*",
        )
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the group's smallest id as kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, capping each source at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that already occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another, marking the replies to train on."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up every URL in the capture index and read its records."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive(spark, create_scratch_folder(spark, "warc").uri)
    archive.write(pages)
    records = archive.records(archive.index.find(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents"))
