"""Operator helpers for reading documents, checkpointing steps and joining results back to rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import can_broadcast, ensure_parallelism
from tableferry.scratch import ScratchScope, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Identifies a document even if ids are null or duplicated: its id (nulls last) and its text hash.
DOCUMENT_KEY = ["rank", "text_hash"]
_NULL_ID_RANK = (1 << 63) - 1

# Maximum size of the id Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text``, the document key, and the input as a ``row`` struct.

    Nesting the caller's columns in ``row`` prevents name collisions with an operator's columns.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.coalesce(doc_id, F.lit(_NULL_ID_RANK)).alias("rank"),
        F.xxhash64(text).alias("text_hash"),
        F.struct("*").alias("row"),
    )


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``text`` from :func:`with_document_key`.

    The result has enough partitions for expensive per-row work.
    """
    return with_document_key(ensure_parallelism(docs)).select(*columns, "text")


def pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the original ``text``, and ``row`` with its text blanked to avoid a second copy."""
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    return with_document_key(docs).select(
        "doc_id", F.col("row.text").cast("string").alias("text"), row_without_text
    )


def rank_to_doc_id(rank: Column) -> Column:
    return F.nullif(rank, F.lit(_NULL_ID_RANK))


def restore_input_columns(
    docs: DataFrame, overrides: Mapping[str, Column]
) -> list[Column]:
    """Return the columns of ``docs``, taken from ``overrides`` if present and otherwise from ``row``."""
    return [
        overrides.get(name.lower(), F.col("row")[name]).alias(name)
        for name in docs.columns
    ]


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id appears in the single-column DataFrame ``ids``.

    A size-bounded Bloom filter drops most non-matching rows before the shuffle. It saturates at
    hundreds of millions of ids, in which case all rows are shuffled once.
    """
    [id_col] = ids.columns
    word_index = F.pmod(F.xxhash64(id_col), _BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(id_col), 64)
    )
    bloom_filter = ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi").join(
        ids, id_col, "left_semi"
    )


def hint_exploded_join(lookup_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame that will be joined with exploded rows.

    Spark estimates exploded rows at their pre-explode size and might otherwise broadcast them.
    """
    return lookup_df.hint("broadcast" if can_broadcast(lookup_df) else "merge")


def store(df: DataFrame) -> DataFrame:
    """Materialize a result to shared storage, where it survives executor loss until the application ends."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


class CheckpointScope(ScratchScope):
    """Like :func:`store`, but for an operator's intermediate results, which are deleted on exit."""

    def keep(self, df: DataFrame) -> DataFrame:
        with _eager_shuffle_cleanup(df.sparkSession):
            return super().keep(df)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a write's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
