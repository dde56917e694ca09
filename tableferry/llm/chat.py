"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A chat service logs the full history with every request, so early turns are stored many times.
A rolling hash at each turn identifies conversations that are a prefix of a longer one, and an
anti-join leaves only the maximal conversations to render. Everything runs inside Spark's JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.llm.corpus import CheckpointScope, store
from tableferry.operators.joins import lookup_join

# Longer conversations are split into parts of about this many turns, hashed and rendered in parallel.
TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "part"]
# Two independent 64-bit hashes that together fingerprint a sequence of turns.
_HASH_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        single_line_role = F.translate(
            F.coalesce(role, F.lit(self.missing_role)), "\r\n", "  "
        )
        return F.concat(
            F.lit(self.opening), self._defused(single_line_role), F.lit(self.separator)
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape each marker with a space after its first character, so text cannot inject a turn."""
        marker_pattern = "|".join(
            re.escape(marker) for marker in (self.opening, self.closing) if marker
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        escaped = F.regexp_replace(text, f"(?s)(?={marker_pattern})(.)", "$1 ")
        return F.when(has_marker, escaped).otherwise(text) if marker_pattern else text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a log of ``(conv_id, turn, role, text)`` rows.

    A conversation is dropped if its roles and texts are a prefix of a longer conversation, or
    duplicate one with a smaller id. Turn numbers are used only for ordering. Returns ``conv_id``,
    ``part``, ``n_turns``, ``text`` and ``trained_spans``, the ``(start, end)`` code point offsets of
    each reply including its closing marker. A conversation of up to ``part_turns`` turns yields one
    row, part 0. Longer ones are split by turn number; concatenating their texts in ``part`` order
    gives the full conversation.

    Duplicate rows count once. Null turn numbers sort last, and ties are broken by role and text.
    Null text is treated as empty and a null role is rendered as the template's ``missing_role``.
    Rows with a null ``conv_id`` are dropped.
    """
    partitioned_turns = _partition_turns(turns, part_turns)
    maximal_turns = partitioned_turns.join(
        _find_maximal_parts(partitioned_turns), _PART_KEY
    )

    header = template.header(F.col("role"))
    body = template.body(F.col("text"))
    rendered_turns = maximal_turns.select(
        *_PART_KEY, "place", "role", header.alias("header"), body.alias("body")
    )
    end = (
        F.sum(F.length("header") + F.length("body") + 1).over(
            _cumulative_window(_PART_KEY, "place")
        )
        - 1
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    turn_struct = F.struct(
        "place", F.concat("header", "body", F.lit("\n")).alias("text")
    )
    is_trained = F.col("role") == template.trained_role
    return (
        rendered_turns.withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", F.sort_array(F.collect_list(turn_struct))["text"]).alias(
                "text"
            ),
            F.sort_array(F.collect_list(F.when(is_trained, span))).alias(
                "trained_spans"
            ),
        )
    )


def _partition_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Deduplicate turns, partition them by ``part`` and number them within it as ``place``."""
    valid_turns = turns.where(F.isnotnull("conv_id")).select(
        "conv_id",
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turn_numbers = valid_turns.select("conv_id", "turn").distinct()
    turn_ranges = turn_numbers.groupBy("conv_id").agg(
        F.ceil(F.count("turn") / part_turns).alias("n_parts"),
        F.min("turn").cast("double").alias("lowest"),
        (F.max("turn").cast("double") + 1).alias("beyond"),
    )
    long_convs = store(turn_ranges.where("n_parts > 1"))
    part = F.coalesce(
        F.width_bucket("turn", "lowest", "beyond", "n_parts"), "n_parts", F.lit(1)
    )
    bucketed = lookup_join(valid_turns, long_convs, ["conv_id"]).select(
        *valid_turns.columns, (part - 1).alias("part")
    )

    # Deduplicate with a window instead of distinct(), so all steps share one shuffle of the texts.
    turn_window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    is_first_copy = F.row_number().over(turn_window) == F.rank().over(turn_window)
    window_cols = {
        "place": F.dense_rank().over(turn_window),
        "is_first_copy": is_first_copy,
    }
    return (
        bucketed.withColumns(window_cols)
        .where("is_first_copy")
        .select(*_PART_KEY, "place", "role", "text")
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Materialize the part keys of conversations that are not a prefix of a longer one.

    Among identical conversations, the one with the smallest id is kept.
    """
    content_cols = [F.isnull("role"), "role", "text"]
    hash_cols = [
        F.xxhash64(F.lit(name), *content_cols).alias(name) for name in _HASH_COLUMNS
    ]
    with CheckpointScope(turns.sparkSession) as scope:
        prefixes = scope.keep(
            _with_prefix_hashes(
                scope.keep(turns.select(*_PART_KEY, "place", *hash_cols))
            )
        )
        unique_convs = (
            prefixes.where("is_last")
            .groupBy(*_HASH_COLUMNS)
            .agg(F.min("conv_id").alias("conv_id"))
        )
        proper_prefixes = (
            prefixes.where("NOT is_last").select(*_HASH_COLUMNS).distinct()
        )
        maximal_ids = (
            scope.keep(unique_convs)
            .join(proper_prefixes, _HASH_COLUMNS, "left_anti")
            .select("conv_id")
        )
        return store(
            prefixes.where("place = 1").select(*_PART_KEY).join(maximal_ids, "conv_id")
        )


def _with_prefix_hashes(turn_hashes: DataFrame) -> DataFrame:
    """Replace each turn's hashes with those of the conversation prefix ending at that turn.

    A prefix hash is the XOR of its turns' hashes, each salted with its position. Each part can
    therefore be hashed independently and then combined with the totals of the preceding parts.
    """
    part_window = _cumulative_window(["conv_id"], "part")
    turn_window = _cumulative_window(_PART_KEY, "place")
    part_counts = turn_hashes.groupBy(*_PART_KEY).count()
    part_offsets = part_counts.select(
        *_PART_KEY,
        (F.sum("count").over(part_window) - F.col("count")).alias("turns_before"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    position = F.col("turns_before") + F.col("place")
    salted = turn_hashes.join(part_offsets, _PART_KEY).select(
        *_PART_KEY,
        "place",
        (position == F.col("n_turns")).alias("is_last"),
        *[F.xxhash64(position, name).alias(name) for name in _HASH_COLUMNS],
    )
    part_totals = salted.groupBy(*_PART_KEY).agg(
        *[F.bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    preceding_xors = [
        F.bit_xor(name).over(part_window).bitwiseXOR(F.col(name))
        for name in _HASH_COLUMNS
    ]
    preceding_totals = part_totals.select(
        *_PART_KEY, F.array(*preceding_xors).alias("carried")
    )
    rolling_hashes = {
        name: F.bit_xor(name).over(turn_window).bitwiseXOR(F.col("carried")[i])
        for i, name in enumerate(_HASH_COLUMNS)
    }
    return (
        salted.join(preceding_totals, _PART_KEY)
        .withColumns(rolling_hashes)
        .drop("carried")
    )


def _cumulative_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
