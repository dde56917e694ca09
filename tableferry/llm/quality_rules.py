"""Heuristic quality rules, with failures recorded as a per-document bitmask.

Scanning the text is the expensive step, so it happens once: :func:`evaluate_rules` stores each
document's metrics and one bit per failed rule. A policy is a versioned mask over those bits, so
applying a policy or computing its rule ablations never rescans the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tableferry.frames import ensure_parallelism
from tableferry.functions.columns import explode_records, matching_labels
from tableferry.llm.arrays import dense_ids, group_sums, counts_to_offsets
from tableferry.llm.corpus import (
    restore_input_columns,
    pack_non_text_columns,
    store,
    select_texts,
)
from tableferry.llm.texts import (
    NEWLINE,
    RaggedArray,
    TextBuffer,
    is_space,
    split_batches,
)

# Failure condition for each rule. Bit positions follow this order, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "many_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_duplicate_lines": "100 * n_dup_line_words > 40 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "dominant_word": "100 * top_word_count > 30 * n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "top_word_count",
    "n_lines",
    "n_dup_line_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BULLETS = ["-", "*", "•", "‣", "◦", "·"]


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions are immutable."""

    version: str
    rules: frozenset[str]

    def __post_init__(self) -> None:
        if unknown := self.rules - RULES.keys():
            raise ValueError(f"no such rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in self.rules)

    def failures(self) -> Column:
        """Return the bitmask of this policy's rules that a row fails.

        The expression raises an error if the stored results predate any of the policy's rules.
        """
        all_evaluated = F.col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        missing_rules_error = F.raise_error(
            f"the ledger lacks rules of policy {self.version}"
        )
        return F.when(
            all_evaluated, F.col("failure_bits").bitwiseAND(self.mask)
        ).otherwise(missing_rules_error)


MINIMAL_POLICY = QualityPolicy(
    "minimal-1", frozenset({"too_few_words", "repeated_phrases"})
)
PROSE_POLICY_V1 = QualityPolicy(
    "prose-1",
    MINIMAL_POLICY.rules
    | {"too_many_words", "odd_word_length", "many_symbols", "few_letters"}
    | {"bullet_lines", "cut_off_lines", "many_duplicate_lines"},
)
# Unlike V1, keeps book-length documents and short pages that repeat their header as a footer.
PROSE_POLICY_V2 = QualityPolicy(
    "prose-2",
    (PROSE_POLICY_V1.rules - {"too_many_words", "many_duplicate_lines"})
    | {"mostly_duplicate_lines", "shouting", "dominant_word"},
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Evaluate every rule and materialize each row's ``doc_id``, metrics and bitmasks.

    ``failure_bits`` has one bit per failed rule, and ``evaluated_bits`` one per evaluated rule.
    Only lines containing a word are counted. ``n_repeat_words`` counts the words covered by
    trigrams that occur at least twice. Rows are evaluated independently, so duplicate rows and rows
    with null ids each produce an output row. A null or empty text has all-zero metrics and fails
    ``too_few_words``. A value exactly at a threshold passes.
    """
    return store(_with_rule_results(select_texts(docs, "doc_id"), ["doc_id"]))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY_V2
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and the ``policy`` version to the rule results."""
    failures = policy.failures()
    outcome_cols = {"kept": failures == 0, "failed_rules": _names(failures)}
    return rule_results.withColumns({**outcome_cols, "policy": F.lit(policy.version)})


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY_V2
) -> DataFrame:
    """Compute the impact of each rule in a policy from the counts of distinct failure bitmasks.

    ``n_failed`` documents fail the rule. Removing the rule would recover ``n_regained`` of them,
    totalling ``words_regained`` words. ``covered_by`` lists the other rules that each reject every
    document this rule rejects.
    """
    pattern_counts = rule_results.groupBy(policy.failures().alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = explode_records({"rule": rule, "bit": RULE_BITS[rule]} for rule in RULES)
    failure_bits = F.col("bits")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0
    is_only_failure = failure_bits == rule_bit
    return (
        pattern_counts.select("*", rules)
        .where(rule_bit.bitwiseAND(policy.mask) != 0)
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "n_failed"
            ),
            F.sum(F.when(is_only_failure, F.col("documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            _names(
                F.bit_and(F.when(fails_rule, failure_bits.bitwiseXOR(rule_bit)))
            ).alias("covered_by"),
        )
    )


def filter_by_rules(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY_V2
) -> DataFrame:
    """Return the rows that pass a policy, evaluating rules inline with no join or materialization."""
    passed = _with_rule_results(
        pack_non_text_columns(ensure_parallelism(docs)), ["text", "row"]
    ).where(policy.failures() == 0)
    return passed.select(restore_input_columns(docs, {"text": F.col("text")}))


def _with_rule_results(texts: DataFrame, carried: list[str]) -> DataFrame:
    """Return the ``carried`` pass-through columns, followed by the metrics and rule bitmasks."""
    metric_fields = [StructField(name, LongType()) for name in METRIC_COLUMNS]
    failure_expr = " + ".join(
        f"IF({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    schema = StructType([*texts.select(carried).schema, *metric_fields])
    metrics = texts.mapInArrow(partial(_compute_metrics, carried=carried), schema)
    evaluated_expr = f"{sum(RULE_BITS.values())}L AS evaluated_bits"
    return metrics.selectExpr("*", f"{failure_expr} AS failure_bits", evaluated_expr)


def _names(bits: Column) -> Column:
    return matching_labels(
        {rule: bits.bitwiseAND(bit) != 0 for rule, bit in RULE_BITS.items()}
    )


def _compute_metrics(
    batches: Iterator[pa.RecordBatch], carried: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = TextBuffer(batch["text"])
        rows = batch.select(carried)
        words = texts.words()
        metrics = _compute_word_metrics(texts, words) | _compute_line_metrics(
            texts, words
        )
        for name in METRIC_COLUMNS:
            rows = rows.append_column(name, pa.array(metrics[name]))
        yield rows


def _compute_word_metrics(
    texts: TextBuffer, words: RaggedArray
) -> dict[str, np.ndarray]:
    word_sizes = words.values[:, 1] - words.values[:, 0]
    encoded = _to_string_array(
        texts.data[~is_space(texts.data)], counts_to_offsets(word_sizes)
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    doc_idx = words.owners

    def sum_per_document(vocab_values: pa.Array) -> np.ndarray:
        return group_sums(
            vocab_values.to_numpy(zero_copy_only=False)[word_ids], words.offsets
        )

    # Build dense n-gram ids one word at a time instead of hashing, so there are no collisions.
    unigrams = dense_ids(doc_idx * len(vocabulary) + word_ids)
    bigrams = dense_ids(unigrams[:-1] * len(vocabulary) + word_ids[1:])
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigrams = dense_ids(bigrams[starts] * len(vocabulary) + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True

    top_word_count = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_count, doc_idx, np.bincount(unigrams)[unigrams])
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(texts.data))
    return {
        "n_words": words.counts,
        "word_chars": sum_per_document(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_repeat_words": group_sums(is_repeated, words.offsets),
        "n_letter_words": sum_per_document(
            pc.match_substring_regex(vocabulary, r"\pL")
        ),
        "n_upper_words": sum_per_document(pc.utf8_is_upper(vocabulary)),
        "top_word_count": top_word_count,
    }


def _compute_line_metrics(
    texts: TextBuffer, words: RaggedArray
) -> dict[str, np.ndarray]:
    line_offsets = np.concatenate([[0], np.flatnonzero(texts.data == NEWLINE) + 1])
    line_strings = _to_string_array(texts.data, line_offsets)
    words_in_line = np.diff(np.searchsorted(words.values[:, 0], line_offsets))
    lines = RaggedArray(
        dense_ids(line_strings), np.searchsorted(line_offsets, texts.offsets)
    )

    is_duplicate = words_in_line > 0
    _, first_occurrences = np.unique(
        lines.owners * len(line_strings) + lines.values, return_index=True
    )
    is_duplicate[first_occurrences] = False
    trimmed = pc.ascii_trim_whitespace(line_strings)
    per_line = {
        "n_lines": words_in_line > 0,
        "n_dup_lines": is_duplicate,
        "n_dup_line_words": words_in_line * is_duplicate,
        "n_bullet_lines": pc.is_in(
            pc.utf8_slice_codeunits(trimmed, 0, 1), pa.array(_BULLETS)
        ),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
    }
    return {
        name: group_sums(np.asarray(value), lines.offsets)
        for name, value in per_line.items()
    }


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
