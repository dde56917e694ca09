"""Tests for quality rule evaluation, policies and rule ablations."""

import random

import pytest
from pyspark.sql import functions as F

from tableferry.llm.quality_rules import (
    RULE_BITS,
    METRIC_COLUMNS,
    PROSE_POLICY_V1,
    PROSE_POLICY_V2,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    filter_by_rules,
    evaluate_rules,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, get_physical_plan, values

rng = random.Random(1)
LINES = [generate_text(rng, 20) for _ in range(10)]
CLEAN_TEXT = "\n".join(LINES)
# Deliberately low-quality texts, keyed by the rule each one violates.
FAILING_TEXT_BY_RULE = {
    "too_few_words": LINES[0],
    "repeated_phrases": " ".join([LINES[0]] * 5),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "bullet_lines": "\n".join(f" • {line}" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
    "mostly_duplicate_lines": "\n".join(LINES[:2] * 4),
    "shouting": CLEAN_TEXT.upper(),
    "dominant_word": CLEAN_TEXT.replace(" ", " offer "),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return evaluate_rules(
        documents(spark, enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()]))
    )


def test_metrics_match_brute_force(spark):
    random_texts = [
        "".join(rng.choices("ab#é \n\t\r", k=rng.randrange(80))) for _ in range(300)
    ]
    long_words = " ".join(
        rng.choice(["x" * 40 + "a", "x" * 40 + "b"]) for _ in range(9)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *random_texts,
        long_words,
        generate_text(rng, 200_000),
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (1, ""), (1, "")]
    metrics_df = evaluate_rules(documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS[:5]
    )
    assert to_multiset(metrics_df) == to_multiset(
        (n, *brute_force.compute_quality_metrics(text)) for n, text in rows
    )


def test_each_rule_rejects_violating_text(ledger):
    clean_row, *failing_rows = apply_policy(ledger).orderBy("doc_id").collect()
    assert clean_row.kept and clean_row.failure_bits == 0
    for rule, row in zip(FAILING_TEXT_BY_RULE, failing_rows, strict=True):
        assert (
            not row.kept
            and rule in row.failed_rules
            and row.failure_bits & RULE_BITS[rule]
        )


def test_value_at_threshold_passes(spark):
    rows = [(n, " ".join(f"word{i}" for i in range(n))) for n in (49, 50)]
    assert values(filter_by_rules(documents(spark, rows)), "doc_id") == [50]


def test_policies_apply_without_rescanning_text(spark):
    ledger = evaluate_rules(documents(spark, [(1, f"Home\n{' '.join(LINES)}\nHome")]))
    v1_df, v2_df = (
        apply_policy(ledger, policy) for policy in (PROSE_POLICY_V1, PROSE_POLICY_V2)
    )
    assert (v1_df.first().kept, v2_df.first().kept) == (False, True)
    assert "Arrow" not in get_physical_plan(v2_df)


def test_ablations_match_dropping_each_rule(ledger):
    rows = ledger.collect()
    report = compute_rule_ablations(ledger).collect()
    assert {entry.rule for entry in report} == PROSE_POLICY_V2.rules
    for entry in report:
        other_rules_mask = QualityPolicy(
            "trial", PROSE_POLICY_V2.rules - {entry.rule}
        ).mask
        failed_rows = [row for row in rows if row.failure_bits & RULE_BITS[entry.rule]]
        recovered_word_counts = [
            row.n_words
            for row in failed_rows
            if not row.failure_bits & other_rules_mask
        ]
        assert entry[1:4] == (
            len(failed_rows),
            len(recovered_word_counts),
            sum(recovered_word_counts),
        )
        assert all(
            row.failure_bits & RULE_BITS[rule]
            for row in failed_rows
            for rule in entry.covered_by
        )
    assert ["repeated_phrases"] in [entry.covered_by for entry in report]


def test_unevaluated_or_unknown_rules_raise(ledger):
    with pytest.raises(Exception, match="lacks rules"):
        apply_policy(ledger.withColumn("evaluated_bits", F.lit(3))).collect()
    with pytest.raises(ValueError, match="no such rules"):
        QualityPolicy("typo", frozenset({"shooting"}))


def test_filter_preserves_columns_and_ablations_accept_empty_input(spark):
    docs = documents(
        spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None)]
    )
    filtered_df = filter_by_rules(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset(docs.where("text IS NOT NULL"))
    assert compute_rule_ablations(evaluate_rules(documents(spark, []))).isEmpty()
