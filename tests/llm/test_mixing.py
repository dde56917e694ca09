"""Tests for source mixing with the capped water-filling algorithm."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tableferry.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
)
from tests.support import to_multiset, session_settings

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_plan_meets_capped_targets_with_whole_documents(spark, frame):
    rng = random.Random(12)
    doc_counts = {
        "": 3,
        "Z": 900,
        "a": 200,
        "b": 330,
        "é": 400,
        "￿": 30,
        "😀": 500,
        None: 250,
    }
    records = [
        ("w " * rng.randrange(60), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    records += [(text, "a") for text in EDGE_CASE_TEXTS] + [("w " * 5_000, "Z")]
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, [(n, *record) for n, record in enumerate(records)])
    )
    plan = plan_mix(docs, cyclic_weights(docs, (3, 1, 2))).collect()

    assert all(
        row.size == len(brute_force.split_words(records[row.doc_id][0])) for row in plan
    )
    assert len(plan) == len(records) and {row.repetitions for row in plan} == {0, 1, 2}
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in doc_counts
    }
    targets = brute_force.compute_capped_targets(
        sizes, dict(zip(doc_counts, cycle((3, 1, 2))))
    )
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )

    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with session_settings(spark, NO_BROADCAST_SETTINGS | no_coalesce_settings):
        weights = cyclic_weights(docs, (3, 1, 2))
        assert to_multiset(plan_mix(docs.repartition(5), weights)) == to_multiset(plan)
    assert to_multiset(plan_mix(docs, weights, MixConfig(seed=1))) != to_multiset(plan)


def test_upsampling_stops_at_epoch_cap_when_budget_exceeds_it(frame):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "d", "y"),
    ]
    docs = add_conflicting_columns(frame(DOCS_SCHEMA, rows))
    mixed = mix_sources(
        docs,
        frame(WEIGHTS_SCHEMA, [("x", 1.0), (None, 2.0), ("y", None)]),
        MixConfig(9, 3),
    )
    assert mixed.columns == docs.columns
    sample_counts = Counter((row.doc_id, row.epoch) for row in mixed.collect())
    assert sample_counts == Counter(
        (doc_id, epoch) for doc_id in (1, None) for epoch in (1, 2, 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "x")]])
def test_handles_corpus_without_words(frame, rows):
    docs = frame(DOCS_SCHEMA, rows)
    plan = plan_mix(docs, cyclic_weights(docs, (1,))).select("target", "taken")
    assert to_multiset(plan) == to_multiset([(0.0, 0)] * len(rows))
