"""Tests for near-duplicate grouping and the underlying tiling and connected components."""

import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tableferry.llm.components import connected_components
from tableferry.llm.corpus import CheckpointScope, store
from tableferry.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tableferry.llm.tiles import assign_tiles
from tests.llm import brute_force
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset, session_settings


def test_groups_match_brute_force(spark):
    rng = random.Random(9)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 3))
    numbered_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 60,
        *[
            replace_random_words(rng, base_text, rng.randrange(1, 8))
            for _ in range(200)
        ],
        *[f"{passage} {generate_text(rng, rng.randrange(8, 40))}" for _ in range(100)],
        *chain,
        *[
            long_text,
            replace_random_words(rng, long_text, 900),
            "ONE",
            "É a",
            "é A",
            "a b c d",
            "a b c d e",
        ],
        # Boundary cases: exactly at the similarity threshold and just below it.
        *[
            " ".join(numbered_words),
            " ".join(numbered_words[:79]),
            " ".join(numbered_words[26:]),
        ],
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        groups = near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(block_shingles=8_000)
        )
    assert to_multiset(groups) == to_multiset(
        brute_force.find_near_duplicate_groups(rows)
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(10), 80)
    expected = [(1, text), (None, text), (None, text), (4, None), (5, None), (6, "b")]
    docs = documents(
        spark, [*expected, (1, text), (2, text), (3, f"{text} more"), (6, "a")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) == to_multiset(documents(spark, expected))


def test_texts_with_same_id_are_not_paired(spark, monkeypatch):
    rng = random.Random(12)
    texts = [generate_text(rng, n_words) for n_words in range(100, 160)]
    rows = [
        *((0, text) for text in texts),
        *enumerate((f"{text} more" for text in texts), 1),
    ]
    original_keep = CheckpointScope.keep
    checkpoint_row_counts = []

    def checkpoint_and_count(scope, df):
        checkpointed_df = original_keep(scope, df)
        if "text" in checkpointed_df.columns:
            checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(CheckpointScope, "keep", checkpoint_and_count)
    groups = near_duplicate_groups(documents(spark, rows))
    assert to_multiset(groups.select("component_id")) == to_multiset([(0,)] * len(rows))
    assert max(checkpoint_row_counts) <= len(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_lsh_banding_has_low_miss_probability():
    assert SimilarityConfig().miss_probability(0.75) < 1 / 200_000
    assert SimilarityConfig().miss_probability(0.85) < 1 / 8_000_000_000


def test_contraction_finds_components_of_path_and_star_graphs(frame):
    nodes = random.Random(11).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:340]),
    ]
    edges += zip(nodes[340::2], nodes[341::2])
    labels = connected_components(frame("a long, b long", edges), store, task_edges=40)
    assert to_multiset(labels) == to_multiset(
        brute_force.components(nodes, edges).items()
    )


def test_tiles_are_bounded_and_cover_all_required_pairs(frame):
    members = [(n, 1, n < 100) for n in range(300)] + [(300, 2, True), (301, 2, False)]
    tiled_df = assign_tiles(
        frame("id long, bucket long, active boolean", members),
        "id",
        F.lit(1),
        20,
        store,
    )
    ids_by_tile = defaultdict(list)
    for row in tiled_df.orderBy("id").collect():
        ids_by_tile[row.tile].append(row.id)
    covered_pairs = {
        pair for ids in ids_by_tile.values() for pair in combinations(ids, 2)
    }
    assert covered_pairs >= {
        (300, 301),
        *((a, b) for a in range(100) for b in range(a + 1, 300)),
    }
    assert max(map(len, ids_by_tile.values())) < 70
