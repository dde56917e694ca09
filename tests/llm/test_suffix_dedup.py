"""Tests for removing repeated passages with a range-partitioned suffix array."""

import random

import numpy as np
import pytest

from tableferry.llm.string_sort import multikey_quicksort
from tableferry.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset, inject_transient_task_failure


def corpus() -> list[tuple]:
    rng = random.Random(13)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 50_000)
    hex_text = rng.randbytes(60).hex()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 100,
        *[replace_random_words(rng, base_text, rng.randrange(12)) for _ in range(60)],
        *["".join(rng.choices("a\0é", [30, 1, 1], k=200)) for _ in range(30)],
        *[
            long_text,
            long_text[110_000:125_000],
            "\0" * 70,
            "\0" * 55,
            "ab" * 200,
            "ba" * 40,
        ],
        *[hex_text, hex_text[:49], hex_text[60:110], hex_text[10:35], hex_text[35:60]],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    same_id_text = generate_text(rng, 30)
    return [
        *rows,
        (None, base_text),
        (900, same_id_text * 2),
        (900, same_id_text * 2),
        (900, f"{same_id_text} {base_text}"),
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(bucket_suffixes=150),
        SuffixDedupConfig(min_bytes=23, bucket_suffixes=900, max_ranges=12, waves=2),
    ],
)
def test_result_matches_brute_force(spark, repeats):
    rows = corpus()
    result = remove_repeated_passages(documents(spark, rows), repeats).drop("text")
    assert to_multiset(result) == to_multiset(
        brute_force.without_repeated_passages(rows, repeats.min_bytes)
    )


def test_oversized_bucket_is_sorted_in_chunks_with_task_retries(spark):
    # Each window in a single-character run has its own suffix, far exceeding the planned bucket size.
    rows = [(n, "a" * 2_000 + f"{n % 3} ends here") for n in range(12)]
    docs = inject_transient_task_failure(
        documents(spark, rows).select("doc_id", "text")
    )
    result = remove_repeated_passages(
        docs, SuffixDedupConfig(bucket_suffixes=700)
    ).drop("text")
    assert to_multiset(result) == to_multiset(
        brute_force.without_repeated_passages(rows)
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    shared = "x" * 50
    rows = [(1, f"é{shared}😀"), (2, f"� ©{shared}😁 é")]
    row = remove_repeated_passages(documents(spark, rows)).where("doc_id = 2").first()
    assert row.kept_bytes == "� ".encode() + b"\xc2\x81 " + "é".encode()
    assert row.text == "�  é"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("count, width", [(0, 5), (1, 8), (3000, 21)])
def test_multikey_quicksort_matches_builtin_sort(count, width):
    rng = np.random.default_rng(0)
    strings = rng.choice(
        np.array([0, 1, 255], np.uint8), (count, width), p=[0.9, 0.05, 0.05]
    )
    order = multikey_quicksort(strings)
    assert sorted(order) == list(range(count))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
