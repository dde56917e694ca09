"""Tests for line deduplication with an edit-distance join, using synthetic typos."""

import random

import pytest

from tableferry.llm.edit_distance import bounded_edit_distance
from tableferry.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from tableferry.llm.segments import LineMatchConfig
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset

FOOTER = "All rights reserved by the authors, 2024"


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def build_corpus() -> list[tuple]:
    rng = random.Random(16)
    originals = [
        generate_text(rng, 40)[:length]
        for length in (5, 9, 10, 11, 19, 20, 21, 30, 31, 150)
    ]
    lines = [
        add_typos(rng, line, rng.randrange(5)) for line in originals for _ in range(25)
    ]
    lines += [
        f"You are visitor {rng.randrange(20_000)} of this page" for _ in range(150)
    ]
    lines += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(17, 24))) for _ in range(80)
    ]
    long_line = generate_text(rng, 10_000)
    lines += ["", " ", "", long_line, f"x{long_line[:-1]}"]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "closeness",
    [
        LineMatchConfig(),
        LineMatchConfig(bucket_lines=12),
        LineMatchConfig(3, 4, bucket_lines=60),
    ],
)
def test_repeated_lines_match_brute_force(spark, closeness):
    rows = build_corpus()
    expected = brute_force.repeated_lines(
        rows, closeness.max_edits, closeness.chars_per_edit
    )
    assert to_multiset(
        find_repeated_lines(documents(spark, rows), closeness)
    ) == to_multiset(expected)


def test_removes_duplicate_lines_and_preserves_blank_lines(spark):
    rows = [
        (1, f"a\n\n{FOOTER}\n"),
        (2, f"{FOOTER[:-1]}5\n\nb\nb\n"),
        (3, FOOTER),
        (4, None),
    ]
    assert to_multiset(dedup_lines(documents(spark, rows))) == to_multiset(
        [(1, rows[0][1], 0, 0), (2, "\nb\n", 2, 1), (3, "", 1, 0), (4, None, 0, 0)]
    )


def test_drop_repeated_lines_handles_edge_cases_and_respects_min_copies(spark):
    unchanged_rows = [
        (1, FOOTER),
        (1, FOOTER),
        (4, None),
        (5, ""),
        (6, "only twice"),
        (7, "only twice"),
    ]
    docs = documents(
        spark,
        [*unchanged_rows, (2, f"{FOOTER}\n"), (None, f"c\n{FOOTER}"), (None, "d\ne")],
    )
    result = drop_repeated_lines(docs, min_copies=3)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        documents(spark, [*unchanged_rows, (None, "c"), (None, "d\ne")])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_handles_empty_or_blank_input(spark, rows):
    assert find_repeated_lines(documents(spark, rows)).isEmpty()


def test_bounded_edit_distance_matches_brute_force():
    rng = random.Random(17)
    for _ in range(5_000):
        left = "".join(rng.choices("abé", k=rng.randrange(16)))
        right = add_typos(rng, left, rng.randrange(7))
        max_edits = rng.randrange(6)
        distance = brute_force.edit_distance(left, right)
        expected = distance if distance <= max_edits else None
        assert bounded_edit_distance(left, right, max_edits) == expected
