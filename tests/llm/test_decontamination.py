"""Tests for latent semantic decontamination, using synthetic benchmark items and paraphrases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.decontamination import (
    BenchmarkBlock,
    MatchConfig,
    decontaminate,
    find_contamination,
    weighted_lcs,
)
from tableferry.llm.latent_space import (
    NUM_TERMS,
    SvdConfig,
    Passages,
    fit_latent_space,
    compute_idf,
    hash_normalized_words,
    randomized_svd,
    to_term_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id long, text string"


def embed_in_random_text(rng: random.Random, passage: str) -> str:
    return f"{generate_text(rng, rng.randrange(80))} {passage} {generate_text(rng, rng.randrange(80))}"


def test_flags_copies_paraphrases_and_excerpts_but_not_clean_texts(spark, frame):
    rng = random.Random(4)
    words = rng.sample(VOCABULARY, 60)
    reordered = " ".join(words[40:] + words[20:40] + words[:20])
    texts = [
        embed_in_random_text(rng, " ".join(words)),
        embed_in_random_text(
            rng, "“" + ",\n".join(words).replace("k", "K").replace("é", "É") + "”"
        ),
        embed_in_random_text(rng, f"{reordered} so it is forty two"),
        embed_in_random_text(rng, " ".join(words[10:34])),
        generate_text(rng, 150_000) + " " + " ".join(words),
        *[generate_text(rng, 200) for _ in range(300)],
    ]
    benchmark = frame(
        f"{BENCHMARK_SCHEMA}, solution string", [(7, " ".join(words), "Forty-two")]
    )
    matches = find_contamination(
        documents(spark, enumerate(texts)), benchmark, "solution"
    )
    expected_kinds = ["copy", "copy", "paraphrase", "excerpt", "copy"]
    assert to_multiset(matches.select("doc_id", "kind")) == to_multiset(
        enumerate(expected_kinds)
    )


def test_loose_paraphrase_requires_matching_answer(spark, frame):
    rng = random.Random(5)
    words = rng.sample(VOCABULARY, 24)
    question = " ".join(words[16:] + words[8:16] + words[:8])
    texts = [f"{question} it is seven", f"{question} it is nine"]
    docs = documents(
        spark, enumerate(texts + [generate_text(rng, 200) for _ in range(50)])
    )
    benchmark = frame(
        f"{BENCHMARK_SCHEMA}, answer string", [(1, " ".join(words), "seven")]
    )
    assert to_multiset(
        find_contamination(docs, benchmark, "answer").select("doc_id")
    ) == to_multiset([(0,)])


def test_recall_against_direct_pair_verification(spark, frame):
    rng = random.Random(6)
    items = [generate_text(rng, rng.randrange(15, 60)) for _ in range(400)]
    perturbed = [
        replace_random_words(rng, item, item.count(" ") * (n % 4) // 10)
        for n, item in enumerate(items)
    ]
    texts = [embed_in_random_text(rng, text) for text in perturbed] + [
        generate_text(rng, 200) for _ in range(600)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = frame(BENCHMARK_SCHEMA, list(enumerate(items)))
    # Fit the latent space on a tenth of the corpus and search the benchmark in blocks.
    svd_config = SvdConfig(sample_bytes=100_000)
    match_config = MatchConfig(block_bytes=50_000)
    matches = find_contamination(docs, benchmark, None, match_config, svd_config)
    pairs = {(row.doc_id, row.item_id) for row in matches.collect()}

    items_table = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    block = BenchmarkBlock(
        items_table, fit_latent_space(docs, benchmark, svd_config), match_config
    )
    words = Passages(pa.array(texts)).words
    expected = {(n, n) for n in range(len(items)) if block.evidence(n, words.of(n))}
    assert len(expected) > 300 and pairs <= expected
    assert len(pairs) >= 0.97 * len(expected)
    assert pairs >= {(n, n) for n in range(0, len(items), 4)}


@pytest.mark.parametrize("n_clean", [20, 10_000])
def test_finds_short_paraphrases_regardless_of_corpus_size(spark, frame, n_clean):
    rng = random.Random(20)
    words = rng.sample(VOCABULARY[200:400], 140)
    items = [words[start : start + 7] for start in range(0, len(words), 7)]
    texts = [" ".join([*item[:3], VOCABULARY[0], *item[4:]]) for item in items]
    docs = documents(
        spark, enumerate(texts + [generate_text(rng, 200) for _ in range(n_clean)])
    )
    matches = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    )
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n in range(len(items))
    )


def test_finds_all_common_word_excerpts_surrounded_by_rare_words(spark, frame):
    rng = random.Random(21)

    def pad_with_rare_words(words: list[str]) -> str:
        prefix, suffix = (
            rng.sample(VOCABULARY[500:], rng.randrange(40)) for _ in range(2)
        )
        return " ".join(prefix + words + suffix)

    excerpts = [rng.sample(VOCABULARY[:40], 5 + n % 16) for n in range(800)]
    items = [
        pad_with_rare_words(excerpt) if len(excerpt) >= 13 else " ".join(excerpt)
        for excerpt in excerpts
    ]
    texts = [pad_with_rare_words(excerpt) for excerpt in excerpts] + [
        generate_text(rng, 200) for _ in range(100)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = frame(BENCHMARK_SCHEMA, list(enumerate(items)))
    pairs = {
        (row.doc_id, row.item_id)
        for row in find_contamination(docs, benchmark).collect()
    }
    assert sum((n, n) in pairs for n in range(len(excerpts))) == len(excerpts)


def test_randomized_svd_approximates_exact_svd(spark):
    rng = random.Random(7)
    topics = [rng.sample(VOCABULARY, 30) for _ in range(4)]
    texts = [
        " ".join(rng.choices(topics[n % 4], k=30 + 9 * (n % 4))) for n in range(120)
    ]
    docs = documents(spark, enumerate(texts)).select("text")
    idf, total_bytes = compute_idf(docs)
    assert total_bytes == len("".join(texts).encode())
    singular_values, singular_vectors = randomized_svd(
        docs, idf, SvdConfig(rank=4, power_iterations=2)
    )

    terms, weights = Passages(pa.array(texts)).tf_idf(idf)
    matrix = np.zeros((len(terms), len(idf)))
    np.add.at(matrix, (np.arange(len(terms))[:, None], terms), weights)
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    exact_values = np.linalg.svd(matrix[:, matrix.any(axis=0)], compute_uv=False)[:4]
    assert singular_values == pytest.approx(exact_values, rel=0.01)
    assert np.linalg.norm(matrix @ singular_vectors, axis=0) == pytest.approx(
        exact_values, rel=0.01
    )


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, frame):
    # Each document contains one unique word. The corpus totals 12 MB.
    unique_words = [f"word{n}" for n in range(300)]
    filler = " ".join(VOCABULARY[:10] * 1300)
    docs = documents(spark, enumerate(f"{word} {filler}" for word in unique_words))
    space = fit_latent_space(docs, frame(BENCHMARK_SCHEMA))
    vectors = space.term_vectors[
        to_term_ids(hash_normalized_words(pa.array(unique_words)).values)
    ]
    assert np.count_nonzero(vectors.any(axis=1)) == len(unique_words)


def test_passage_matrix_products_match_numpy_reference():
    rng = random.Random(22)
    np_rng = np.random.default_rng(22)
    passages = Passages(
        pa.array(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, n) for n in [*range(60), 30_000])]
        )
    )
    terms = passages.terms()
    vectors = np_rng.integers(-9, 9, (NUM_TERMS + 1, 3)).astype(np.float32)
    sums = passages.sums(vectors)
    assert np.array_equal(sums, vectors[terms].sum(axis=1))
    assert np.array_equal(passages.sums(vectors, 50, 1500), sums[50:1500])

    totals = np.ones_like(vectors)
    expected = np.ones_like(vectors)
    passages.add_to_terms(sums, totals)
    np.add.at(expected, terms, sums[:, None])
    assert np.array_equal(totals, expected)


def test_weighted_lcs_maximizes_total_weight():
    item = np.array([1, 2, 3, 4])
    other = np.array([4, 1, 9, 2, 3])
    assert weighted_lcs(item, np.ones(4), other) == 3
    assert weighted_lcs(item, np.array([1, 1, 1, 5]), other) == 5


def test_filters_rows_with_null_or_duplicate_ids_independently(spark, frame):
    item = generate_text(random.Random(8), 30)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "clean"),
        (20, "clean"),
    ]
    docs = documents(
        spark, [*clean_rows, (None, item), (20, item), (21, item), (21, item)]
    )
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "one")]
    result = decontaminate(
        docs, add_conflicting_columns(frame(BENCHMARK_SCHEMA, items))
    )
    assert result.columns == docs.columns and to_multiset(result) == to_multiset(
        documents(spark, clean_rows)
    )


@pytest.mark.parametrize(
    "rows, items", [([], []), ([(1, "a b")], []), ([], [(1, "a b c d e")])]
)
def test_handles_empty_inputs(spark, frame, rows, items):
    assert decontaminate(
        documents(spark, rows), frame(BENCHMARK_SCHEMA, items)
    ).count() == len(rows)
