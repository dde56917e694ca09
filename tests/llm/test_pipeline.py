"""Tests for each corpus pipeline stage. The low-quality and contaminated texts are synthetic."""

import random

import corpus_pipeline
from tableferry.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_filters_previous_stage_output(spark, frame, tmp_path):
    rng = random.Random(18)
    footer = generate_text(rng, 55)
    benchmark_text = generate_text(rng, 40)
    original = generate_text(rng, 300)
    texts = {n: f"{generate_text(rng, 120)}\n{footer}" for n in range(30)}
    texts |= {
        30: original,
        31: original,
        32: replace_random_words(rng, original, 3),
        None: generate_text(rng, 80),
    }
    texts |= {
        33: f"{generate_text(rng, 60)} {benchmark_text}",
        34: generate_text(rng, 99).upper(),
        35: generate_text(rng, 20_000),
    }
    texts |= {36: footer} | dict(enumerate(EDGE_CASE_TEXTS, 40))
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), None) for n, text in texts.items()
    ]
    docs = input_df = add_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows + rows[:2]))
    frame(BENCHMARK_SCHEMA, [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected_ids = set(texts)
    dropped_ids_per_stage = [
        {34, *range(40, 40 + len(EDGE_CASE_TEXTS))},
        {36},
        {31, 32},
        {33},
    ]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_per_stage, strict=True
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    output_rows = docs.collect()
    assert len(output_rows) == len(expected_ids) and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    assert [row.doc_id for row in output_rows if footer in row.text] == [0]

    mixed_rows = corpus_pipeline.source_mix(spark, docs, str(tmp_path)).collect()
    assert {row.epoch for row in mixed_rows} == {1, 2} and {
        row.doc_id for row in mixed_rows
    } <= expected_ids


def test_dedup_removes_rare_repeats_and_leaves_no_near_duplicate_fragments(
    spark, frame
):
    rng = random.Random(19)
    shared, repeated, common, *unique = (generate_text(rng, 30) for _ in range(11))
    body = generate_text(rng, 400)
    footer = generate_text(rng, 400)
    lines_by_id = {
        0: [unique[0], shared],
        1: [f"{shared}s", unique[1]],
        2: [repeated, unique[2], repeated],
        3: [body, unique[3]],
        4: [body, unique[4]],
        5: [generate_text(rng, 400), footer],
        # These two are near duplicates only until the footer is removed.
        6: [common, unique[6], footer],
        7: [common, unique[7], footer],
    }
    rows = [(n, "\n".join(lines), None, None, None) for n, lines in lines_by_id.items()]
    docs = materialize(
        corpus_pipeline.line_dedup(spark, frame(DOCUMENTS_SCHEMA, rows), "")
    )
    lines_by_id |= {
        1: [unique[1]],
        2: [repeated, unique[2]],
        6: [common, unique[6]],
        7: [common, unique[7]],
    }
    assert {row.doc_id: row.text.split("\n") for row in docs.collect()} == lines_by_id

    deduped_rows = corpus_pipeline.near_dedup(spark, docs, "").collect()
    del lines_by_id[4]
    assert {row.doc_id: row.text.split("\n") for row in deduped_rows} == lines_by_id | {
        7: [unique[7]]
    }
    assert all(row.n_chars == len(row.text) for row in deduped_rows)


def test_empty_corpus_returns_empty_mix(spark, frame, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame(BENCHMARK_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        *frame(DOCUMENTS_SCHEMA).columns,
        "epoch",
    ]
