"""Tests for the training-data queries against the sample tables."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tableferry.llm import queries
from tests.llm import brute_force
from tests.support import to_multiset, data_dir


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture
def texts(small) -> list[tuple]:
    return read_rows(small, "documents", "doc_id", "text")


def test_quality_rules(spark, small, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, small).collect()
    }
    for doc_id, text in texts:
        row = rows_by_id.pop(doc_id)
        assert row[1:6] == brute_force.compute_quality_metrics(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not rows_by_id


def test_quality_classifier_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    rows = queries.quality_classifier(spark, folder).where("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_decontamination(spark):
    folder = data_dir("sf0.01")
    items = [text for text, in read_rows(folder, "benchmark", "text")]
    texts = read_rows(folder, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    rows = queries.decontamination(spark, folder).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids - exact_match_ids) <= len(exact_match_ids) // 10


def test_near_dedup(spark, small, texts):
    assert to_multiset(queries.near_dedup(spark, small)) == to_multiset(
        brute_force.find_near_duplicate_groups(texts)
    )


def test_source_mix(spark, small):
    rows = queries.source_mix(spark, small).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken <= 2 * row.size for row in rows)


def test_suffix_dedup(spark, small, texts):
    expected = [
        (*fields, len(spans), hashlib.sha256(remaining).hexdigest())
        for *fields, spans, remaining in brute_force.without_repeated_passages(texts)
    ]
    assert to_multiset(queries.suffix_dedup(spark, small)) == to_multiset(expected)


def test_chat_format(spark, small):
    rows = read_rows(small, "conversations", "conv_id", "turn", "role", "text")
    expected = [
        (conv_id, len(turns))
        for conv_id, turns in brute_force.find_maximal_conversations(rows).items()
    ]
    assert to_multiset(
        queries.chat_format(spark, small).select("conv_id", "n_turns")
    ) == to_multiset(expected)


def test_warc_round_trip(spark, small):
    sizes = [
        (page_id, len(html.encode()))
        for page_id, html in read_rows(small, "pages", "page_id", "html")
    ]
    records = queries.warc_round_trip(spark, small)
    assert to_multiset(records.select("page_id", "payload_bytes")) == to_multiset(sizes)


def test_line_dedup(spark, small, texts):
    removed = {duplicate[:2] for duplicate in brute_force.repeated_lines(texts)}
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if (doc_id, i) not in removed
            ),
        )
        for doc_id, text in texts
    ]
    assert to_multiset(
        queries.line_dedup(spark, small).select("doc_id", "text")
    ) == to_multiset(expected)
