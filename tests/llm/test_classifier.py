"""Tests for the subword classifier, using synthetic low-quality texts."""

import random

import numpy as np
import pytest

from tableferry.llm.classifier import TrainingConfig, classify, train_classifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingConfig(steps=300)


def test_held_out_accuracy_on_three_classes(spark, frame):
    rng = random.Random(3)
    text_generators = (
        lambda: generate_text(rng, 120),
        lambda: " ".join([generate_text(rng, 12)] * 10),
        # Every word in this class is unique, so the model can only learn its character n-grams.
        lambda: " ".join(f"{rng.getrandbits(32):x}!!" for _ in range(60)),
    )
    docs = documents(spark, [(n, text_generators[n % 3]()) for n in range(450)])
    labels = frame(LABELS_SCHEMA, [(n, n % 3) for n in range(300)])
    model = train_classifier(docs, labels, TrainingConfig(classes=3, steps=4000))
    held_out = classify(docs, model).where("doc_id >= 300").collect()
    assert (
        np.mean([np.argmax(row.probabilities) == row.doc_id % 3 for row in held_out])
        > 0.98
    )


def test_scores_edge_case_rows_on_full_text(spark, frame):
    long_text = "good " * 100_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "good"),
        (20, "good"),
        (21, "bad"),
        (None, "good"),
    ]
    docs = documents(
        spark, [*rows, (22, long_text), (23, long_text + "bad " * 100_000)]
    )
    labels = frame(
        LABELS_SCHEMA,
        [(20, 1), (20, 1), (21, 0), (0, 0), (0, 1), (3, None), (4, 7), (99, 1)],
    )
    predictions = classify(
        docs, train_classifier(docs, labels, FAST_TRAINING)
    ).collect()
    assert len(predictions) == len(rows) + 2
    assert all(sum(row.probabilities) == pytest.approx(1) for row in predictions)
    scores = {row.doc_id: row.probabilities[1] for row in predictions}
    assert scores[0] == scores[1] == scores[2]
    assert scores[None] == scores[20] > scores[21] and scores[22] > scores[23]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, frame):
    docs = documents(spark, [(n, f"w{n:03}") for n in range(200)])
    labels = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    count_limited = train_classifier(
        docs, labels, TrainingConfig(steps=300, max_documents=3)
    )
    byte_limited = train_classifier(
        docs.repartition(7), labels, TrainingConfig(steps=300, max_bytes=12)
    )
    assert np.array_equal(count_limited.embeddings, byte_limited.embeddings)
    assert 0 < count_limited.embeddings.any(axis=1).sum() <= 3 * 10


def test_empty_training_set_gives_uniform_probabilities(spark, frame):
    model = train_classifier(documents(spark, []), frame(LABELS_SCHEMA), FAST_TRAINING)
    assert classify(documents(spark, [(1, "text")]), model).first().probabilities == [
        0.5,
        0.5,
    ]
    assert classify(documents(spark, []), model).isEmpty()
