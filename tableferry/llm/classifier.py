"""A fastText-style supervised text classifier on averaged subword embeddings.

A document is represented by the average embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps that to class probabilities (Joulin et al., 2017). The model has a
fixed size, so it is trained on a bounded sample and then broadcast to score any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import create_local_df
from tableferry.llm.arrays import dense_ids, group_sums, mix64
from tableferry.llm.corpus import CheckpointScope, with_document_key, select_texts
from tableferry.llm.texts import (
    RaggedArray,
    TextBuffer,
    is_space,
    ngram_hashes,
    split_batches,
)

_BUCKET_BITS = 19
# Also the index of an extra bucket shared by all bigrams already seen in the same text. Without it,
# averaging could not distinguish a line from the same line repeated a hundred times.
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHAR_NGRAM_SIZES = (3, 4, 5)
_NUM_FEATURE_FAMILIES = 2 + len(_CHAR_NGRAM_SIZES)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY_CHAR = 0x20
# Every example updates the softmax layer, so it uses a smaller step size than the embeddings.
_OUTPUT_LAYER_STEP_SIZE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` whole texts and ``max_bytes`` total."""

    classes: int = 2
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 2.0
    max_documents: int = 10_000
    max_bytes: int = 10 << 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per feature bucket, plus the weights and bias of the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model with SGD to predict ``labels`` of ``(doc_id, label)`` from the text alone.

    Classes are zero-indexed. Labels that are null, out of range or match no document are ignored.
    Duplicate rows count once, and a text with two labels is an example of both. With no examples,
    all classes are equally likely. The result is deterministic regardless of input partitioning.
    """
    sample = _sample_training_data(docs, labels, config)
    bags = [
        bag
        for batch in split_batches(sample.to_batches())
        for bag in _build_feature_bags(batch["text"])
    ]
    targets = np.eye(config.classes, dtype=np.float32)[sample["label"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    dim = config.dimensions
    # Initialize embeddings to zero so that features unseen in training contribute nothing.
    embeddings = np.zeros((_NUM_BUCKETS + 1, dim), np.float32)
    output = rng.standard_normal((dim, config.classes), np.float32)
    bias = np.zeros(config.classes, np.float32)
    order = np.arange(len(bags))
    for step in range(config.steps if bags else 0):
        if step % len(bags) == 0:
            rng.shuffle(order)
        example_idx = order[step % len(bags)]
        buckets, weights = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        learning_rate = config.learning_rate * (1 - step / config.steps)
        error = learning_rate * (
            targets[example_idx] - _softmax(hidden @ output + bias)
        )
        embeddings[buckets] = vectors + np.outer(weights, output @ error)
        output += _OUTPUT_LAYER_STEP_SIZE * np.outer(hidden, error)
        bias += _OUTPUT_LAYER_STEP_SIZE * error
    return SubwordModel(embeddings, output, bias)


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's ``doc_id`` and class ``probabilities``, computed from its full text.

    Rows are scored independently, so duplicate rows and null ids each get an output row. A null or
    empty text has no features, so its probabilities come from the bias alone.
    """
    # Averaging commutes with the output projection, so only per-bucket logits need broadcasting.
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.output).T)
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(bucket_logits)
    bias = model.bias

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 18):
            logits = np.tile(bias.astype(np.float64), (len(batch), 1))
            for family in _extract_features(batch["text"]):
                sums = [
                    group_sums(row.take(family.values), family.offsets)
                    for row in broadcast_logits.value
                ]
                logits += np.column_stack(sums) * _feature_weight(family)[:, None]
            rows = pa.FixedSizeListArray.from_arrays(
                _softmax(logits).ravel(), len(bias)
            )
            probabilities = rows.cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "probabilities": probabilities}
            )

    return select_texts(docs, "doc_id").mapInArrow(
        score_batches, "doc_id long, probabilities array<double>"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in a seeded order. Ids are sampled first to avoid shuffling the corpus."""
    texts = with_document_key(docs).select("doc_id", "text")
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id").alias("place")
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("long"))
        .where(F.col("label").between(0, config.classes - 1))
        .distinct()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .select("*", sort_key)
        .orderBy("place", "label")
        .limit(config.max_documents)
    )
    example_key = F.xxhash64("place", "label", "text").alias("draw")
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "place", example_key, "label", "text"
    )
    with CheckpointScope(docs.sparkSession) as scope:
        examples = scope.keep(examples)
        sizes = examples.select("place", "draw", F.octet_length("text")).distinct()
        selected_keys, remaining_bytes = [], config.max_bytes
        for _, key, size in sizes.orderBy("place", "draw").take(config.max_documents):
            if size <= remaining_bytes:
                selected_keys.append((key,))
                remaining_bytes -= size
        selected_df = F.broadcast(
            create_local_df(docs.sparkSession, selected_keys, "draw long")
        )
        return (
            examples.join(selected_df, "draw", "left_semi")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )


def _extract_features(strings: pa.Array) -> Iterator[RaggedArray]:
    """Yield per-text buckets for each feature family: words, bigrams and each character n-gram size."""
    texts = TextBuffer(strings)
    words = texts.word_hashes()
    yield RaggedArray(
        (words.values >> (64 - _BUCKET_BITS)).astype(np.int32), words.offsets
    )

    bigrams = ngram_hashes(words, 2)
    bigram_ids = dense_ids(bigrams.values + mix64(bigrams.owners))
    is_first_occurrence = np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) > 0
    buckets = np.where(
        is_first_occurrence, bigrams.values >> (64 - _BUCKET_BITS), _NUM_BUCKETS
    )
    yield RaggedArray(buckets.astype(np.int32), bigrams.offsets)

    # Character n-grams stay within one word and its boundaries. The n-gram at `i` starts at `i - 1`.
    code_points, offsets = texts.code_points()
    in_word = ~is_space(code_points)
    num_chars = len(code_points)
    pad_width = (1, max(_CHAR_NGRAM_SIZES))
    padded = np.pad(
        np.where(in_word, code_points, _BOUNDARY_CHAR),
        pad_width,
        constant_values=_BOUNDARY_CHAR,
    )
    hashes = padded[:num_chars] * _HASH_MULTIPLIER + padded[1 : num_chars + 1]
    for size in _CHAR_NGRAM_SIZES:
        last_chars = padded[size - 1 : num_chars + size - 1]
        hashes = (hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER + last_chars
        positions = np.flatnonzero(in_word)
        buckets = (hashes[positions] * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)
        yield RaggedArray(buckets.view(np.int32), np.searchsorted(positions, offsets))
        in_word &= last_chars != _BOUNDARY_CHAR


def _feature_weight(family: RaggedArray) -> np.ndarray:
    """Return the weight of one feature in each text's average, with all families weighted equally."""
    return 1 / (_NUM_FEATURE_FAMILIES * np.maximum(family.counts, 1))


def _build_feature_bags(strings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their weights in its average embedding."""
    families = list(_extract_features(strings))
    family_weights = np.column_stack([_feature_weight(family) for family in families])
    for text_idx in range(len(strings)):
        family_buckets = [family.of(text_idx) for family in families]
        buckets, inverse = np.unique(
            np.concatenate(family_buckets), return_inverse=True
        )
        weights = np.repeat(
            family_weights[text_idx], [len(bucket_ids) for bucket_ids in family_buckets]
        )
        yield buckets, np.bincount(inverse, weights).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
