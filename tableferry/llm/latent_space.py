"""Fit a latent semantic space for short passages using a distributed randomised SVD.

The rows of the decomposed matrix are the TF-IDF vectors of overlapping passages, and its columns
are hashed terms. The matrix is never materialised: each task multiplies its passages by a broadcast
basis, and Spark sums the partial products (Halko et al., 2011). Broadcast and collected matrices
have at most one row per term bucket, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import ensure_parallelism
from tableferry.llm.arrays import (
    batch_groups_by_size,
    expand_counts,
    counts_to_offsets,
    run_offsets,
)
from tableferry.llm.corpus import CheckpointScope
from tableferry.llm.texts import RaggedArray, TextBuffer, split_batches

NUM_TERMS = 1 << 15
# Passages are sliding windows of two halves of this many words, so neighbours overlap by one half.
PASSAGE_STRIDE = 12
PASSAGE_WORDS = 2 * PASSAGE_STRIDE

_PADDING_TERM = NUM_TERMS
_TERM_DTYPE = np.dtype("<u2")
_NUM_SUM_CHUNKS = 256
# Each task returns a full matrix of partial sums, so prefer large tasks while keeping all cores busy.
_MIN_TASK_BYTES = 1 << 20
_TARGET_TASK_BYTES = 128 << 20
# Number of vectors gathered at a time, chosen so that they fit in the CPU cache.
_BLOCK_SIZE = 768


@dataclass(frozen=True)
class SvdConfig:
    """Settings for fitting a latent space. By default, the SVD runs on every distinct text.

    If ``sample_bytes`` is set, each input is sampled down to about that size, and terms outside
    the sample get no vector.
    """

    rank: int = 128
    oversampling: int = 8
    power_iterations: int = 1
    sample_bytes: int | None = None
    seed: int = 0


class Passages:
    """Overlapping passages of a batch of texts, given as strings, word hashes or term ids.

    Every word belongs to one or two passages, and no passage spans two texts.
    """

    def __init__(self, texts: pa.Array | RaggedArray):
        self.words = (
            texts if isinstance(texts, RaggedArray) else hash_normalized_words(texts)
        )
        word_counts = self.words.counts
        n_passages = np.maximum(-(-word_counts // PASSAGE_STRIDE) - 1, word_counts > 0)
        half_offsets = counts_to_offsets(n_passages + 1)
        terms = np.full(half_offsets[-1] * PASSAGE_STRIDE, _PADDING_TERM, np.int32)
        shifts = np.repeat(
            half_offsets[:-1] * PASSAGE_STRIDE - self.words.offsets[:-1], word_counts
        )
        terms[np.arange(len(shifts)) + shifts] = to_term_ids(self.words.values)
        self._halves = terms.reshape(-1, PASSAGE_STRIDE)

        self.owners, index_in_text = expand_counts(n_passages)
        self.first_words = index_in_text * PASSAGE_STRIDE
        self._first_halves = half_offsets[self.owners] + index_in_text

    def holding(
        self, text_indices: np.ndarray, word_positions: np.ndarray
    ) -> np.ndarray:
        """Return the index of the last passage containing each (text, word position) pair."""
        last_passage = np.searchsorted(self.owners, text_indices, "right") - 1
        return np.minimum(
            np.searchsorted(self.owners, text_indices)
            + word_positions // PASSAGE_STRIDE,
            last_passage,
        )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage, padded with a zero-weight term."""
        return np.hstack(
            [self._halves[self._first_halves], self._halves[self._first_halves + 1]]
        )

    def tf_idf(self, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return L2-normalised sparse rows as (term ids, weights). Repeated terms are additive."""
        terms = self.terms()
        return terms, idf[terms] / self.lengths(idf)

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's unnormalised TF-IDF vector, as a column vector."""
        terms_by_position = self.terms().T.astype(_TERM_DTYPE, order="C")
        frequencies = np.zeros(terms_by_position.shape, np.uint8)
        for terms in terms_by_position:
            frequencies += (terms_by_position == terms).view(np.uint8)
        return np.sqrt((frequencies * (idf**2).take(terms_by_position)).sum(axis=0))[
            :, None
        ]

    def sums(
        self, term_vectors: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Sum the term vectors of each passage in ``[start, stop)``."""
        first_halves = self._first_halves[start:stop]
        low, high = (
            (first_halves[0], first_halves[-1] + 2) if len(first_halves) else (0, 0)
        )
        halves = self._halves[low:high]
        step = _BLOCK_SIZE // PASSAGE_STRIDE
        half_sums = np.empty((len(halves), term_vectors.shape[1]), np.float32)
        for i in range(0, len(halves), step):
            gathered = term_vectors.take(halves[i : i + step].T, axis=0)
            gathered.sum(axis=0, out=half_sums[i : i + step])
        passage_sums = half_sums.take(first_halves - low, axis=0)
        for i in range(0, len(passage_sums), _BLOCK_SIZE):
            passage_sums[i : i + _BLOCK_SIZE] += half_sums.take(
                first_halves[i : i + _BLOCK_SIZE] - low + 1, axis=0
            )
        return passage_sums

    def embed(
        self, term_vectors: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Embed each passage in ``[start, stop)`` as the L2-normalised sum of its term vectors."""
        sums = self.sums(term_vectors, start, stop)
        sums *= 1 / _safe_row_norms(sums)
        return sums

    def add_to_terms(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Scatter-add each passage's vector into ``totals``, once per term occurrence."""
        half_vectors = np.zeros((len(self._halves), vectors.shape[1]), np.float32)
        half_vectors[self._first_halves] = vectors
        for i in range(0, len(vectors), _BLOCK_SIZE):
            half_vectors[self._first_halves[i : i + _BLOCK_SIZE] + 1] += vectors[
                i : i + _BLOCK_SIZE
            ]
        terms = self._halves.ravel().astype(_TERM_DTYPE)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        half_indices = order // PASSAGE_STRIDE
        for occurrences in batch_groups_by_size(run_offsets(terms), _BLOCK_SIZE):
            totals[terms.take(occurrences[0])] += half_vectors.take(
                half_indices.take(occurrences), axis=0
            ).sum(axis=0)


class LatentSpace(NamedTuple):
    """Passage-level IDF weights, and the term vectors to pass to :meth:`Passages.embed`."""

    idf: np.ndarray
    term_vectors: np.ndarray


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, config: SvdConfig = SvdConfig()
) -> LatentSpace:
    """Fit a latent space to the ``text`` column of both inputs. IDF comes from the full corpus."""

    def accumulate_scatter(
        passages: Passages, term_vectors: np.ndarray, total: np.ndarray
    ) -> None:
        embeddings = passages.embed(term_vectors)
        total += embeddings.T @ embeddings

    spark = corpus.sparkSession
    query_bytes = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with CheckpointScope(spark) as checkpoints:
        corpus = checkpoints.keep(_pack_terms(corpus, config.seed))
        queries = _pack_terms(queries, config.seed)
        idf, corpus_bytes = compute_idf(corpus)
        if config.sample_bytes is not None:
            corpus, corpus_bytes = _sample_texts(
                corpus, corpus_bytes, config.sample_bytes
            )
            queries, query_bytes = _sample_texts(
                queries, query_bytes, config.sample_bytes
            )

        total_bytes = corpus_bytes + query_bytes
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            1,
            min(total_bytes // _MIN_TASK_BYTES, n_cores),
            total_bytes // _TARGET_TASK_BYTES,
        )
        texts = ensure_parallelism(
            checkpoints.keep(corpus.union(queries).distinct().select("terms"))
        ).coalesce(n_tasks)
        _, singular_vectors = randomized_svd(texts, idf, config)

        # Singular vectors give almost no weight to rare terms, which are what identifies a passage.
        # Rescale each term vector so that its norm equals its IDF (Husbands et al., 2005).
        term_vectors = (
            singular_vectors / _safe_row_norms(singular_vectors) * idf[:, None]
        )
        scatter = _sum_matrix_products(
            texts, accumulate_scatter, term_vectors, term_vectors.shape[1]
        )

    # Downweight directions shared by many passages, such as language: they are not discriminative.
    variances, eigenvectors = np.linalg.eigh(scatter)
    mean_variance = variances.mean() if variances.size else 1.0
    damped_axes = eigenvectors * np.sqrt(
        mean_variance / np.maximum(variances, mean_variance)
    )
    return LatentSpace(idf, (term_vectors @ damped_axes).astype(np.float32))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the passage-level IDF of each term, and the total size of the texts in bytes."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(NUM_TERMS + 1)
        n_passages = 0
        n_bytes = 0
        for batch in split_batches(batches, column="terms"):
            terms_by_position = (
                Passages(_unpack_terms(batch["terms"]))
                .terms()
                .T.astype(_TERM_DTYPE, order="C")
            )
            for position, terms in enumerate(terms_by_position):
                terms[(terms_by_position[:position] == terms).any(axis=0)] = (
                    _PADDING_TERM
                )
            frequencies += np.bincount(
                terms_by_position.ravel(), minlength=NUM_TERMS + 1
            )
            n_passages += terms_by_position.shape[1]
            n_bytes += pc.sum(batch["n_bytes"], min_count=0).as_py()
        yield _to_chunked_batch(np.append(frequencies, [n_passages, n_bytes]))

    totals = _sum_task_arrays(
        _pack_terms(texts), count_frequencies, np.zeros(NUM_TERMS + 3)
    )
    idf = np.log1p((totals[-2] + 1) / (totals[:-2] + 1)).astype(np.float32)
    idf[_PADDING_TERM] = 0
    return idf, int(totals[-1])


def randomized_svd(
    texts: DataFrame, idf: np.ndarray, config: SvdConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the passage-term matrix."""

    def accumulate_sketch(
        passages: Passages, weighted_basis: np.ndarray, total: np.ndarray
    ) -> None:
        projected = passages.sums(weighted_basis)
        projected *= 1 / passages.lengths(idf) ** 2
        passages.add_to_terms(projected, total)

    def accumulate_gram(
        passages: Passages, weighted_basis: np.ndarray, total: np.ndarray
    ) -> None:
        projected = passages.sums(weighted_basis)
        projected *= 1 / passages.lengths(idf)
        total += projected.T @ projected

    texts = _pack_terms(texts)
    # Apply the IDF weights on the driver to save the tasks one multiplication per word.
    weights = idf[:, None]
    shape = (NUM_TERMS + 1, config.rank + config.oversampling)
    basis = np.random.default_rng(config.seed).standard_normal(shape, np.float32)
    for _ in range(max(1, config.power_iterations)):
        sketch = (
            _sum_matrix_products(
                texts, accumulate_sketch, basis * weights, NUM_TERMS + 1
            )
            * weights
        )
        eigenvalues, eigenvectors = _principal_axes(_gram_matrix(sketch))
        basis = sketch @ (eigenvectors / np.sqrt(eigenvalues)).astype(np.float32)
    gram = _sum_matrix_products(texts, accumulate_gram, basis * weights, basis.shape[1])
    eigenvalues, eigenvectors = _principal_axes(gram)
    return np.sqrt(eigenvalues[: config.rank]), basis @ eigenvectors[
        :, : config.rank
    ].astype(np.float32)


def hash_normalized_words(strings: pa.Array) -> RaggedArray:
    """Lowercase each text, tokenise it into runs of letters and digits, and hash the tokens."""
    texts = TextBuffer(pc.utf8_lower(strings))
    data = texts.data
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # Outside ASCII, the delimiters are Latin-1 symbols and general and CJK punctuation.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    is_word_byte[symbol_starts[:, None] + np.arange(2)] = is_word_byte[
        punct_starts[:, None] + np.arange(3)
    ] = False
    return texts.word_hashes(is_word_byte)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & (NUM_TERMS - 1)).astype(np.int32)


def _pack_terms(texts: DataFrame, seed: int = 0) -> DataFrame:
    """Encode each text as its hash, byte size and packed ``terms``, which are faster to re-read.

    A DataFrame without a ``text`` column is assumed to be packed already.
    """
    if "text" not in map(str.lower, texts.columns):
        return texts

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = hash_normalized_words(batch["text"])
            terms = RaggedArray(to_term_ids(hashes).astype(_TERM_DTYPE), offsets)
            packed = pa.array([terms.of(i).tobytes() for i in range(len(batch))])
            yield batch.drop_columns("text").append_column("terms", packed)

    text_hash = F.xxhash64(F.lit(seed), "text").alias("text_hash")
    hashed_texts = texts.select(
        "text", text_hash, F.octet_length("text").alias("n_bytes")
    )
    return hashed_texts.mapInArrow(
        pack_batches, "text_hash long, n_bytes int, terms binary"
    )


def _sample_texts(
    packed: DataFrame, total_bytes: int, target_bytes: int
) -> tuple[DataFrame, int]:
    """Sample whole texts down to about ``target_bytes``. Return the sample and its expected size."""
    uniform_hash = F.pmod("text_hash", 1 << 53) / (1 << 53)
    return packed.where(uniform_hash * total_bytes < target_bytes), min(
        total_bytes, target_bytes
    )


def _unpack_terms(packed: pa.Array) -> RaggedArray:
    counts = pc.binary_length(packed).to_numpy() // _TERM_DTYPE.itemsize
    return RaggedArray(
        np.frombuffer(b"".join(packed.to_pylist()), _TERM_DTYPE),
        counts_to_offsets(counts),
    )


def _sum_matrix_products(
    texts: DataFrame,
    accumulate: Callable[[Passages, np.ndarray, np.ndarray], None],
    basis: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Sum ``accumulate(passages, basis, total)`` over all texts into a matrix of ``n_rows`` rows."""
    shape = (n_rows, basis.shape[1])
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in split_batches(batches, 1 << 20, "terms"):
            accumulate(
                Passages(_unpack_terms(batch["terms"])), broadcast_basis.value, total
            )
        yield _to_chunked_batch(total)

    try:
        return _sum_task_arrays(texts, multiply_partition, np.zeros(shape, np.float32))
    finally:
        broadcast_basis.destroy()


def _to_chunked_batch(array: np.ndarray) -> pa.RecordBatch:
    chunks = [
        chunk.tobytes() for chunk in np.array_split(array.ravel(), _NUM_SUM_CHUNKS)
    ]
    return pa.record_batch({"piece": np.arange(_NUM_SUM_CHUNKS), "numbers": chunks})


def _sum_task_arrays(
    texts: DataFrame, partition_fn: Callable, zero_value: np.ndarray
) -> np.ndarray:
    """Sum the arrays that tasks emit via :func:`_to_chunked_batch`, reducing each chunk separately."""
    schema = "piece long, numbers binary"
    dtype = zero_value.dtype

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(value.as_buffer(), dtype) for value in batch["numbers"]
            )
        yield pa.record_batch(
            {"piece": batch["piece"][:1], "numbers": [total.tobytes()]}
        )

    sums = (
        texts.mapInArrow(partition_fn, schema)
        .groupBy("piece")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
    )
    chunks = [
        np.frombuffer(value.as_buffer(), dtype)
        for value in sums.sort_by("piece")["numbers"]
    ]
    return np.concatenate(chunks).reshape(zero_value.shape) if chunks else zero_value


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix.T @ matrix


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and their eigenvectors, dropping numerical noise."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    significant = np.flatnonzero(eigenvalues > eigenvalues.max(initial=0) * 1e-10)[::-1]
    return eigenvalues[significant], eigenvectors[:, significant]


def _safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row as a column vector, clamped to avoid division by zero."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-20)[:, None]
