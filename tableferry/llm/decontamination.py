"""Find documents that contain benchmark items, either verbatim or paraphrased.

Every corpus passage is compared with every benchmark passage in a latent semantic space, and every
word n-gram is looked up in an index of the benchmark's n-grams. On a high cosine similarity or an
n-gram hit, the surrounding words are verified against the item by longest common subsequence (LCS)
and answer overlap. The search does not shuffle the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.frames import union_all
from tableferry.llm.arrays import expand_counts, counts_to_offsets, run_offsets
from tableferry.llm.corpus import (
    DOCUMENT_KEY,
    rank_to_doc_id,
    with_document_key,
    store,
    select_texts,
)
from tableferry.llm.latent_space import (
    PASSAGE_STRIDE,
    PASSAGE_WORDS,
    SvdConfig,
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_normalized_words,
    to_term_ids,
)
from tableferry.llm.texts import RaggedArray, ngram_hashes, split_batches

# Side length of the square tiles in which the cosine similarity matrix is computed.
_TILE_SIZE = 1024
# Number of slots in the Bloom filter that rejects most n-grams before the index lookup.
_BLOOM_FILTER_SIZE = 1 << 22

_MATCH_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "word_share": pa.float64(),
        "answer_found": pa.bool_(),
        "kind": pa.string(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document span to a benchmark item. Shares are IDF-weighted.

    - A ``copy`` contains ``copy_share`` of the item as a common subsequence.
    - A ``paraphrase`` contains ``word_share`` of the item's words in any order,
      ``paraphrase_share`` as a common subsequence, and ``answer_share`` of the answer's words.
    - An ``excerpt`` contains ``excerpt_words`` consecutive words of the item, or all of a shorter
      item.

    Scattered common words can overlap by chance. If the shared words weigh less than
    ``scattered_weight``, the required share must therefore occur within a window of twice the
    item's length and cover at least ``min_item_words`` words. No threshold depends on corpus size.

    Passages are verified if their cosine similarity reaches ``min_cosine`` or they contain an
    excerpt. Items with fewer than ``min_item_words`` words are ignored, since they would match by
    chance. The benchmark is broadcast in blocks of about ``block_bytes``, and each block requires
    one pass over the corpus.
    """

    min_cosine: float = 0.42
    copy_share: float = 0.6
    word_share: float = 0.5
    paraphrase_share: float = 0.25
    answer_share: float = 0.6
    excerpt_words: int = 13
    scattered_weight: float = 30.0
    min_item_words: int = 5
    block_bytes: int = 4 << 20


class MatchEvidence(NamedTuple):
    lcs_share: float
    word_share: float
    answer_found: bool
    kind: str


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    match_config: MatchConfig = MatchConfig(),
    svd_config: SvdConfig = SvdConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` that it contains.

    The columns are ``doc_id``, ``item_id``, ``cosine``, and the evidence for the best match, as
    defined by :class:`MatchConfig`. Case and punctuation are ignored. If an item has no answer, its
    last quarter is used instead. Null and empty texts never match on either side, duplicate rows
    count once, and null ids are preserved.
    """
    matches = _matches(docs, benchmark, answer_column, match_config, svd_config)
    best_match = F.max(F.struct(*MatchEvidence._fields, "cosine")).alias("best")
    pairs = matches.groupBy(
        rank_to_doc_id(F.col("rank")).alias("doc_id"), "item_id"
    ).agg(best_match)
    return pairs.select("doc_id", "item_id", "best.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    match_config: MatchConfig = MatchConfig(),
    svd_config: SvdConfig = SvdConfig(),
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, as detected by :func:`find_contamination`."""
    matches = _matches(docs, benchmark, answer_column, match_config, svd_config)
    return (
        with_document_key(docs)
        .join(matches.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, other_words: np.ndarray
) -> float:
    """Return the maximum weight of a common subsequence, given one weight per word of ``item_words``."""
    scores = np.zeros(len(other_words) + 1)
    for word, weight in zip(item_words, weights):
        extended = np.maximum(scores[1:], scores[:-1] + weight * (other_words == word))
        np.maximum.accumulate(extended, out=scores[1:])
    return float(scores[-1])


class NgramIndex:
    """Exact-match index of the n-grams of ``width`` words in the selected items."""

    def __init__(self, items: Passages, is_selected: np.ndarray, width: int):
        ngrams = ngram_hashes(items.words, width)
        self._width = width
        self._hashes, self._holders = _find_passage_ngrams(
            items, ngrams, is_selected[ngrams.owners]
        )
        self._sieve = np.zeros(_BLOOM_FILTER_SIZE, bool)
        self._sieve[self._hashes & (_BLOOM_FILTER_SIZE - 1)] = True

    def pairs(self, passages: Passages) -> np.ndarray:
        """Return a 2 x N array pairing the given passages with item passages that share an n-gram."""
        ngrams = ngram_hashes(passages.words, self._width)
        hashes, passage_idx = _find_passage_ngrams(
            passages, ngrams, self._sieve[ngrams.values & (_BLOOM_FILTER_SIZE - 1)]
        )
        starts = np.searchsorted(self._hashes, hashes)
        hit_idx, offsets = expand_counts(
            np.searchsorted(self._hashes, hashes, "right") - starts
        )
        return np.stack(
            [passage_idx[hit_idx], self._holders[starts[hit_idx] + offsets]]
        )


class BenchmarkBlock:
    """A block of benchmark items, with the latent vectors of their passages."""

    def __init__(self, block: pa.Table, space: LatentSpace, match_config: MatchConfig):
        self.ids = block["item_id"].to_pylist()
        self._space, self._matching = space, match_config
        self._passages = Passages(block["text"])
        self._answers = hash_normalized_words(block["answer"])
        self._vectors = self._passages.embed(space.term_vectors)
        # Lower the threshold for items much shorter than a passage, which cannot reach a high cosine.
        item_lengths = self._passages.words.counts[self._passages.owners]
        thresholds = match_config.min_cosine * np.sqrt(
            np.minimum(item_lengths / PASSAGE_STRIDE, 1)
        )
        self._least = np.where(
            item_lengths < match_config.min_item_words, np.inf, thresholds
        ).astype(np.float32)
        word_counts = self._passages.words.counts
        widths = np.minimum(word_counts, match_config.excerpt_words) * (
            word_counts >= match_config.min_item_words
        )
        self._excerpts = [
            NgramIndex(self._passages, widths == width, width)
            for width in set(widths.tolist()) - {0}
        ]

    def candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield the text index, item index, cosine and word span of each candidate match."""
        doc_passages, item_passages, cosines = self._close_pairs(passages)
        texts = passages.owners[doc_passages]
        items = self._passages.owners[item_passages]
        # Passages that imply roughly the same start position for an item are verified together.
        start_bins = (
            passages.first_words[doc_passages]
            - self._passages.first_words[item_passages]
        ) // PASSAGE_WORDS
        order = np.lexsort([-cosines, start_bins, items, texts])
        best = order[run_offsets(texts[order], items[order], start_bins[order])[:-1]]
        item_lengths = self._passages.words.counts[items[best]]
        padding = PASSAGE_STRIDE + item_lengths // 2
        starts = np.maximum(start_bins[best] * PASSAGE_WORDS - padding, 0)
        stops = (start_bins[best] + 1) * PASSAGE_WORDS + item_lengths + padding
        columns = (texts[best], items[best], cosines[best], starts, stops)
        for text_idx, item_idx, cosine, start, stop in zip(
            *(column.tolist() for column in columns)
        ):
            yield text_idx, item_idx, round(cosine, 3), passages.words.of(text_idx)[
                start:stop
            ]

    def evidence(self, item_idx: int, span: np.ndarray) -> MatchEvidence | None:
        """Return the evidence that ``span`` matches the item, or None if it does not match."""
        config = self._matching
        item_words = self._passages.words.of(item_idx)
        span_vocab = set(span.tolist())
        is_present, weights = self._presence(item_words, span_vocab)
        total_weight = float(weights.sum())
        shared_weight = float(weights @ is_present)
        ngram_size = min(config.excerpt_words, len(item_words))
        is_excerpt = b"\1" * ngram_size in is_present.tobytes() and _has_common_ngram(
            item_words, span, ngram_size
        )
        min_weight = total_weight * min(config.word_share, config.copy_share)
        has_enough_overlap = shared_weight >= min_weight and (
            shared_weight >= config.scattered_weight
            or self._is_compact(item_words, weights, span, min_weight)
        )
        if not has_enough_overlap and not is_excerpt:
            return None

        lcs_weight = weighted_lcs(item_words[is_present], weights[is_present], span)
        lcs_share = lcs_weight / total_weight
        word_share = shared_weight / total_weight
        answer = self._answers.of(item_idx)
        answer = answer if len(answer) else item_words[len(item_words) * 3 // 4 :]
        is_present, weights = self._presence(answer, span_vocab)
        answer_found = bool(weights @ is_present >= config.answer_share * weights.sum())
        is_reworded = (
            word_share >= config.word_share and lcs_share >= config.paraphrase_share
        )
        kinds = {
            "copy": lcs_share >= config.copy_share,
            "paraphrase": is_reworded and answer_found,
            "excerpt": is_excerpt,
        }
        kind = next(filter(kinds.get, kinds), None)
        return kind and MatchEvidence(
            round(lcs_share, 6), round(word_share, 6), answer_found, kind
        )

    def _is_compact(
        self,
        item_words: np.ndarray,
        weights: np.ndarray,
        span: np.ndarray,
        min_weight: float,
    ) -> bool:
        """Check whether any window of twice the item's length contains enough of its words and weight."""
        width = 2 * len(item_words)
        cumulative_hits = np.pad(
            item_words[:, None] == span, ((0, 0), (width, 0))
        ).cumsum(axis=1)
        in_window = cumulative_hits[:, width:] > cumulative_hits[:, :-width]
        has_min_words = in_window.sum(axis=0) >= self._matching.min_item_words
        return bool((has_min_words & (weights @ in_window >= min_weight)).any())

    def _presence(
        self, words: np.ndarray, vocab: set[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words found in ``vocab``, and the IDF weight of each word."""
        weights = self._space.idf[to_term_ids(words)].astype(np.float64)
        return np.array([word in vocab for word in words.tolist()]), weights

    def _close_pairs(self, passages: Passages) -> tuple[np.ndarray, ...]:
        """Return passage indices, item passage indices and cosines of similar or n-gram-sharing pairs."""
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
        ]
        exact_pairs = [index.pairs(passages) for index in self._excerpts]
        tiles, cells = np.divmod(
            np.hstack([np.zeros((2, 0), np.int64), *exact_pairs]), _TILE_SIZE
        )
        for row_start in range(0, len(passages.owners), _TILE_SIZE):
            vectors = passages.embed(
                self._space.term_vectors, row_start, row_start + _TILE_SIZE
            )
            for col_start in range(0, len(self._vectors), _TILE_SIZE):
                cosines = vectors @ self._vectors[col_start : col_start + _TILE_SIZE].T
                is_candidate = (
                    cosines >= self._least[col_start : col_start + _TILE_SIZE]
                )
                in_tile = (tiles[0] == row_start // _TILE_SIZE) & (
                    tiles[1] == col_start // _TILE_SIZE
                )
                is_candidate[tuple(cells[:, in_tile])] = True
                rows, columns = np.divmod(
                    np.flatnonzero(is_candidate), cosines.shape[1]
                )
                results.append(
                    (rows + row_start, columns + col_start, cosines[rows, columns])
                )
        return tuple(map(np.concatenate, zip(*results)))


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None,
    match_config: MatchConfig,
    svd_config: SvdConfig,
) -> DataFrame:
    texts = select_texts(docs, *DOCUMENT_KEY)
    answer = benchmark[answer_column] if answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    ).distinct()
    space = fit_latent_space(texts, items, svd_config)

    # Even the shortest item needs one passage vector, so add about 64 bytes of overhead per item.
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "text", "answer")) + 64)
    ).first()[0]
    n_blocks = (total_bytes or 0) // match_config.block_bytes + 1
    block_id = F.pmod(F.xxhash64(*items.columns), n_blocks)
    return union_all(
        _search_block(texts, items.where(block_id == i).toArrow(), space, match_config)
        for i in range(n_blocks)
    )


def _search_block(
    texts: DataFrame, block: pa.Table, space: LatentSpace, match_config: MatchConfig
) -> DataFrame:
    """Match all texts against one block of benchmark items and materialize the result."""
    broadcast_data = texts.sparkSession.sparkContext.broadcast((block, *space))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_table, *space_fields = broadcast_data.value
        items = BenchmarkBlock(item_table, LatentSpace(*space_fields), match_config)
        for batch in split_batches(batches):
            keys, matches = batch.select(DOCUMENT_KEY), []
            for text_idx, item_idx, cosine, span in items.candidates(
                Passages(batch["text"])
            ):
                if evidence := items.evidence(item_idx, span):
                    [key] = keys.slice(text_idx, 1).to_pylist()
                    item_fields = {"item_id": items.ids[item_idx], "cosine": cosine}
                    matches.append(key | item_fields | evidence._asdict())
            if matches:
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    try:
        return store(texts.mapInArrow(search_batches, from_arrow_schema(_MATCH_SCHEMA)))
    finally:
        broadcast_data.destroy()


def _find_passage_ngrams(
    passages: Passages, ngrams: RaggedArray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (hash, passage index) pairs of the selected n-grams, sorted by hash."""
    selected = np.flatnonzero(is_selected)
    text_idx = np.searchsorted(ngrams.offsets, selected, "right") - 1
    hashes = ngrams.values[selected]
    passage_idx = passages.holding(text_idx, selected - ngrams.offsets[text_idx])
    order = np.lexsort([passage_idx, hashes])
    distinct = order[run_offsets(hashes[order], passage_idx[order])[:-1]]
    return hashes[distinct], passage_idx[distinct]


def _has_common_ngram(first: np.ndarray, second: np.ndarray, width: int) -> bool:
    sequences = RaggedArray(
        np.append(first, second), counts_to_offsets([len(first), len(second)])
    )
    ngrams = ngram_hashes(sequences, width)
    return bool(np.isin(ngrams.of(0), ngrams.of(1)).any())
