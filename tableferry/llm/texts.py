"""Vectorized representations of a task's texts: byte buffers, word spans and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_ranges,
    sliding_uint64,
    expand_counts,
    mix64,
    counts_to_offsets,
)

NEWLINE = 0x0A

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One list per text, stored flat: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, text_idx: int) -> np.ndarray:
        return self.values[self.offsets[text_idx] : self.offsets[text_idx + 1]]


class TextBuffer:
    """Texts concatenated into one UTF-8 byte array, each terminated by a newline."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        filled = strings.cast(pa.large_string()).fill_null(empty)
        self._ended = pc.binary_join_element_wise(filled, empty, newline)
        _, offsets, data = self._ended.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    def code_points(self) -> RaggedArray:
        """Return the Unicode code points of each text, including its trailing newline."""
        code_points = np.frombuffer(
            str(self.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        return RaggedArray(
            code_points, counts_to_offsets(pc.utf8_length(self._ended).to_numpy())
        )

    def words(self, word_mask: np.ndarray | None = None) -> RaggedArray:
        """Return each word's start and end offsets. By default, words are split on whitespace."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return RaggedArray(
            boundaries.reshape(-1, 2), np.searchsorted(boundaries, self.offsets) // 2
        )

    def word_hashes(self, word_mask: np.ndarray | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word found by :meth:`words`."""
        spans, offsets = self.words(word_mask)
        starts = spans[:, 0]
        lengths = spans[:, 1] - spans[:, 0]
        chunks = sliding_uint64(self.data)
        hashes = mix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_counts((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(
                mix64(tail_chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64
            ),
        )
        return RaggedArray(mix64(hashes), offsets)


def is_space(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


def ngram_hashes(words: RaggedArray, n: int, pad: bool = False) -> RaggedArray:
    """Hash each word n-gram. With ``pad``, a text of 1 to ``n - 1`` words gets one padded n-gram."""
    counts = np.maximum(words.counts - (n - 1), pad & (words.counts > 0))
    total = len(words.values) + (n - 1) * len(counts)
    # Pad with zeros between texts so that an n-gram never spans two of them.
    padded = np.zeros(total + n, np.uint64)
    padded[np.arange(len(words.values)) + (n - 1) * words.owners] = words.values
    hashes = padded[:total].copy()
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : total + shift]
    text_idx, position = expand_counts(counts)
    return RaggedArray(
        mix64(hashes[words.offsets[text_idx] + (n - 1) * text_idx + position]),
        counts_to_offsets(counts),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so memory scales with the longest text, not the batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch[start:stop]
