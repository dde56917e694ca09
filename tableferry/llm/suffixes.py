"""Extract anchored suffixes from texts and find duplicate spans in a sorted bucket of them.

Sorting every suffix would shuffle fifty times the corpus size, so only *anchored* suffixes are
sorted. A window's anchor is its minimizer: the position whose prefix of two 8-byte tokens has the
lowest hash. Identical windows have their anchor at the same offset, so no duplicate is missed,
and adjacent windows usually share an anchor.

Each suffix is serialized as a record whose sort key holds the bytes from the anchor onward, the
bytes before the anchor in reverse, and the number of bytes its windows cover on each side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tableferry.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    mix64,
    run_offsets,
)
from tableferry.llm.corpus import DOCUMENT_KEY
from tableferry.llm.string_sort import common_prefix_lengths, multikey_quicksort
from tableferry.llm.texts import TextBuffer, split_batches

PREFIX_BYTES = 16
_SLICE_BYTES = 1 << 17


def record_type(window_size: int) -> np.dtype:
    key_field = ("key", "u1", window_size + (window_size - PREFIX_BYTES) + 2)
    return np.dtype(
        [
            ("rank", "i8"),
            ("text_hash", "i8"),
            ("anchor", "i4"),
            ("divided", "?"),
            key_field,
        ]
    )


class Anchors:
    """Anchored suffixes for the windows that start in one slice of a batch's text buffer.

    ``leads`` holds each suffix's prefix. ``draws`` holds a pseudorandom value per suffix that is
    deterministic across task retries.
    """

    def __init__(
        self, batch: pa.RecordBatch, texts: TextBuffer, start: int, window_size: int
    ):
        self._batch = batch
        self._window = window_size
        self._reach = window_size - PREFIX_BYTES
        n_windows = min(_SLICE_BYTES, len(texts.data) - start)
        data = np.pad(
            texts.data[start : start + n_windows + window_size], (0, window_size)
        )
        self._data = np.pad(data, (self._reach, 0))

        minimizers = _find_minimizers(data, self._reach + 1)[:n_windows]
        # A window that would run past the end of its text has no anchor.
        text_ends = texts.offsets[1:] - start
        text_idx, offset_from_end = expand_counts(
            np.minimum(np.diff(texts.offsets), window_size)
        )
        invalid_starts = text_ends[text_idx] - 1 - offset_from_end
        minimizers[
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < n_windows)]
        ] = -1

        runs = run_offsets(minimizers)
        is_valid = minimizers[runs[:-1]] >= 0
        first_window = runs[:-1][is_valid]
        last_window = runs[1:][is_valid] - 1
        self._at = minimizers[first_window]
        self._before, self._after = (
            self._at - first_window,
            last_window + window_size - self._at,
        )
        self._texts = np.searchsorted(text_ends, self._at, side="right")
        self._anchors = self._at + start - texts.offsets[self._texts]

        self.leads = (
            sliding_window_view(data, PREFIX_BYTES)[self._at]
            .view(f"S{PREFIX_BYTES}")
            .ravel()
        )
        doc_hashes = mix64(batch["rank"].to_numpy() ^ batch["text_hash"].to_numpy())
        seeds = doc_hashes[self._texts] + self._anchors.astype(np.uint64)
        self.draws = (mix64(seeds) >> 1).astype(np.int64)

    def records(self, indices: np.ndarray, is_salted: np.ndarray) -> np.ndarray:
        window_size = self._window
        max_offset = self._reach
        n_before = self._before[indices]
        n_after = self._after[indices]
        context = sliding_window_view(self._data, max_offset + window_size)[
            self._at[indices]
        ]
        prefix_masks = np.tri(window_size + 1, window_size, -1, np.uint8)

        records = np.empty(len(indices), record_type(window_size))
        for name in DOCUMENT_KEY:
            records[name] = self._batch[name].to_numpy()[self._texts[indices]]
        records["anchor"], records["divided"] = (
            self._anchors[indices],
            is_salted[indices],
        )
        key = records["key"]
        key[:, :window_size] = context[:, max_offset:] * prefix_masks[n_after]
        key[:, window_size:-2] = (
            context[:, max_offset - 1 :: -1] * prefix_masks[n_before, :max_offset]
        )
        key[:, -2], key[:, -1] = n_before, n_after
        return records


def iter_anchors(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[Anchors]:
    for batch in split_batches(batches):
        texts = TextBuffer(batch["text"])
        for start in range(0, len(texts.data), _SLICE_BYTES):
            yield Anchors(batch, texts, start, window_size)


def compare_suffixes(
    records: np.ndarray, window_size: int, is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans and the ``unsettled`` ones that need a cross-bucket check.

    A suffix needs that check if its prefix is salted across buckets (``divided``), or if
    ``records`` is only a chunk of a bucket. Exact duplicates of a suffix are resolved immediately,
    so only the earliest document's copy is compared further.
    """
    records = records.take(multikey_quicksort(records["key"]))
    lcp = common_prefix_lengths(records["key"])
    ranks = records["rank"].copy()
    is_duplicate = _has_earlier_document(
        np.cumsum(lcp < records["key"].shape[1]), ranks
    )
    yield _build_span_batch(records.compress(is_duplicate))

    prefix_ids = np.cumsum(lcp < PREFIX_BYTES)
    is_cross_bucket = records["divided"] | (not is_whole)
    unresolved = records.compress(is_cross_bucket & ~is_duplicate)
    keys = map(bytes, unresolved["key"])
    yield _build_span_batch(
        unresolved,
        [key[window_size:][: key[-2]][::-1] + key[: key[-1]] for key in keys],
    )

    local_idx = np.flatnonzero(~is_cross_bucket & ~is_duplicate)
    is_candidate = np.isin(
        prefix_ids[local_idx],
        prefix_ids[local_idx][
            _has_earlier_document(prefix_ids[local_idx], ranks[local_idx])
        ],
    )
    yield _find_partial_repeats(records.take(local_idx[is_candidate]), window_size)


def _find_minimizers(data: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the leftmost position with the lowest prefix hash in each ``n_candidates`` window."""
    tokens = sliding_uint64(data) * GOLDEN_RATIO_64
    tokens ^= tokens >> 29
    packed_hashes = tokens[:-8] * GOLDEN_RATIO_64
    packed_hashes += tokens[8:]
    packed_hashes &= 0xFFFFFFFF << 32
    packed_hashes |= np.arange(len(packed_hashes), dtype=np.uint64)
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        packed_hashes = np.minimum(packed_hashes[:-step], packed_hashes[step:])
        covered += step
    return (packed_hashes & 0xFFFFFFFF).view(np.int64)


def _find_partial_repeats(records: np.ndarray, window_size: int) -> pa.RecordBatch:
    """Find duplicate spans among sorted suffixes that match in only some of their windows.

    Two windows are equal if they match on both sides of the anchor. The suffix sort order gives
    the matches from the anchor onward; sorting the reversed preceding bytes gives those before it.
    """
    key = records["key"]
    ranks = records["rank"].copy()
    backward_order = multikey_quicksort(key[:, window_size:-2])
    backward_positions = np.argsort(backward_order)
    lcp_after = common_prefix_lengths(key[:, :window_size])
    lcp_before = common_prefix_lengths(key[backward_order, window_size:-2])

    # All windows of a suffix overlap, so the duplicate ones form a single span around its anchor.
    extents = key[:, -2:].T.copy()
    duplicate_extents = np.zeros((len(records), 2), np.uint8)
    for offset in range(window_size - PREFIX_BYTES + 1):
        candidate_idx = np.flatnonzero(
            (extents[0] >= offset) & (extents[1] >= window_size - offset)
        )
        after_ids = np.cumsum(lcp_after < window_size - offset)[candidate_idx]
        before_ids = np.cumsum(lcp_before < offset)[backward_positions[candidate_idx]]
        _, group_ids = np.unique(
            after_ids * (len(records) + 1) + before_ids, return_inverse=True
        )
        duplicate_idx = candidate_idx[
            _has_earlier_document(group_ids, ranks[candidate_idx])
        ]
        duplicate_extents[duplicate_idx] = np.maximum(
            duplicate_extents[duplicate_idx], [offset, window_size - offset]
        )
    key[:, -2:] = duplicate_extents
    return _build_span_batch(records.compress(duplicate_extents[:, 1] > 0))


def _has_earlier_document(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group also contains a document with a lower rank."""
    min_ranks = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _build_span_batch(
    records: np.ndarray, unresolved: list[bytes] | None = None
) -> pa.RecordBatch:
    data = (
        pa.array(unresolved, pa.binary())
        if unresolved
        else pa.nulls(len(records), pa.binary())
    )
    n_before, n_after = records["key"][:, -2:].T
    start = records["anchor"] - n_before
    end = records["anchor"] + n_after
    columns = {name: records[name].copy() for name in DOCUMENT_KEY}
    return pa.record_batch({**columns, "start": start, "end": end, "unsettled": data})
