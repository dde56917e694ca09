"""Executor-side steps of the edit-distance join: split lines into keyed segments and verify buckets.

If a line is split into ``k + 1`` segments, any line within ``k`` edits of it contains at least one
segment unchanged and near its original position (Li et al., 2011). Segments are therefore keyed by
line length, segment index and content, and lines of equal or greater length probe those keys with a
few of their substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_ranges,
    dense_ids,
    expand_counts,
    mix64,
    run_offsets,
)
from tableferry.llm.edit_distance import bounded_edit_distance
from tableferry.llm.texts import TextBuffer

_PAIRS_PER_BATCH = 1 << 18
_HISTOGRAM_BINS = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for fuzzy line matching.

    Two lines match within one edit per ``chars_per_edit`` characters of the shorter line, capped at
    ``max_edits``. Buckets with more than ``bucket_lines`` lines are split, which does not affect the
    result.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    bucket_lines: int = 512

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths // self.chars_per_edit, self.max_edits)


class SubstringSelections(NamedTuple):
    """Substrings ``start:stop`` of the strings at ``row``, and the bucket each one hashes to.

    ``surplus`` is how many characters longer the string is than the bucket's indexed strings, and
    ``edits`` is their edit-distance threshold. A selection is ``active`` if the string is itself
    indexed in that bucket, meaning the substring is one of its own segments.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bucket: np.ndarray
    active: np.ndarray
    surplus: np.ndarray
    edits: np.ndarray

    def where(self, mask: np.ndarray) -> SubstringSelections:
        return SubstringSelections(*(column[mask] for column in self))


def select_line_substrings(
    lines: pa.Array, rows: np.ndarray, closeness: LineMatchConfig
) -> SubstringSelections:
    """Select probe substrings of ``lines[rows]`` for each equal or shorter length a match can have."""
    length_diffs = np.arange(closeness.max_edits + 1)
    edits = closeness.edits(pc.utf8_length(lines).to_numpy()[rows, None] - length_diffs)
    row, length_diff = np.nonzero(edits >= np.maximum(length_diffs, 1))
    return select_substrings(lines, rows[row], length_diff, edits[row, length_diff])


def select_substrings(
    strings: pa.Array, rows: np.ndarray, length_diff: np.ndarray, edits: np.ndarray
) -> SubstringSelections:
    """Select substrings of ``strings[rows]`` to probe for strings ``length_diff`` characters shorter.

    In any match, some unchanged segment ``i`` has at most ``i`` edits before it and ``edits - i``
    after it, which bounds its shift from both sides.
    """
    code_points, offsets = TextBuffer(strings).code_points()
    # Polynomial rolling hash. Scaling by the remaining powers makes it position-independent.
    powers = np.cumprod(np.full(len(code_points) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(int(powers[-1]), -1, 1 << 64))

    max_edits = edits.max(initial=0)
    segment, shift = np.array(
        [(i, s) for i in range(max_edits + 1) for s in range(-i, i + 1)]
    ).T
    input_idx, probe_idx = np.nonzero(
        abs(shift - length_diff[:, None]) <= edits[:, None] - segment
    )
    row = rows[input_idx]
    length_diff = length_diff[input_idx]
    edits = edits[input_idx]
    segment = segment[probe_idx]
    shift = shift[probe_idx]

    length = (np.diff(offsets) - 1)[row]
    indexed_length = length - length_diff
    start = np.clip(indexed_length * segment // (edits + 1) + shift, 0, length)
    stop = np.clip(indexed_length * (segment + 1) // (edits + 1) + shift, start, length)
    abs_start = offsets[row] + start
    abs_stop = offsets[row] + stop
    hashes = (
        (prefix_sums[abs_stop] - prefix_sums[abs_start])
        * powers[len(code_points) - abs_start]
        * inverse_power
    )
    bucket = mix64(hashes + mix64((indexed_length << 16) | segment)).view(np.int64)
    return SubstringSelections(
        row, start, stop, bucket, (length_diff == 0) & (shift == 0), length_diff, edits
    )


def find_earliest_close_lines(
    rows: pa.Table, closeness: LineMatchConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(row, earliest match, distance)`` for rows that match an earlier row in their ``tile``."""
    lines = rows["line"].to_pylist()
    for later, earlier, limits in _generate_candidate_pairs(rows, closeness):
        for start, stop in pairwise(run_offsets(later).tolist()):
            line = lines[later[start]]
            for candidate, limit in zip(
                earlier[start:stop].tolist(), limits[start:stop].tolist()
            ):
                if (
                    distance := bounded_edit_distance(line, lines[candidate], limit)
                ) is not None:
                    yield later[start], candidate, distance
                    break


def _generate_candidate_pairs(
    rows: pa.Table, closeness: LineMatchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ordered ``(later, earlier, edit limit)`` arrays of same-tile lines with similar histograms."""
    code_points = TextBuffer(rows["line"]).code_points()
    bin_idx = (
        code_points.owners * _HISTOGRAM_BINS + code_points.values % _HISTOGRAM_BINS
    )
    # The int8 counts may overflow, which can only make two lines look more similar.
    histograms = np.bincount(bin_idx, minlength=len(rows) * _HISTOGRAM_BINS).astype(
        np.int8
    )
    histograms = histograms.reshape(len(rows), -1)
    edits = closeness.edits(code_points.counts - 1)
    is_active = rows["active"].to_numpy()
    line_ids = dense_ids(rows["line"].combine_chunks())

    _, tile_positions = expand_counts(np.diff(run_offsets(rows["tile"].to_numpy())))
    for start, stop in chunk_ranges(tile_positions, _PAIRS_PER_BATCH):
        later, earlier_position = expand_counts(tile_positions[start:stop])
        later += start
        earlier = later - tile_positions[later] + earlier_position
        is_candidate = (is_active[later] | is_active[earlier]) & (
            line_ids[later] != line_ids[earlier]
        )
        later = later[is_candidate]
        earlier = earlier[is_candidate]
        limits = np.minimum(edits[later], edits[earlier])
        # One edit changes at most two histogram bins, each by one.
        differences = histograms.take(later, axis=0) - histograms.take(earlier, axis=0)
        is_similar = abs(differences).sum(axis=1, dtype=np.int16) <= 2 * limits
        yield later[is_similar], earlier[is_similar], limits[is_similar]
