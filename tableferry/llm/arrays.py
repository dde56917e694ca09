"""NumPy and Arrow idioms for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes; different values never collide."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes: its group, and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    starts = np.zeros(len(columns[0]) + 1, bool)
    starts[[0, -1]] = True
    for column in columns:
        starts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(starts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive groups, which is zero for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def batch_groups_by_size(offsets: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """The members of consecutive groups, none empty, as matrices with one column per group.

    A matrix holds groups of one size: as many as have ``budget`` members, or else a single one.
    """
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    starts, sizes = offsets[order], sizes[order]
    for low, high in pairwise(run_offsets(sizes).tolist()):
        places = np.arange(sizes[low])[:, None]
        step = max(1, budget // sizes[low])
        for first in range(low, high, step):
            yield starts[first : min(first + step, high)] + places


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from zero, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges that exceed the budget by no more than their last item."""
    return pairwise(run_offsets(counts_to_offsets(sizes)[:-1] // budget).tolist())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The 64-bit integer that starts at each byte, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by ``key`` so that no group is divided between two."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = run_offsets(batch[key].to_numpy())[-2]
        if last_start or (unfinished and unfinished[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches(
                [*unfinished, batch[:last_start]]
            ).combine_chunks()
            unfinished = []
        unfinished.append(batch[last_start:])
    if unfinished:
        yield pa.Table.from_batches(unfinished).combine_chunks()
