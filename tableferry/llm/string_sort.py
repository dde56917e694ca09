"""Sort the byte strings of one bucket by multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import expand_counts, group_sums, counts_to_offsets


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically.

    Each partition is split three ways on an 8-byte token, and only the rows equal to the pivot
    advance to the next token. All unsorted partitions are split together, so each level takes a few
    vectorized operations.
    """
    n_rows = len(strings)
    n_tokens = -(-strings.shape[1] // 8)
    padded = np.zeros((n_rows, 8 * (n_tokens + 1)), np.uint8)
    padded[:, : strings.shape[1]] = strings
    tokens = padded.view(">u8").astype(np.uint64).ravel()

    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    # A cursor points to a row's next token. Cursors are grouped by partition, and `output_starts`
    # holds each partition's offset in the sorted output.
    cursors, sizes, output_starts = (
        order * (n_tokens + 1),
        np.array([n_rows]),
        np.array([0]),
    )
    while len(cursors):
        offsets, current = counts_to_offsets(sizes), tokens[cursors]
        pivots = np.repeat(current[offsets[:-1] + rng.integers(sizes)], sizes)
        masks = current < pivots, current == pivots, current > pivots
        less, equal, greater = (np.compress(mask, cursors) for mask in masks)
        n_less, n_equal = (group_sums(mask, offsets) for mask in masks[:2])
        cursors = np.concatenate([less, equal + 1, greater])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        output_starts = np.concatenate(
            [output_starts, output_starts + n_less, output_starts + n_less + n_equal]
        )[sizes > 0]
        sizes = sizes[sizes > 0]

        is_sorted = (sizes == 1) | (
            cursors[counts_to_offsets(sizes)[:-1]] % (n_tokens + 1) == n_tokens
        )
        is_row_sorted = np.repeat(is_sorted, sizes)
        partition_idx, position = expand_counts(sizes[is_sorted])
        order[output_starts[is_sorted][partition_idx] + position] = cursors[
            is_row_sorted
        ] // (n_tokens + 1)
        cursors, sizes, output_starts = (
            cursors[~is_row_sorted],
            sizes[~is_sorted],
            output_starts[~is_sorted],
        )
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row, or 0 for the first."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)
