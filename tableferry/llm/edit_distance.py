"""Bounded Levenshtein distance using a banded bit-parallel algorithm (Hyyrö, 2003)."""

from __future__ import annotations

from bisect import bisect_left


def bounded_edit_distance(first: str, second: str, max_distance: int) -> int | None:
    """Return the edit distance in code points, or None if it exceeds ``max_distance``.

    Each column of the diagonal band has ``2 * max_distance + 1`` cells, encoded as two bit vectors
    of positive and negative vertical deltas. Running time is therefore linear in the string length.
    """
    if abs(len(first) - len(second)) > max_distance:
        return None
    common_length = common_prefix_length(first, second)
    first = first[common_length:][::-1]
    second = second[common_length:][::-1]
    common_length = common_prefix_length(first, second)
    pattern = first[common_length:]
    text = second[common_length:]

    # Bit b of column c is row c - max_distance + b. The result lies on the diagonal of `target_bit`.
    band_mask = (2 << 2 * max_distance) - 1
    high_bit = 1 << 2 * max_distance
    target_bit = 1 << (max_distance + len(pattern) - len(text))
    distance = abs(len(pattern) - len(text))
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to the column where it last entered the band and its match mask at that point.
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        last_column, mask = char_masks.get(character, (column, 0))
        return mask >> (column - last_column)

    for column in range(-max_distance, len(text)):
        if column + max_distance < len(pattern):
            character = pattern[column + max_distance]
            char_masks[character] = column, get_match_mask(character, column) | high_bit
        if column < 0:
            continue
        matches = get_match_mask(text[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & target_bit
        if distance > max_distance:
            return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
    return distance


def common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    lengths = range(1, min(len(first), len(second)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: first[:length] != second[:length]
    )
