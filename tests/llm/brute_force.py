"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = components(shingle_sets, edges)
    return [
        (node, len(shingle_sets[node]), labels[node], node == labels[node])
        for node in shingle_sets
    ]


def without_repeated_passages(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    """Return each document's ID, byte count, removed byte count, removed spans and remaining bytes."""
    ranked = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in rows
    ]
    first_seen, result = {}, []
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if first_seen.setdefault(data[i : i + min_length], rank) < rank:
                removed_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append((doc_id, len(data), sum(removed_mask), spans, remaining))
    return result


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for column, b in enumerate(right):
            row.append(
                min(
                    prev_row[column] + (a != b),
                    prev_row[column + 1] + 1,
                    row[column] + 1,
                )
            )
    return row[-1]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check for an edit distance of at most ``max_edits`` by trying each edit at the first mismatch."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return True
    offsets = (1, 1), (0, 1), (1, 0)
    return any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in offsets
    )


def repeated_lines(
    rows: list[tuple], max_edits: int = 2, chars_per_edit: int = 10
) -> list[tuple]:
    """Return each duplicate line's position, its earliest match's position and their edit distance."""
    lines = [
        ((doc_id, line_no), line)
        for doc_id, text in sorted(rows, key=lambda row: row[0])
        for line_no, line in enumerate((text or "").split("\n"))
        if split_words(line)
    ]
    duplicates = []
    for i, (position, line) in enumerate(lines):
        for earlier_position, earlier_line in lines[:i]:
            threshold = min(
                max_edits, min(len(line), len(earlier_line)) // chars_per_edit
            )
            if is_within_edit_distance(line, earlier_line, threshold):
                distance = next(
                    n
                    for n in range(threshold + 1)
                    if is_within_edit_distance(line, earlier_line, n)
                )
                duplicates.append((*position, *earlier_position, distance))
                break
    return duplicates


def find_maximal_conversations(rows: list[tuple]) -> dict[int, tuple]:
    conversations: dict[int, tuple] = {}
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns
            and (len(other) > len(turns) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float = 1.5, max_epochs: int = 2
) -> dict:
    targets, remaining_budget, uncapped_sources = (
        {},
        budget * sum(sizes.values()),
        set(sizes),
    )
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        over_cap = {
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        remaining_budget -= sum(targets[source] for source in over_cap)
        uncapped_sources -= over_cap
    return targets
