"""Tests for self-referencing tables, checked against a naive parent-by-parent traversal."""

import random

import pytest

from tableferry import TableName
from tableferry.operators.hierarchy import compute_load_order, find_ancestors
from tableferry.plans.subset import ForeignKey, copy_subset
from tests.support import to_multiset, session_settings, values


def make_cyclic_hierarchy(seed):
    """Return a child-to-parent mapping for a hierarchy that contains cycles.

    It has a long chain, a long cycle with nodes leading into it, a self-loop and random edges.
    """
    rng = random.Random(seed)
    parents = {n: n - 1 if n else None for n in range(70)}
    parents |= {100 + n: 100 + (n + 1) % 37 for n in range(40)} | {99: 99}
    parents |= {
        n: rng.choice([None, 5, -1, *range(200, 300, 3)]) for n in range(200, 300)
    }
    return parents


def walk_ancestors(parents, node):
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node


@pytest.mark.parametrize(
    ("parents", "broadcast_limit"),
    [
        (make_cyclic_hierarchy(0), "10m"),
        (make_cyclic_hierarchy(1), -1),
        ({}, "10m"),
        ({1: 2, 2: 1}, "10m"),
        ({1: 2, 2: 3, 3: 4}, "10m"),
    ],
)
def test_load_order_matches_naive_traversal(spark, frame, parents, broadcast_limit):
    expected = []
    for node in parents:
        visited, end_node = walk_ancestors(parents, node)
        if end_node is None:
            expected.append((node, "ok", len(visited) - 1, visited[-1]))
        else:
            expected.append(
                (node, "cycle" if end_node in parents else "missing_parent", None, None)
            )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert to_multiset(
            compute_load_order(frame("id int, up int", parents.items()), "id", "up")
        ) == to_multiset(expected)


@pytest.mark.parametrize("starts", [[69, 30, 30, 139, 99, 250, 251, -1, None], [0], []])
def test_find_ancestors_returns_shortest_distance(frame, starts):
    parents = make_cyclic_hierarchy(2)
    min_distances = {}
    for start in starts:
        for distance, node in enumerate(walk_ancestors(parents, start)[0]):
            min_distances[node] = min(distance, min_distances.get(node, distance))
    ancestors_df = find_ancestors(
        frame("id int, up int", parents.items()), "id", "up", frame("id int", starts)
    )
    assert to_multiset(ancestors_df) == to_multiset(min_distances.items())


def test_copy_subset_includes_all_referenced_rows(frame, warehouse):
    person, member, team, site = (
        TableName("hr", name) for name in ("person", "member", "team", "site")
    )
    tables = {
        person: frame(
            "id int, boss int, site int", [(1, 2, 7), (2, None, None), (3, 2, 9)]
        ),
        member: frame(
            "person int, team string",
            [(1, "a"), (2, "b"), (2, "b"), (2, "?"), (3, "c")],
        ),
        team: frame("id string, site int", [("a", None), ("b", 8), ("c", 9)]),
        site: frame("id int", [7, 8, 9]),
    }
    foreign_keys = [
        ForeignKey(team, "site", site, "id"),
        ForeignKey(person, "site", site, "id"),
        ForeignKey(member, "team", team, "id"),
        ForeignKey(member, "person", person, "id"),
    ]
    copy_subset(
        tables,
        ForeignKey(person, "boss", person, "id"),
        foreign_keys,
        frame("id int", [1]),
        warehouse,
    )
    assert values(warehouse.table(person).read(), "id") == [1, 2]
    assert values(warehouse.table(member).read(), "team") == ["?", "a", "b", "b"]
    assert values(warehouse.table(team).read(), "id") == ["a", "b"]
    assert values(warehouse.table(site).read(), "id") == [7, 8]
