"""Copy a small subset of a schema while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tableferry.concurrency import for_each_table
from tableferry.errors import ConfigurationError
from tableferry.frames import union_all
from tableferry.functions.columns import column
from tableferry.model import TableName
from tableferry.operators.hierarchy import find_ancestors
from tableferry.operators.joins import filter_by_keys
from tableferry.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.key``. Each parent has one referenced key."""

    child: TableName
    column: str
    parent: TableName
    key: str


def copy_subset(
    tables: Mapping[TableName, DataFrame],
    hierarchy_fk: ForeignKey,
    foreign_keys: Sequence[ForeignKey],
    seed_keys: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Copy the rows related to ``seed_keys``; return the selected keys and ``link_count``.

    ``hierarchy_fk`` is the root table's self-referencing foreign key. The subset contains the seed
    rows and all their ancestors, the rows in other tables that reference them, and every row that
    these reference transitively.
    """
    root_table = hierarchy_fk.parent
    inbound_fks = [fk for fk in foreign_keys if fk.parent == root_table]
    outbound_fks = [fk for fk in foreign_keys if fk.parent != root_table]
    # Map each table that contains root table keys to its join key column.
    join_keys = {root_table: hierarchy_fk.key} | {
        fk.child: fk.column for fk in inbound_fks
    }
    if len(join_keys) <= len(inbound_fks) or any(
        fk.parent in join_keys for fk in outbound_fks
    ):
        raise ConfigurationError(
            f"a table may refer to {root_table} once, and then not be referred to itself"
        )

    selected_keys = find_ancestors(
        tables[root_table], hierarchy_fk.key, hierarchy_fk.column, seed_keys
    )

    def copy_matching_rows(name: TableName) -> int:
        keys = selected_keys.select(column(hierarchy_fk.key).alias(join_keys[name]))
        return warehouse.table(name).replace(filter_by_keys(tables[name], keys))

    for_each_table(
        warehouse.spark, copy_matching_rows, join_keys, max_parallel=len(join_keys)
    )
    _copy_parent_rows(tables, outbound_fks, set(join_keys), warehouse)
    return selected_keys


def _copy_parent_rows(
    tables: Mapping[TableName, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    copied_tables: set[TableName],
    warehouse: Warehouse,
) -> None:
    """Copy the rows referenced by the copied tables, in topological order (children first)."""
    sorter = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.parent, fk.child)
    for name in sorter.static_order():
        referenced_key_dfs = [
            warehouse.table(fk.child).read().select(column(fk.column).alias(fk.key))
            for fk in foreign_keys
            if fk.parent == name and fk.child in copied_tables
        ]
        if referenced_key_dfs:
            keys = union_all(referenced_key_dfs).dropna().distinct()
            warehouse.table(name).replace(filter_by_keys(tables[name], keys))
            copied_tables.add(name)
