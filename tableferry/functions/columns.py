"""Column references, literals and reductions that are safe for any name, time zone and width."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def literal(value: object) -> Column:
    """Like ``lit``, but a naive datetime becomes ``timestamp_ntz`` in any session time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return _tree_reduce(
        operator.add, [condition.cast("int") for condition in conditions] or [F.lit(0)]
    )


def any_true(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_true(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true for each row."""
    labels = [F.when(conditions[label], label) for label in sorted(conditions)]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | bool]],
) -> Column:
    """Unpivot a wide row into one row per record. Non-column values are treated as literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def _tree_reduce(
    combine: Callable[[Column, Column], Column], items: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining a thousand columns would overflow the stack."""
    if len(items) == 1:
        return items[0]
    middle = len(items) // 2
    return combine(
        _tree_reduce(combine, items[:middle]), _tree_reduce(combine, items[middle:])
    )
