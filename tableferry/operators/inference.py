"""Type inference and profiling for string and JSON columns. Scans all values without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.frames import create_local_df, ensure_parallelism
from tableferry.functions.columns import column, columns, evaluate_once
from tableferry.functions.convert import parse_text
from tableferry.functions.json import (
    has_large_json,
    is_json,
    json_elements,
    json_entries,
    json_kind,
    parse_variant,
)

_PATH_KIND_TYPE = "struct<json_path:string,json_kind:string>"
_NODE_ARRAY_TYPE = f"array<struct<finding:{_PATH_KIND_TYPE},value:variant>>"


def infer_column_types(
    df: DataFrame, column_names: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Infer the narrowest type matching at least ``min_percent`` of each string column's values.

    Values are trimmed of spaces; null and empty values are ignored. Returns ``column_name``,
    ``inferred_type``, ``value_count`` and ``misfit_count``, the number of non-matching values.
    """
    unpivoted_df = ensure_parallelism(df.select(*columns(column_names))).unpivot(
        [], columns(column_names), "column_name", "text"
    )
    # Add a null placeholder per column so every column is reported even if the input is empty.
    placeholders_df = create_local_df(
        df.sparkSession,
        [(name, None) for name in column_names],
        "column_name string, text string",
    )
    values_df = unpivoted_df.unionByName(placeholders_df).withColumn(
        "text", F.nullif(F.trim("text"), F.lit(""))
    )

    type_checks = _build_type_checks(F.col("text"))
    counts_df = values_df.groupBy("column_name").agg(
        F.count("text").alias("value_count"),
        *[F.count_if(check).alias(name) for name, check in type_checks.items()],
    )
    total = F.col("value_count")

    def build_candidate(type_name: str, match_count: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("type"), (total - match_count).alias("misfits")
        )

    candidates = [
        F.when(
            (total > 0) & (F.col(name) * 100 >= total * min_percent),
            build_candidate(name, F.col(name)),
        )
        for name in type_checks
    ]
    inferred = F.coalesce(*candidates, build_candidate("string", total))
    return counts_df.select(
        "column_name",
        inferred["type"].alias("inferred_type"),
        "value_count",
        inferred["misfits"].alias("misfit_count"),
    )


def _build_type_checks(text: Column) -> dict[str, Column]:
    """Return a predicate for each candidate type, in order of preference."""

    def can_parse(value: Column, data_type: DataType) -> Column:
        return parse_text(value, data_type).isNotNull()

    # A leading zero indicates a code, such as a postal code, that a numeric cast would corrupt.
    is_number = text.rlike(r"^[+-]?(?!0\d)[\d.]")
    # Values with sub-microsecond precision would be truncated, but still count as timestamps.
    timestamp_text = F.regexp_replace(text, r"(?<=:\d\d\.\d{6})\d+", "")
    has_time = F.substring(text, 14, 1) == ":"
    return {
        "boolean": can_parse(text, BooleanType()),
        "bigint": is_number & can_parse(text, LongType()),
        "double": is_number & can_parse(text, DoubleType()),
        "date": can_parse(text, DateType()),
        "timestamp_ntz": has_time & can_parse(timestamp_text, TimestampNTZType()),
        "timestamp": has_time & can_parse(timestamp_text, TimestampType()),
        "variant": text.rlike(r"^\s*[\[{]") & is_json(text),
    }


def infer_json_columns(df: DataFrame, json_col: str, seen_at_col: str) -> DataFrame:
    """Profile top-level JSON keys, returning one row per lowercased key and JSON type.

    Reports the line count, the original key spellings and the first and last ``seen_at_col``.
    Lines that are not a single valid JSON object, or that have duplicate keys, are skipped.
    """
    document = parse_variant(column(json_col), has_large_json(df, column(json_col)))

    def describe_entry(entry: Column) -> Column:
        name = F.lower(entry["key"])
        kind = json_kind(entry["value"])
        field_info = F.struct(name.alias("column_name"), kind.alias("json_kind"))
        return F.struct(field_info.alias("finding"), entry["key"].alias("spelling"))

    # Most lines share a few schemas, so pre-aggregate by schema before exploding the keys.
    schemas_df = (
        df.select(
            F.transform(json_entries(document), describe_entry).alias("members"),
            column(seen_at_col).alias("seen_at"),
        )
        .groupBy("members")
        .agg(
            F.count("*").alias("lines"),
            F.min("seen_at").alias("lo"),
            F.max("seen_at").alias("hi"),
        )
    )
    fields_df = schemas_df.select(
        "lines",
        "lo",
        "hi",
        F.inline(_flag_first_occurrences(F.col("members"), "finding")),
    )
    return fields_df.groupBy("item.finding.column_name", "item.finding.json_kind").agg(
        F.sum(F.when(F.col("is_first"), F.col("lines"))).alias("line_count"),
        F.array_sort(F.collect_set("item.spelling")).alias("spellings"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


def profile_json_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Profile every path in a JSON column, at any depth, with the JSON types found there.

    The root is ``$``; object members add ``.key`` and array elements ``[]``. Returns ``json_path``,
    ``json_kind``, ``value_count`` and ``document_count``. Invalid documents are skipped. Documents
    are traversed map-side, so only per-path counts are shuffled.
    """
    documents_df = ensure_parallelism(
        df.select(column(json_col).alias("text")).where(F.col("text").isNotNull())
    )
    has_large_documents = has_large_json(df, column(json_col))
    paths_df = documents_df.select(
        _traverse_json(F.col("text"), has_large_documents).alias("findings")
    )
    exploded_df = paths_df.select(F.inline(_flag_first_occurrences(F.col("findings"))))
    return exploded_df.groupBy("item.json_path", "item.json_kind").agg(
        F.count("*").alias("value_count"),
        F.count_if("is_first").alias("document_count"),
    )


def _traverse_json(text: Column, has_large_documents: bool) -> Column:
    """Collect the path and JSON type of every value in a document, breadth-first."""
    root = F.transform(
        F.array(parse_variant(text, has_large_documents)),
        lambda value: _build_node(F.lit("$"), value),
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = sum(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(b))) for b in "[{"
    )

    def build_state(level: Column, paths: Column) -> Column:
        return F.struct(level.alias("level"), paths.alias("found"))

    def visit_level(acc: Column, _depth: Column) -> Column:
        level = acc["level"]
        children = F.flatten(F.transform(level, _child_nodes))
        next_state = build_state(children, F.concat(acc["found"], level["finding"]))
        return F.when(F.size(level) > 0, next_state).otherwise(acc)

    valid_root = F.filter(root, lambda node: node["value"].isNotNull())
    initial_state = build_state(
        valid_root.cast(_NODE_ARRAY_TYPE), F.array().cast(f"array<{_PATH_KIND_TYPE}>")
    )
    return F.aggregate(
        F.sequence(F.lit(0), max_depth),
        initial_state,
        visit_level,
        lambda acc: acc["found"],
    )


def _build_node(path: Column, value: Column) -> Column:
    path_info = F.struct(path.alias("json_path"), json_kind(value).alias("json_kind"))
    return F.struct(path_info.alias("finding"), value.alias("value"))


def _child_nodes(node: Column) -> Column:
    path = node["finding"]["json_path"]
    kind = node["finding"]["json_kind"]
    value = node["value"]
    members = F.transform(
        json_entries(value),
        lambda m: _build_node(F.concat(path, F.lit("."), m["key"]), m["value"]),
    )
    elements = F.transform(
        json_elements(value), lambda e: _build_node(F.concat(path, F.lit("[]")), e)
    )
    children = F.when(kind == "object", members).when(kind == "array", elements)
    return children.otherwise(F.array().cast(_NODE_ARRAY_TYPE))


def _flag_first_occurrences(items: Column, key_field: str | None = None) -> Column:
    """Pair each ``item`` with ``is_first``, true once per distinct item or ``key_field`` value."""

    def flag_items(sorted_items: Column) -> Column:
        def flag_item(item: Column, index: Column) -> Column:
            previous = F.get(sorted_items, index - 1)
            is_duplicate = (
                previous[key_field].eqNullSafe(item[key_field])
                if key_field
                else previous.eqNullSafe(item)
            )
            return F.struct(item.alias("item"), (~is_duplicate).alias("is_first"))

        return F.transform(sorted_items, flag_item)

    return evaluate_once(F.sort_array(items), flag_items)
