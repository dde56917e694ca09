"""Tests that oversized values and very long histories do not silently change results."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry import TableName
from tableferry.functions.json import has_large_json, is_json, json_members, json_scalar
from tableferry.functions.large_json import is_well_formed
from tableferry.operators import history
from tableferry.operators.inference import profile_json_paths
from tableferry.operators.semistructured import explode_json_array, json_to_variant
from tableferry.queries import conversions
from tests.support import to_multiset, get_physical_plan, values

PEOPLE_TABLE = TableName("hr", "people")

# Each member exceeds one limit of Spark's JSON parser.
OVERSIZED_JSON_MEMBERS = [
    f'"deep": {"[" * 1_100}{"]" * 1_100}',
    f'"number": {"7" * 5_000}',
    f'"{"k" * 50_001}": null',
    f'"text": "{"x" * 20_000_001}"',
]


def test_json_exceeding_parser_limits_is_valid_and_readable(frame, target):
    valid_docs = [
        f'{{ {member}, "name": "a\\u00e9" }}' for member in OVERSIZED_JSON_MEMBERS
    ]
    # Intentionally corrupted: truncated, trailing text, and a duplicate key.
    corrupt_docs = [
        valid_docs[0][:-1],
        valid_docs[1] + "x",
        valid_docs[2].replace('"name"', '"name": 1, "name"'),
    ]
    df = frame("id int, text string", list(enumerate(valid_docs + corrupt_docs)))
    text_col = F.col("text")
    last_member = F.try_element_at(json_members(text_col), F.lit(-1))["text"]
    expected = [(n, n not in (4, 5), None if n in (4, 5) else "aé") for n in range(7)]
    assert to_multiset(df.select("id", is_json(text_col), last_member)) == to_multiset(
        expected
    )

    target.replace(json_to_variant(df, ["text"]))
    stored_df = target.read().select(
        json_scalar(text_col, "$.name", "string"), F.isnull("text_invalid")
    )
    assert to_multiset(stored_df) == to_multiset(
        [("aé", True)] * 4 + [(None, False)] * 3
    )
    paths_df = profile_json_paths(df, "text")
    assert values(paths_df.where("json_path IN ('$', '$.name')"), "document_count") == [
        4,
        4,
    ]


def test_python_udf_is_used_only_for_oversized_json(spark, frame, tmp_path):
    long_doc = json.dumps({"channel": "web", "note": "x" * 5_000})
    path = str(tmp_path / "trade.parquet")
    schema = "id long, details string"
    # The second document is intentionally truncated.
    frame(schema, [(1, long_doc), (2, long_doc[:-1]), (3, None)]).write.parquet(path)
    within_limits_df = spark.read.parquet(path)
    has_oversized = has_large_json(within_limits_df, F.col("details"))
    assert "EvalPython" not in get_physical_plan(
        json_to_variant(within_limits_df, ["details"], has_oversized)
    )

    deeply_nested_doc = f'{{{OVERSIZED_JSON_MEMBERS[0]}, "channel": "app"}}'
    frame(schema, [(4, deeply_nested_doc)]).write.parquet(path, mode="append")
    loaded_df = conversions.json_to_variant(spark, str(tmp_path)).select(
        "id", "json_kind", "channel"
    )
    expected = [
        (1, "object", "web"),
        (2, "invalid", None),
        (3, None, None),
        (4, "object", "app"),
    ]
    assert to_multiset(loaded_df) == to_multiset(expected)


def test_is_well_formed_matches_python_json_parser(frame):
    def is_parseable(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Intentionally corrupt each document with up to two random edits.
    rng, texts = random.Random(1), []
    valid_docs = [
        '{"a": [1, {"b": null, "c": {}}, [[], -2.5e3]], "d\\n": "x"}',
        "[[0],[0]]",
        '"a"',
    ]
    for text in rng.choices(valid_docs, k=6_000):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'[]{},:"\\ \t01k-', '"":'])
            text = text[:offset] + replacement + text[offset + rng.randrange(6) :]
        texts.append(text)
    result_df = frame("text string", texts).select(
        "text", is_well_formed(F.col("text"))
    )
    assert to_multiset(result_df) == to_multiset(
        (text, is_parseable(text)) for text in texts
    )


def test_json_integers_are_parsed_without_precision_loss(frame):
    expected_by_literal = {
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "1e-400": None,
        "1e999999999999": None,
        "0e-999999999999": 0,
        "-1200e-2": -12,
        "1." + "0" * 60: 1,
        "1." + "0" * 60 + "1": None,
        '"5"': None,
    }
    df = frame(
        "id int, d string",
        [(n, f'{{"a":[{{"q":{q}}}]}}') for n, q in enumerate(expected_by_literal)],
    )
    exploded_df = explode_json_array(
        df, ["id"], "d", "$.a", StructType.fromDDL("q bigint")
    )
    assert to_multiset(exploded_df.select("id", "q")) == to_multiset(
        enumerate(expected_by_literal.values())
    )


def test_history_operators_handle_large_run_counts(spark, target):
    run_at_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    snapshots_df = spark.range(100_001).selectExpr(
        "1 AS key", "id div 50000 AS v", f"{run_at_expr} AS run_at"
    )
    assert values(history.diff_snapshots(snapshots_df, ["key"]), "v") == [1, 2]
    assert history.get_current_state(snapshots_df, ["key"]).first().run_count == 100_001
    facts_df = spark.range(49_999, 50_001).selectExpr(
        "1 AS key", f"{run_at_expr} AS at"
    )
    assert values(history.as_of_join(facts_df, snapshots_df, ["key"], "at"), "v") == [
        0,
        1,
    ]
    history.merge_history(snapshots_df, target, ["key"])
    assert values(target.read(), "version_no") == [1, 2, 3]
