"""Tests for declared column types, type conversions and constraints."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableferry import ColumnSpec
from tableferry.errors import RowValidationError
from tableferry.functions.convert import convert, ntz_to_micros, micros_to_ntz
from tableferry.model import WAREHOUSE_TYPES
from tableferry.operators import conform
from tableferry.operators.projection import project_declared
from tests.support import to_multiset, session_settings

INVALID = None

# Input strings and their expected values for each column spec. The malformed inputs are synthetic.
CONVERSION_CASES = {
    ColumnSpec("v", "INTEGER"): {
        " 50 ": 50,
        "+7": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": INVALID,
        "12.0": INVALID,
        "1,000": INVALID,
        "1e3": INVALID,
        "": INVALID,
        "\t5": INVALID,
        "5\n": INVALID,
        "٣": INVALID,
    },
    ColumnSpec("v", "smallint"): {"32767": 32767, "32768": INVALID},
    ColumnSpec("v", "bigint"): {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): INVALID,
        "1L": INVALID,
    },
    ColumnSpec("v", "numeric", precision=12, scale=4): {
        "-2.50005": Decimal("-2.5001"),
        "1.5e3": 1500,
        ".5": Decimal("0.5"),
        "5.": 5,
        "0e400": 0,
        "1e-999999999": 0,
        "0.00004" + "9" * 60: 0,
        "99999999.99994": Decimal("99999999.9999"),
        "99999999.99995": INVALID,
        "1e999999999": INVALID,
        "4,20": INVALID,
        "NaN": INVALID,
        ".": INVALID,
    },
    ColumnSpec("v", "Double Precision"): {
        "3.4e+38": 3.4e38,
        "-Infinity": float("-inf"),
        " NaN": float("nan"),
        "nan": INVALID,
        "inf": INVALID,
        "1e400": INVALID,
        "1d": INVALID,
        "0x10": INVALID,
        "4%": INVALID,
    },
    ColumnSpec("v", "boolean"): {
        "T": True,
        " false ": False,
        "yes": INVALID,
        "1": INVALID,
    },
    ColumnSpec("v", "date"): {
        "2024-02-29": date(2024, 2, 29),
        "9999-01-01": date(9999, 1, 1),
        "2025-02-29": INVALID,
        "2024": INVALID,
        "2024-1-5": INVALID,
        "0000-01-01": INVALID,
        "2024-01-05 00:00:00": INVALID,
        "infinity": INVALID,
    },
    ColumnSpec("v", "timestamp without time zone"): {
        "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00": INVALID,
        "2025-03-09 24:00:00": INVALID,
        "2025-03-09 02:30:00+00": INVALID,
        "2025-03-09 02:30:00.1234567": INVALID,
    },
    ColumnSpec("v", "timestamp with time zone"): {
        "2025-03-09 02:30:00-03:30": datetime(2025, 3, 9, 6, tzinfo=UTC),
        "2024-11-03 06:30:00+00": datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
        "2025-03-09 02:30:00": INVALID,
        "2025-03-09 02:30:00Z": INVALID,
        "2025-02-30 10:00:00+00": INVALID,
    },
    ColumnSpec("v", "json"): {
        ' {"a": 1, "a": 2} ': ' {"a": 1, "a": 2} ',
        "null": "null",
        "{a}": INVALID,
        "1 2": INVALID,
        "": INVALID,
    },
    ColumnSpec("v", "uuid"): {" kept ": " kept ", "": ""},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("spec", CONVERSION_CASES, ids=lambda spec: spec.data_type)
def test_strings_are_cast_strictly_or_counted_as_invalid(spark, frame, spec, ansi):
    cases = CONVERSION_CASES[spec]
    source = frame("given string, v string", [(text, text) for text in [*cases, None]])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        column_specs = [ColumnSpec("given"), spec]
        result = conform.conform_types(
            source.repartition(1), column_specs, json_as_text=True
        ).toArrow()
    expected = [(text, value, int(value is INVALID)) for text, value in cases.items()]
    assert to_multiset(
        tuple(row.values()) for row in result.to_pylist()
    ) == to_multiset([*expected, (None, None, 0)])


def test_type_names_map_to_warehouse_types_case_insensitively():
    assert len(WAREHOUSE_TYPES) == 19
    for type_name, expected in WAREHOUSE_TYPES.items():
        assert ColumnSpec("v", type_name.upper()).warehouse_type == expected
    for unmapped_type in (None, "uuid", "ARRAY", "time without time zone"):
        assert ColumnSpec("v", unmapped_type).warehouse_type == StringType()
    assert ColumnSpec("v", "numeric", precision=5).warehouse_type == DecimalType(5, 0)
    assert ColumnSpec("v", "numeric", precision=38).warehouse_type == DecimalType(38, 0)
    assert (
        ColumnSpec("v", "integer", precision=32, scale=0).warehouse_type
        == IntegerType()
    )


def test_projection_is_case_sensitive_and_follows_declared_order(frame):
    source = frame("`a.b` int, desk int, extra int, id int")
    column_specs = [ColumnSpec(name) for name in ("id", "Desk", "absent", "a.b")]
    assert project_declared(source, column_specs).columns == ["id", "a.b"]
    assert conform.conform_types(source, column_specs).columns == [
        "id",
        "a.b",
        "bad_values",
    ]


def test_string_fallback_serializes_arrays_and_binary_losslessly(frame):
    arrays = [[], [None, "a", "a"], ['q"\\/\n\t\x01é🙂'], None]
    blobs = [b"", b"\x00\xff", b"abc", None]
    source = frame(
        "n int, list array<string>, blob binary", list(zip(range(4), arrays, blobs))
    )
    column_specs = [
        ColumnSpec("n", "int"),
        ColumnSpec("list", "ARRAY"),
        ColumnSpec("blob", "bytea"),
    ]
    rows = sorted(conform.conform_types(source, column_specs).collect())
    expected_json = [
        json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in arrays[:3]
    ]
    assert [row.list for row in rows] == [*expected_json, None]
    assert [row.blob for row in rows] == ["", "00FF", "616263", None]


def test_lossy_integer_casts_are_counted_as_invalid(frame):
    source = frame("v double", [2.0, 2.5, 1e30, float("nan")])
    result = conform.conform_types(source, [ColumnSpec("v", "integer")])
    assert to_multiset(result) == to_multiset([(2, 0), (None, 1), (None, 1), (None, 1)])


def test_timestamp_ntz_conversions_use_utc(frame):
    times = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2024, 11, 3, 6, 30),
        datetime.max,
        datetime.min,
    ]
    ntz_type = TimestampNTZType()
    ltz_type = TimestampType()
    ltz_col = convert(F.col("t"), ntz_type, ltz_type)
    result = frame("t timestamp_ntz", times).select(
        F.unix_micros(ltz_col),
        convert(ltz_col, ltz_type, ntz_type),
        micros_to_ntz(ntz_to_micros(F.col("t"))),
    )
    micros = [(t - datetime(1970, 1, 1)) // datetime.resolution for t in times]
    assert to_multiset(result) == to_multiset(zip(micros, times, times))


COLUMN_SPECS = [
    ColumnSpec("id", "bigint", required=True),
    ColumnSpec("code", "varchar", 2, required=True),
    ColumnSpec("size", "integer", 1),
]
RAW_ROWS = [
    (1, "🙂🙂", "10"),
    (2, "ab ", " 7"),
    (3, None, "x"),
    (4, "", None),
    (5, "abc", ""),
]


def test_constraints_count_nulls_and_measure_length_in_code_points(frame):
    report = conform.check_constraints(
        frame("id bigint, code string, size string", RAW_ROWS), COLUMN_SPECS[:2]
    )
    assert to_multiset(report) == to_multiset(
        [("id", True, 0, 0, 5, False), ("code", True, 1, 2, 5, False)]
    )
    empty_input_report = conform.check_constraints(frame("size int"), COLUMN_SPECS)
    assert to_multiset(empty_input_report) == to_multiset(
        [("size", False, 0, 0, 0, True)]
    )
    assert (
        conform.check_constraints(frame("other int"), COLUMN_SPECS).dtypes
        == report.dtypes
    )


def test_validation_error_reports_all_violations_and_leaves_no_output(frame, target):
    column_specs = [*COLUMN_SPECS, ColumnSpec("absent", "date", required=True)]
    conformed_df, audit = conform.enforce_schema(
        frame("id bigint, code string, size string", RAW_ROWS), column_specs
    )
    with pytest.raises(RowValidationError) as exc_info:
        target.replace(conformed_df, audit)
    expected_violations = {
        "code:missing": 1,
        "code:too_long": 2,
        "size:bad_value": 2,
        "absent:missing": 5,
    }
    assert exc_info.value.faults == expected_violations
    assert not target.exists() and target.unused_files() == []


def test_each_row_is_routed_to_target_or_quarantine(frame, open_table):
    target = open_table()
    quarantine = open_table("quarantine")
    source = frame("id bigint, code string, size string", RAW_ROWS)
    for _ in range(2):
        assert conform.load_with_quarantine(
            source, COLUMN_SPECS, target, quarantine, "1"
        ) == (2, 3)
    assert to_multiset(target.read()) == to_multiset([(1, "🙂🙂", 10), (4, "", None)])
    assert to_multiset(quarantine.read()) == to_multiset(
        [
            (2, "ab ", " 7", ["code:too_long"]),
            (3, None, "x", ["code:missing", "size:bad_value"]),
            (5, "abc", "", ["code:too_long", "size:bad_value"]),
        ]
    )
