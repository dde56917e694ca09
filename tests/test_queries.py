"""Tests for the prebuilt jobs on the sample database, against SQL or brute-force references."""

import re
from itertools import combinations

import numpy as np
import pytest

from tableferry.queries import (
    loads,
    profiles,
    snapshots,
)
from tests.support import to_multiset, data_dir, run_sql


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


def fetch_rows(sql, sample_dir):
    return [tuple(row.values()) for row in run_sql(sql, sample_dir).to_pylist()]


def test_discovered_keys_match_exhaustive_search(spark, sample):
    expected = []
    for table in ("department_employee", "salary", "account_runs", "trade"):
        columns = run_sql(f"SELECT DISTINCT * FROM {table}", sample).to_pydict()
        non_null_cols = sorted(
            name for name, values in columns.items() if None not in values
        )
        minimal_keys = []
        for key_cols in (
            cols for size in (1, 2, 3) for cols in combinations(non_null_cols, size)
        ):
            rows = list(zip(*(columns[name] for name in key_cols)))
            if len(set(rows)) == len(rows) and not any(
                key < set(key_cols) for key in minimal_keys
            ):
                minimal_keys.append(set(key_cols))
                expected.append((table, ",".join(key_cols), len(key_cols), len(rows)))
    assert to_multiset(profiles.discover_keys(spark, sample)) == to_multiset(expected)


def test_distinct_count_estimates_are_within_tolerance_for_all_columns(spark, sample):
    estimates = {
        row[:2]: row[2:]
        for row in profiles.estimate_distinct_counts(spark, sample).collect()
    }
    for table in ("trade", "account_runs", "instrument"):
        for column, values in run_sql(f"FROM {table}", sample).to_pydict().items():
            non_null_count, estimate = estimates.pop((table, column))
            assert non_null_count == len(values) - values.count(None)
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)
    assert not estimates


def test_detects_hot_keys_in_trade_table(spark, sample):
    hot_keys = {
        row[:2]: row[2:] for row in profiles.estimate_hot_keys(spark, sample).collect()
    }
    [(total,)] = fetch_rows("SELECT count(*) FROM trade", sample)
    for column in ("account_id", "instrument_id"):
        for key, row_count in fetch_rows(
            f"SELECT {column}, count(*) FROM trade GROUP BY 1", sample
        ):
            if (column, key) in hot_keys:
                assert key is not None and row_count >= 0.005 * total
                assert hot_keys.pop((column, key)) == (
                    pytest.approx(row_count, abs=0.0025 * total),
                    total,
                )
            else:
                assert key is None or row_count < 0.01 * total
    assert not hot_keys


def test_run_overlap_approximates_jaccard_similarity_for_all_pairs(spark, sample):
    rows = fetch_rows("FROM account_runs", sample)
    rows_by_run = {
        run: {row[:-1] for row in rows if row[-1] == run}
        for run in {r[-1] for r in rows}
    }
    exact_jaccard = {
        (a, b): len(rows_by_run[a] & rows_by_run[b])
        / len(rows_by_run[a] | rows_by_run[b])
        for a, b in combinations(sorted(rows_by_run), 2)
    }
    estimates = {
        row[:2]: row[2]
        for row in snapshots.estimate_run_overlap(spark, sample).collect()
    }
    assert estimates == pytest.approx(exact_jaccard, abs=0.03)


def test_expected_trade_volumes_match_least_squares_fit(spark, sample):
    trade_dates = [
        day for (day,) in fetch_rows("SELECT executed_at::DATE FROM trade", sample)
    ]
    daily_counts = np.bincount(
        np.array([day.toordinal() for day in trade_dates])
        - min(trade_dates).toordinal()
    )
    day_offsets = np.arange(len(daily_counts))
    design_matrix = np.column_stack([np.eye(7)[day_offsets % 7], day_offsets])
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix[:-28], daily_counts[:-28])[0]
    )
    scored_rows = sorted(profiles.volume_anomalies(spark, sample).collect())
    assert [row.row_count for row in scored_rows] == list(daily_counts[-28:])
    assert [row.expected_rows for row in scored_rows] == pytest.approx(expected[-28:])
