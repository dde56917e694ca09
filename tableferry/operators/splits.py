"""Split planning: partition a table into key ranges for parallel reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.concurrency import run_in_parallel
from tableferry.frames import create_local_df
from tableferry.functions.columns import explode_records, column
from tableferry.model import ALL_TABLES, Selection, SourceTable
from tableferry.sources.base import Source

DEFAULT_NUM_RANGES = 64

# The size of the quantile sketch. Its rank error is about 0.02% of the values.
_SKETCH_SIZE = 16_384


def build_split_key_report(
    source: Source, selection: Selection = ALL_TABLES
) -> DataFrame:
    """Report each base table's split key, its bounds, and whether they allow a parallel read."""

    def build_report_row(table: SourceTable) -> tuple:
        key = table.split_key
        lo, hi = source.key_bounds(table, key).first() if key else (None, None)
        return (*table.name, key, lo, hi, lo != hi)

    return create_local_df(
        source.spark,
        run_in_parallel(
            source.spark, build_report_row, source.discover(selection).values()
        ),
        "table_schema string, table_name string, split_column string, lo bigint, hi bigint,"
        " is_parallel boolean",
    )


def compute_range_skew(
    df: DataFrame, column_names: Sequence[str], num_ranges: int = DEFAULT_NUM_RANGES
) -> DataFrame:
    """Count the rows in each of ``num_ranges`` equal-width ranges, for each integer column.

    Null keys are counted in range 0. Empty ranges are included.
    """
    keys = [column(name).cast("bigint") for name in column_names]
    bounds = df.agg(*[F.array(F.min(key), F.max(key)) for key in keys]).first()
    bucketed_df = df.select(
        explode_records(
            {
                "column_name": name,
                "range_no": _range_index(key, lo, hi, num_ranges),
                "key": key,
                "rows": 1,
            }
            for name, key, (lo, hi) in zip(column_names, keys, bounds, strict=True)
        )
    )
    zero_counts_df = create_local_df(
        df.sparkSession,
        [
            (name, range_no, None, 0)
            for name in column_names
            for range_no in range(num_ranges)
        ],
        "column_name string, range_no int, key bigint, rows int",
    )
    return (
        bucketed_df.unionByName(zero_counts_df)
        .groupBy("column_name", "range_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def _range_index(
    key: Column, lo: int | None, hi: int | None, num_ranges: int
) -> Column:
    if lo is None:
        return F.lit(0)
    span = hi - lo + 1
    exact_type = "bigint" if span * num_ranges < 2**63 else "decimal(20,0)"
    offset = key.cast(exact_type) - F.lit(str(lo)).cast(exact_type)
    range_no = F.call_function(
        "div", offset * num_ranges, F.lit(str(span)).cast(exact_type)
    )
    return F.coalesce(range_no.cast("int"), F.lit(0))


def compute_split_points(
    df: DataFrame, column_names: Sequence[str], num_ranges: int = DEFAULT_NUM_RANGES
) -> DataFrame:
    """Compute quantiles that split each integer column into ``num_ranges`` ranges of similar size.

    Returns ``column_name``, ``cut_no``, ``cut_value`` and ``value_count``. A single pass builds a
    KLL sketch per column, which, unlike ``percentile_approx``, keeps 64-bit keys exact.
    """
    sketches = df.agg(
        explode_records(
            {
                "column_name": name,
                "sketch": F.kll_sketch_agg_bigint(
                    column(name).cast("bigint"), _SKETCH_SIZE
                ),
                "value_count": F.count(column(name)),
            }
            for name in column_names
        )
    )
    ranks = F.lit([i / num_ranges for i in range(1, num_ranges)])
    split_points_df = sketches.where(F.col("value_count") > 0).select(
        "*",
        F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "place", "cut"
        ),
    )
    return split_points_df.select(
        "column_name",
        (F.col("place") + 1).alias("cut_no"),
        F.col("cut").alias("cut_value"),
        "value_count",
    )
