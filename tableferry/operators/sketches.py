"""Sketch-based estimates that scan the table once and shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.functions.columns import explode_records, column
from tableferry.functions.hashing import row_hash
from tableferry.scratch import materialize

# Sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def distinct_estimate(hashes: Column) -> Column:
    """Return an aggregate that estimates the number of distinct non-null 64-bit hashes."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, _SKETCH_LG_NOM_ENTRIES))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null ``value_count`` and its ``distinct_estimate``."""

    def build_column_stats(field: StructField) -> dict:
        value = column(field.name)
        estimate = distinct_estimate(F.when(value.isNotNull(), row_hash([field])))
        return {
            "column_name": field.name,
            "value_count": F.count(value),
            "distinct_estimate": F.least(estimate, F.count(value)),
        }

    return df.agg(explode_records(map(build_column_stats, df.schema)))


def estimate_hot_keys(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values of integer columns that are frequent enough to cause skew.

    Includes every value found in at least ``min_share`` of the rows, and none below half that share.
    The error in ``estimated_rows`` is at most ``min_share / 4`` of ``table_rows``.
    """
    threshold = 0.75 * min_share
    # Upper bound on the number of values that can pass the threshold, allowing for sketch error.
    max_candidates = ceil(2 / min_share)
    # The error of a frequent-items sketch is at most 3.5 / num_counters of the row count.
    num_counters = ceil(64 / min_share)
    sketches = df.agg(
        explode_records(
            {
                "column_name": name,
                "top": F.call_function(
                    "approx_top_k",
                    column(name).cast("bigint"),
                    F.lit(max_candidates),
                    F.lit(num_counters),
                ),
                "table_rows": F.count("*"),
            }
            for name in column_names
        )
    )
    candidates_df = sketches.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "table_rows",
    )
    is_hot = F.col("estimated_rows") >= F.col("table_rows") * threshold
    return candidates_df.where(F.col("key_value").isNotNull() & is_hot)


def estimate_run_overlap(snapshots: DataFrame, run_col: str = "run_at") -> DataFrame:
    """Estimate ``shared_fraction``, the Jaccard similarity of the rows, for each pair of runs.

    Each run is reduced to one theta sketch, and only the sketches are compared.
    """
    content_hash = row_hash(
        field for field in snapshots.schema if field.name != run_col
    )
    sketch = F.theta_sketch_agg(content_hash, _SKETCH_LG_NOM_ENTRIES).alias("sketch")
    sketches = materialize(snapshots.groupBy(column(run_col).alias("run")).agg(sketch))

    preceding_window = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = sketches.select(
        "run", F.collect_list("run").over(preceding_window).alias("earlier")
    )
    pairs = (
        runs.select(F.explode("earlier"), "run")
        .toDF("earlier_run_at", "later_run_at")
        .repartition("later_run_at")
        .join(sketches.toDF("later_run_at", "later"), "later_run_at")
        .join(sketches.toDF("earlier_run_at", "earlier"), "earlier_run_at")
    )
    union = F.theta_union("earlier", "later", _SKETCH_LG_NOM_ENTRIES)
    # Restrict the intersection to the union's sample so that identical runs score exactly 1.
    intersection = F.theta_intersection(F.theta_intersection("earlier", "later"), union)
    jaccard = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return pairs.select(
        "earlier_run_at", "later_run_at", jaccard.alias("shared_fraction")
    )
