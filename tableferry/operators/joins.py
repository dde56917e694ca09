"""Join helpers that handle data skew and null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import can_broadcast
from tableferry.functions.columns import all_true, column, columns
from tableferry.functions.hashing import row_salt

# A key is salted if it holds more than 1/N of the rows, so fewer than N keys are ever salted.
_NUM_SALT_BUCKETS = 2_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    if how in ("left_semi", "left_anti"):
        right = right.select(*columns(keys))
    condition = all_true(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join ``facts_df`` to ``lookup_df``, which must have at most one row per key.

    The lookup table is broadcast if it is under the session's broadcast threshold. Otherwise,
    skewed keys (including null) are salted, and their lookup rows are replicated for each salt.
    """

    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, "left")
            if match_nulls
            else left.join(right, on, "left")
        )

    if can_broadcast(lookup_df):
        return left_join(facts_df, F.broadcast(lookup_df), list(keys))

    skewed_keys_df = _find_skewed_keys(facts_df, keys)
    if skewed_keys_df is None:
        return left_join(facts_df, lookup_df, list(keys))
    num_buckets = F.coalesce("_ways", F.lit(1))
    salted_df = null_safe_join(facts_df, skewed_keys_df, keys, "left").withColumn(
        "_salt", F.pmod(row_salt(facts_df.schema), num_buckets)
    )
    replicated_df = null_safe_join(lookup_df, skewed_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return left_join(
        salted_df.drop("_ways"), replicated_df.drop("_ways"), [*keys, "_salt"]
    ).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, present: bool = True
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, or is not in it if ``present`` is false.

    ``keys_df`` must not contain duplicates. Null keys are treated as equal.
    """
    lookup_df = keys_df.withColumn("_wanted", F.lit(True))
    joined_df = lookup_join(df, lookup_df, keys_df.columns, match_nulls=True)
    return joined_df.where(F.isnotnull("_wanted") == present).drop("_wanted")


def _find_skewed_keys(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with their salt bucket counts (``_ways``), or None if there are none.

    There are fewer than ``_NUM_SALT_BUCKETS`` such keys. They are collected to the driver once, so
    both sides of the join use the same set.
    """
    rows_per_bucket = max(facts_df.count() / _NUM_SALT_BUCKETS, 1)
    bucket_counts_df = facts_df.groupBy(*columns(keys)).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_ways")
    )
    skewed_keys_df = bucket_counts_df.where(F.col("_ways") > 1)
    arrow_table = skewed_keys_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return F.broadcast(
        facts_df.sparkSession.createDataFrame(arrow_table, skewed_keys_df.schema)
    )
