"""Co-locate bucket members for pairwise comparison, splitting large buckets to avoid task skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup_join
from tableferry.scratch import Materializer


def assign_tiles(
    members: DataFrame,
    id_col: str,
    weight: Column,
    max_weight: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign the members of each ``bucket`` to tiles and repartition by ``tile``.

    Any two members of a bucket share a tile if at least one of them is ``active``. A bucket within
    ``max_weight`` is a single tile. A larger one is hash-partitioned on ``id_col`` into blocks of
    about that weight, and each tile is a pair of blocks. Member pairs are never expanded into rows.
    """
    is_active = F.col("active")
    active_blocks = F.ceil(F.sum(F.when(is_active, weight).otherwise(0)) / max_weight)
    passive_blocks = F.ceil(F.sum(F.when(is_active, 0).otherwise(weight)) / max_weight)
    bucket_stats = members.groupBy("bucket").agg(
        active_blocks.alias("n_active"),
        passive_blocks.alias("n_passive"),
        (F.sum(weight) > max_weight).alias("is_heavy"),
    )
    large_buckets = materialize(bucket_stats.where("is_heavy"))

    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    id_hash = F.xxhash64(id_col)
    block_id = F.when(is_active, F.pmod(id_hash, n_active)).otherwise(
        n_active + F.pmod(id_hash, n_passive)
    )
    paired_block_ids = F.sequence(
        F.lit(0), n_active + F.when(is_active, n_passive).otherwise(0) - 1
    )
    is_small_bucket = F.isnull("is_heavy")
    tile_id = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return (
        lookup_join(members, large_buckets, ["bucket"])
        .where(is_small_bucket | (n_active > 0))
        .select(
            "*", block_id.alias("own"), F.explode_outer(paired_block_ids).alias("other")
        )
        .where(is_small_bucket | (F.col("own") != F.col("other")))
        .select(tile_id.alias("tile"), *members.drop("bucket").columns)
        .repartition("tile")
    )
