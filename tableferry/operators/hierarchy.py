"""Operators for self-referencing (parent-child) tables.

Both operators use pointer jumping, which doubles the distance covered in each iteration, so a
hierarchy a million levels deep takes twenty iterations. Each iteration is checkpointed to shared
storage, which truncates the query plan and lets the job survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import observe_metrics
from tableferry.functions.columns import column
from tableferry.operators.joins import lookup_join
from tableferry.scratch import IterationCheckpointer


def compute_load_order(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Assign load waves in topological order, so parents load before their children.

    Returns the key, ``chain_state``, ``load_wave`` and ``root_id``. The state is ``ok`` if the
    row's ancestor chain ends at a root; otherwise it is ``missing_parent`` or ``cycle``, and
    no wave is assigned.
    """
    checkpointer = IterationCheckpointer(df.sparkSession)
    is_root = column(parent_col).isNull()
    # `top` is the ancestor `links` levels up. `state` is null until the chain is resolved.
    chains_df = df.select(
        column(key_col).alias("node"),
        F.coalesce(column(parent_col), column(key_col)).alias("top"),
        (~is_root).cast("bigint").alias("links"),
        F.when(is_root, "ok").alias("state"),
    )
    prev_unresolved_count = None
    while True:
        ancestors_df = chains_df.select(
            F.col("node").alias("top"), F.struct("top", "links", "state").alias("up")
        )
        ancestor = F.col("up")
        extended_df = lookup_join(
            chains_df.where(F.isnull("state")), ancestors_df, ["top"]
        ).select(
            "node",
            ancestor["top"].alias("top"),
            (F.col("links") + ancestor["links"]).alias("links"),
            F.when(ancestor.isNull(), "missing_parent")
            .otherwise(ancestor["state"])
            .alias("state"),
        )
        chains_df, metrics = observe_metrics(
            chains_df.where(F.isnotnull("state")).unionByName(extended_df),
            open=F.count_if(F.isnull("state")),
        )
        chains_df = checkpointer.keep(chains_df)
        # Each iteration resolves at least one row unless all remaining chains lead into cycles.
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]

    is_ok = F.col("state") == "ok"
    return chains_df.select(
        F.col("node").alias(key_col),
        F.coalesce("state", F.lit("cycle")).alias("chain_state"),
        F.when(is_ok, F.col("links")).cast("int").alias("load_wave"),
        F.when(is_ok, F.col("top")).alias("root_id"),
    )


def find_ancestors(
    df: DataFrame, key_col: str, parent_col: str, seed_df: DataFrame
) -> DataFrame:
    """Return the keys in ``seed_df`` and all their ancestors, limited to keys present in ``df``.

    ``link_count`` is the shortest distance from a seed row. Traversal stops at cycles and
    missing parents.
    """
    checkpointer = IterationCheckpointer(df.sparkSession)
    # `above` is the ancestor `step_size` levels up; `links` is null until a row is visited.
    nodes_df = df.select(
        column(key_col).alias("node"), column(parent_col).alias("above")
    ).join(
        seed_df.toDF("node").distinct().withColumn("links", F.lit(0).cast("bigint")),
        "node",
        "left",
    )
    step_size, prev_visited_count = 1, 0
    while True:
        nodes_df, metrics = observe_metrics(nodes_df, reached=F.count("links"))
        nodes_df = checkpointer.keep(nodes_df)
        # Distances are contiguous, so the search has converged once no new node is visited.
        if metrics["reached"] == prev_visited_count:
            break
        distances_df = (
            nodes_df.dropna()
            .groupBy(F.col("above").alias("node"))
            .agg((F.min("links") + step_size).alias("arriving"))
        )
        pointers_df = nodes_df.select(
            F.col("node").alias("above"), F.col("above").alias("further")
        )
        nodes_df = (
            lookup_join(nodes_df, pointers_df.dropna(), ["above"])
            .join(distances_df, "node", "left")
            .select(
                "node",
                F.col("further").alias("above"),
                F.least("links", "arriving").alias("links"),
            )
        )
        step_size = step_size * 2
        prev_visited_count = metrics["reached"]

    visited_df = nodes_df.where(F.isnotnull("links"))
    return visited_df.select(
        F.col("node").alias(key_col), F.col("links").cast("int").alias("link_count")
    )
