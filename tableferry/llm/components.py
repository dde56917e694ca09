"""Connected components for graphs of any size, using randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup_join
from tableferry.scratch import Materializer

# Maximum number of edges processed by a single task (8 MB).
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, checkpoint: Materializer, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for all endpoints of edges ``(a, b)``.

    A component's id is its smallest node. While the graph has more than ``task_edges`` edges, each
    node is merged into its first neighbour in a new random order. Each round shrinks the graph by a
    constant fraction, regardless of its diameter. The edges are read more than once, so materialize
    them if they are expensive to compute.
    """
    edges, mappings = edges.select("a", "b"), []
    while edges.count() > task_edges:
        mappings.append(checkpoint(_pick_first_neighbours(edges, seed=len(mappings))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        edges = checkpoint(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = checkpoint(
        edges.coalesce(1).mapInArrow(_label_components, "node long, component long")
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = checkpoint(_relabel_nodes(mapping, "component", labels))
    min_nodes = checkpoint(
        labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return checkpoint(_relabel_nodes(labels, "component", min_nodes))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _pick_first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    adjacency = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    first_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    return adjacency.groupBy("node").agg(first_neighbour.alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(node_col, "label"), [node_col])
    return labelled.withColumn(node_col, F.coalesce("label", node_col)).select(
        *df.columns
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, (src, dst) = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = local_connected_components(src, dst, len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
