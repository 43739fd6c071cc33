"""Connected components of a sparse graph, computed mostly within partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.operators.graph import with_component
from docklane.storage.scratch import Scratch

EDGES_PER_TASK = 1 << 20


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges so each node points to the smallest id in its local component."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
    yield pa.record_batch({"src": nodes, "dst": nodes[roots]})


def components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` joined to another by a ``src``-``dst`` edge.

    Each task contracts about ``edges_per_task`` edges. Iterative joins then merge the results.
    """
    edges = edges.select("src", "dst").filter("src != dst")
    edges, metrics = scratch.keep_measured(edges, links_in_all=F.count("*"))
    num_partitions = metrics["links_in_all"] // edges_per_task + 1
    stars = scratch.keep(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "src bigint, dst bigint"
        )
    )
    nodes = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes
        if num_partitions == 1
        else with_component(nodes.select("node").distinct(), "node", stars)
    )
