"""Connected components of an edge list, computed by iterative graph contraction."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.tasks import Columns, map_arrow_partitions

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to the smallest node in its ``component``.

    In each iteration, every task contracts its partition of the edges to one root per local
    component. Nodes that appear in several partitions connect those roots, forming the edges of
    the next iteration. Edges are partitioned by a randomly chosen endpoint, so even a long chain
    shrinks by a constant factor per iteration. The result is correct under any partitioning, which
    lets Spark split the skewed partition of a high-degree node.
    """
    edges = materialize(edges.select("a", "b"))
    parent_maps = []
    for seed in count():
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        partition_key = F.least(
            F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed))
        )
        balanced = (
            edges.withColumn("end", partition_key)
            .hint("rebalance", "end")
            .coalesce(n_tasks)
        )
        roots = materialize(
            map_arrow_partitions(
                balanced, _find_local_roots, "node long, component long"
            )
        )
        if n_tasks == 1:
            break
        parent_maps.append(
            materialize(roots.groupBy("node").agg(F.min("component").alias("parent")))
        )
        root_edges = roots.join(parent_maps[-1], "node").filter("component != parent")
        edges = materialize(
            root_edges.selectExpr("component AS a", "parent AS b").distinct()
        )

    for parents in reversed(parent_maps):
        roots = materialize(
            with_component(parents, "parent", roots).select("node", "component")
        )
    return roots


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in `node_col`. An isolated node is its own component."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node via the edges (`a`, `b`)."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield nodes, nodes[
            find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        ]
