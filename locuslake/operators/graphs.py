"""Reachability and connected components in O(log n) iterations, where n is the longest path length.

Each iteration is materialized to shared storage to truncate lineage and limit recomputation after
executor loss.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.operators.joins import SideTable, lookup
from locuslake.runtime.workspace import materialize

# Pickle this module by value so executors can run its helper without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum edges per task. Partitions can shrink to the minimum to make use of idle cores.
EDGES_PER_TASK = 500_000
MIN_EDGES_PER_TASK = 10_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` for each reachable (``source``, ``target``) pair.

    Edges are directed and self-pairs are excluded. Each iteration doubles the distance covered: any
    shortest path longer than ``max_distance`` starts with a shortest path of exactly that length,
    so only those are extended.
    """
    one_hop_paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS distance"
    )
    paths = SideTable.of(one_hop_paths.distinct())
    max_distance = 1
    while not (frontier := paths.rows.filter(f"distance = {max_distance}")).isEmpty():
        suffix_paths = paths.narrowed(lambda df: df.withColumnRenamed("source", "via"))
        extended = (
            suffix_paths.join_to(
                frontier.selectExpr("source", "target AS via"), ["via"], "inner"
            )
            .filter("source <> target")
            .selectExpr("source", "target", f"distance + {max_distance} AS distance")
        )
        paths_by_pair = paths.rows.union(extended).groupBy("source", "target")
        paths = SideTable.of(paths_by_pair.agg(F.min("distance").alias("distance")))
        max_distance *= 2
    return paths.rows


def _local_components(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the ``root`` node of its connected component within one partition."""
    batches = list(batches)
    if not batches:
        return
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    # Pick roots by a hash shared by all tasks. Picking by ID barely contracts an ID-ordered chain.
    hashes = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(
        (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    )
    nodes = nodes[order]
    src, dst = np.argsort(order)[node_indices].reshape(2, -1)

    parent = np.arange(len(nodes))
    while not np.array_equal(src_root := parent[src], dst_root := parent[dst]):
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``.

    Edges are undirected, with bigint endpoints ``a`` and ``b``. The component ID is an arbitrary
    member node. In each iteration, tasks contract equal-sized partitions of the edges. Nodes that
    appear in multiple partitions link their local roots, producing a smaller graph for the next
    iteration. Edges are range-partitioned, so high-degree nodes don't cause skew.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    label_history: list[DataFrame] = []
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    while num_edges := edges.count():
        num_directed = 2 * num_edges
        num_tasks = max(
            math.ceil(num_directed / edges_per_task),
            min(num_cores, num_directed // MIN_EDGES_PER_TASK),
        )
        symmetric_edges = edges.union(edges.select("b", "a"))
        partitioned = (
            symmetric_edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        contract = partial(_local_components, seed=len(label_history))
        roots = materialize(
            partitioned.mapInArrow(contract, "node bigint, root bigint")
        )
        if num_tasks == 1:
            label_history.append(roots.withColumnRenamed("root", "component"))
            break
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        label_history.append(labels)
        root_edges = roots.join(labels, "node").filter("root <> component")
        edges = materialize(
            root_edges.selectExpr("root AS a", "component AS b").distinct()
        )

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for previous_labels in reversed(label_history):
        merged_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = lookup(previous_labels, merged_labels, ["component"]).selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components
