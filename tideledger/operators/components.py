"""Connected components by randomized contraction.

Each iteration partitions the edges by node. A task computes the local components of its edges and
labels each with the node of lowest random priority. A node in several local components links them,
and those links form the contracted graph for the next iteration. Even if tasks could merge only a
node's direct neighbours, each iteration would eliminate a constant fraction of the nodes
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so chains converge
in O(log n) iterations. The result is correct for any partitioning of the edges, so the edges of a
high-degree node can be split across tasks too.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideledger.operators.joins import salted_join
from tideledger.sources.scratch import materialize

# Tasks process edges in chunks of this size, which bounds memory regardless of partition size.
EDGES_PER_CHUNK = 2_000_000
# A task merges more nodes when it sees more of the graph, so the task count drops as the graph shrinks.
TASKS_PER_FULL_CHUNK = 40

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the two-column ``edges`` DataFrame.

    The component ID is an arbitrary member node. Self-loops and edges with a null endpoint are
    ignored. The edges are read twice, so materialize them first if they are expensive to compute.
    """
    edges = edges.toDF("source", "target").where(F.col("source") != F.col("target"))
    levels = []
    while (edge_count := edges.count()) or not levels:
        tasks = 1 + edge_count * TASKS_PER_FULL_CHUNK // edges_per_piece
        local_components = materialize(
            _shrink(edges, len(levels), edges_per_piece, tasks), "pieces"
        )
        levels.append(local_components.where("is_first").select("node", "component"))
        cross_edges = local_components.where(F.col("piece") != F.col("component"))
        edges = cross_edges.select(
            F.col("piece").alias("source"), F.col("component").alias("target")
        )

    labels = levels.pop()
    while levels:
        label_mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        relabelled = salted_join(levels.pop(), label_mapping, ["component"], "node")
        labels = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def with_component(
    df: DataFrame, node: str, edges: DataFrame, row_id: str
) -> DataFrame:
    """Add each node's ``component`` and materialize the result. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    labelled = salted_join(df, labels, [node], row_id)
    return materialize(
        labelled.withColumn("component", F.coalesce("component", node)), "components"
    )


def _shrink(edges: DataFrame, seed: int, edges_per_piece: int, tasks: int) -> DataFrame:
    """Run one contraction step, returning a row per node and local component (``piece``).

    ``component`` is the local component that represents the node in later iterations.
    """
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    both_directions = F.array(
        F.struct(F.col("low").alias("source"), F.col("high").alias("target")),
        F.struct(F.col("high").alias("source"), F.col("low").alias("target")),
    )
    node_type = edges.schema["source"].dataType.simpleString()
    local_components = (
        edges.select(low.alias("low"), high.alias("high"))
        .distinct()
        .select(F.inline(both_directions))
        .hint("rebalance", "source")
        .coalesce(tasks)
        .withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in ("source", "target")
            }
        )
        # Sort so that a retried task produces the same local components regardless of shuffle block order.
        .sortWithinPartitions("source_priority", "target_priority", "source", "target")
        .mapInArrow(
            partial(_merge_edges, edges_per_piece=edges_per_piece),
            f"node {node_type}, piece {node_type}, has_own_edges boolean",
        )
    )
    # A node has one row per task that processed it, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(F.desc("has_own_edges"), "piece")
    return local_components.select(
        "node",
        "piece",
        F.first("piece").over(node_window).alias("component"),
        (F.row_number().over(node_window) == 1).alias("is_first"),
    )


def _merge_edges(
    batches: Iterator[pa.RecordBatch], edges_per_piece: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= edges_per_piece:
            yield _compute_local_components(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _compute_local_components(pa.Table.from_batches(buffer))


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    sources, targets = np.split(np.argsort(priority_order)[codes], 2)
    return pa.record_batch(
        {
            "node": nodes,
            "piece": nodes.take(_union_find_roots(sources, targets, len(nodes))),
            "has_own_edges": np.bincount(sources, minlength=len(nodes)) > 0,
        }
    )


def _union_find_roots(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    root = np.arange(node_count)
    while len(sources):
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[sources] != root[targets]
        sources = root[sources[roots_differ]]
        targets = root[targets[roots_differ]]
    return root
