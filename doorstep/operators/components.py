"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, least, lit, row_number, xxhash64

from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of a two-column edge table with the smallest node of its ``component``.

    In each iteration, every task runs union-find on its local edges. If a node appears in several trees,
    their roots are linked by new edges, and the next iteration runs on this contracted graph. Edges are
    partitioned by a random endpoint, so even a long chain shrinks by a constant factor per iteration.
    Each iteration is materialized to shared storage, so losing an executor only affects the current one.
    """
    edges = edges.toDF("a", "b")
    node_type = edges.schema["a"].dataType.simpleString()
    parent_tables, rebalance_args = [], []
    while True:
        seed = lit(len(parent_tables))
        partition_key = least(xxhash64(seed, "a"), xxhash64(seed, "b"))
        # Unlike a repartition, a rebalance lets Spark split the edges of a hot node across several tasks.
        # Sorting ensures that a retried task builds the same trees as the original attempt.
        partitioned = edges.withColumn("owner", partition_key).hint(
            "rebalance", *rebalance_args, "owner"
        )
        partitioned = partitioned.sortWithinPartitions("owner", "a", "b")
        trees = partitioned.mapInArrow(
            partial(_merge_edge_batches, limit=edges_per_task),
            f"node {node_type}, root {node_type}",
        )

        # A node has one row per tree, i.e. at most one per ``edges_per_task`` edges in each task.
        node_window = Window.partitionBy("node").orderBy("root")
        trees = materialize(
            trees.withColumns(
                {
                    "component": first("root").over(node_window),
                    "nth": row_number().over(node_window),
                }
            )
        )
        parent_tables.append(trees.filter(col("nth") == 1).select("node", "component"))

        root_edges = trees.filter(col("root") != col("component")).select(
            "root", "component"
        )
        remaining_count = root_edges.count()
        if remaining_count == 0:
            return _propagate_labels(parent_tables)
        edges = root_edges.distinct().toDF("a", "b")
        rebalance_args = [math.ceil(2 * remaining_count / edges_per_task)]


def _propagate_labels(parent_tables: list[DataFrame]) -> DataFrame:
    """Propagate the final component labels from the last iteration back to the first."""
    labels = parent_tables[-1]
    for parents in reversed(parent_tables[:-1]):
        labelled = lookup_join(
            parents, labels.toDF("component", "final"), ["component"]
        )
        labels = labelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_edge_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield find_local_components(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield find_local_components(pa.Table.from_batches(buffer))


def find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the smallest node of its component, using vectorized union-find."""
    nodes = pc.unique(pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
