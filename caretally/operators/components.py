"""Connected components by iterative graph contraction.

Each iteration merges the nodes that are connected within a partition, then maps every node to its
neighbour with the lowest random priority, which shrinks the graph by a constant factor in expectation
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). A chain of any length
therefore needs a logarithmic number of iterations. Edges are partitioned by both endpoints, so high-degree nodes
and large components do not cause partition skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from caretally.operators.joins import join_null_safe
from caretally.operators.sieve import Sieve
from caretally.runtime import materialize_as_table

# Number of edges that a task buffers in memory at a time.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return the ``component`` label of each ``node`` that has an edge to another node.

    ``edges`` must have non-null columns ``a`` and ``b`` of the same type. The label is an arbitrary node of
    the component, so callers should choose their own representative.
    """
    local_components = _compute_local_components(edges, chunk_edges)
    parent_mappings = []
    while True:
        priority = struct(xxhash64("root", lit(len(parent_mappings))), "root")
        parents = local_components.groupBy("node").agg(
            min_by("root", priority).alias("component")
        )
        parent_mappings.append(parents)
        shared_nodes = local_components.groupBy("node").count().where(col("count") > 1)
        if shared_nodes.isEmpty():
            break
        contracted = _relabel(
            _relabel(local_components.toDF("a", "b"), "a", parents), "b", parents
        )
        local_components = _compute_local_components(contracted, chunk_edges)

    labels = parent_mappings.pop()
    while parent_mappings:
        labels = _relabel(parent_mappings.pop(), "component", labels)
    return labels


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node forms its own component."""
    return _relabel(
        rows.withColumn("component", col(node)),
        "component",
        connected_components(edges),
    )


def resolve_roots(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Replace each node's ``parent`` with the root of its tree. A root is its own parent or has no row.

    Uses pointer jumping, so a tree of depth n takes about log2(n) iterations. Only nodes with both a parent and
    a child are iterated over; leaves are resolved with a single lookup at the end.
    """
    parent_edges = edges.where(col(node) != col(parent)).select(node, parent)
    internal_nodes = materialize_as_table(
        parent_edges.join(
            parent_edges.select(col(parent).alias(node)).distinct(), node, "left_semi"
        )
    )
    while True:
        with_grandparent = materialize_as_table(
            join_null_safe(
                internal_nodes, internal_nodes.toDF(parent, "_further"), [parent]
            )
        )
        internal_nodes = with_grandparent.withColumn(
            parent, coalesce("_further", parent)
        ).drop("_further")
        if with_grandparent.where(isnotnull("_further")).isEmpty():
            break
    relabel_filter = Sieve(internal_nodes.select(col(node).alias(parent)), [parent])
    return relabel_filter.held_back(edges).unionByName(
        _relabel(relabel_filter.passing(edges), parent, internal_nodes)
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = join_null_safe(rows, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _compute_local_components(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Run union-find on each chunk of edges, returning one (``node``, ``root``) row per node and chunk."""

    def union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pc.dictionary_encode(
            pa.concat_arrays([batch[column] for column in "ab" for batch in chunk])
        )
        a, b = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": endpoints.dictionary, "root": endpoints.dictionary.take(root)}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                if sum(map(len, chunk)) >= chunk_edges:
                    yield union_find(chunk)
                    chunk = []
        if chunk:
            yield union_find(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    distinct_edges = edges.select("a", "b").where(col("a") != col("b")).distinct()
    # The output depends on row order within a task, so materialise it before any downstream shuffle.
    return materialize_as_table(
        distinct_edges.mapInArrow(
            process_partition, f"node {node_type}, root {node_type}"
        )
    )
