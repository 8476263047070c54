"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

# Pickle this module by value so executors can run the Arrow UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    edge_batches = list(batches)
    if not edge_batches:
        return

    def concat_columns(left_col: str, right_col: str) -> pa.Array:
        return pa.concat_arrays(
            [
                batch[column]
                for column in (left_col, right_col)
                for batch in edge_batches
            ]
        )

    endpoints = concat_columns("node", "anchor")
    rank_order = np.argsort(concat_columns("node_rank", "anchor_rank").to_numpy())
    nodes = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order] = nodes.indices.to_numpy()
    left, right = np.split(node_indices, 2)

    root = np.arange(len(nodes.dictionary))
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch(
        {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the node-to-component mapping and the remaining edges."""

    def hash_rank(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed)).alias(f"{node_col}_rank")

    # Rebalance to even out partition sizes and split a skewed anchor's edges across partitions.
    roots = materialize(
        edges.hint("rebalance", "anchor")
        .select("node", "anchor", hash_rank("node"), hash_rank("anchor"))
        .mapInArrow(_find_partition_roots, "node string, root string")
    )
    mapping = roots.groupBy("node").agg(
        F.min(F.struct(hash_rank("root"), "root"))["root"].alias("component")
    )
    remaining_edges = (
        skew_safe_join(roots, mapping, ["node"], "inner")
        .filter(F.col("root") != F.col("component"))
        .select(F.col("root").alias("node"), F.col("component").alias("anchor"))
        .distinct()
    )
    return mapping, materialize(remaining_edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label both endpoints of each ``(node, anchor)`` edge with a representative ``component`` node.

    Ranks are reseeded on each iteration, so each one removes a constant fraction of the nodes and even
    a chain of n nodes takes about log n iterations. No task needs to hold an entire component.
    """
    mappings = []
    for seed in itertools.count():
        mapping, edges = _contract_graph(edges, seed)
        mappings.append(mapping)
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = skew_safe_join(
            mapping, components.toDF("component", "final"), ["component"]
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components
