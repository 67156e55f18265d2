"""Connected components of an undirected graph, computed from an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.operators.blocks import (
    BLOCK_ROWS,
    collect_block_columns,
    partition_into_blocks,
)
from terralap.operators.groups import salted_join, with_group_aggregates
from terralap.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(
    nodes: DataFrame, edges: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group the ids in ``nodes``, a DataFrame with one bigint column, into connected components.

    ``edges`` has the node ids ``a`` and ``b`` and a locality key, ``place``, that is similar for
    nearby edges. Returns each distinct id with its ``component`` (the smallest id in the component)
    and ``component_size``.
    """
    (key,) = nodes.columns
    labels = component_labels(edges, block_rows).withColumnRenamed("node", key)
    labelled = checkpoint(
        nodes.distinct()
        .join(labels, key, "left")
        .select(key, F.coalesce("label", key).alias("label"))
    )
    return with_group_aggregates(
        labelled,
        ["label"],
        F.min(key).alias("component"),
        F.count("*").alias("component_size"),
    ).drop("label")


def component_labels(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each non-isolated ``node`` a ``label``: a representative id from its component."""
    return _compute_labels(edges.where("a <> b"), block_rows, depth=0)


def _compute_labels(edges: DataFrame, block_rows: int, depth: int) -> DataFrame:
    """Label components by recursively contracting each block until labels agree across blocks."""
    blocks, num_blocks = partition_into_blocks(
        checkpoint(edges), block_rows, "place", "a", "b"
    )
    local_labels = blocks.select("a", "b").mapInArrow(
        lambda batches: _label_block(batches, seed=depth), "node bigint, label bigint"
    )
    if num_blocks == 1:
        return local_labels
    nodes = checkpoint(
        local_labels.groupBy("node").agg(
            F.expr("min(label) label"), F.expr("collect_set(label) labels")
        )
    )
    # Key each edge by both endpoints to co-locate every node with all its neighbours.
    cross_block_edges = (
        nodes.select(F.col("label").alias("a"), F.explode("labels").alias("b"))
        .where("a <> b")
        .distinct()
        .withColumn("place", F.explode(F.array("a", "b")))
    )
    merged_labels = _compute_labels(cross_block_edges, block_rows, depth + 1).toDF(
        "label", "merged"
    )
    relabelled = salted_join(nodes.drop("labels"), merged_labels, ["label"], "left")
    return relabelled.selectExpr("node", "coalesce(merged, label) AS label")


def _label_block(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label the components of one block using union-find with pointer jumping.

    Roots are chosen in a hash order shared by all blocks. Each pass therefore eliminates a constant
    fraction of the labels, even on a path with ascending ids.
    """
    block = collect_block_columns(batches)
    if not block:
        return
    nodes, endpoints = np.unique(
        np.concatenate([block["a"], block["b"]]), return_inverse=True
    )
    order = np.argsort(_hash_ids(nodes, seed))
    nodes, (src, dst) = nodes[order], np.split(np.argsort(order)[endpoints], 2)
    yield pa.record_batch(
        {"node": nodes, "label": nodes[find_local_roots(len(nodes), src, dst)]}
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, computed within one task."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    hashes = ids.astype(np.uint64) + np.uint64(seed)
    for _ in range(2):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes
