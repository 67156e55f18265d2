"""Finds near-duplicate embeddings with a robust-pruned flat graph.

1. Identical vectors are deduplicated into one node with a count.
2. Each group is partitioned by hierarchical k-means until every shard fits in a task. A vector is
   also assigned to its second nearest cluster, so the shards overlap.
3. A graph is built per shard, and each vector's adjacency lists are merged across shards.
4. Each vector is queried by a greedy search from its shards' medoids, followed by a range search.
5. ``linking`` verifies the candidates in double precision.
6. Recall is measured by brute force on a sample. If it is too low, steps 2 to 5 are retried with
   more overlap and a higher graph degree. The final fallback verifies all pairs in each group.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm import arrays, pruned_graph
from terralap.llm.frames import sample_rows, materialize
from terralap.llm.linking import (
    CANDIDATES_SCHEMA,
    to_candidate_batch,
    cluster_linked_nodes,
)
from terralap.llm.vectors import as_matrix, l2_normalize, distances, is_usable, k_means
from terralap.operators.groups import salted_join, union_all, with_group_aggregates
from terralap.session import get_shuffle_partitions

_LOG = logging.getLogger(__name__)

_MAX_CLUSTERS = 256
_TRAINING_ROWS_PER_CLUSTER = 50
_ASSIGN_BATCH_SIZE = 10_000
# For each attempt: the graph degree, and the number of clusters each vector is assigned to.
_SEARCH_SCHEDULE = ((16, 2), (32, 3), (64, 4))
# The audit sample grows until it contains this many linked vectors.
_MIN_LINKED_AUDIT_NODES = 50
# The search runs in single precision, so its radius is slightly wider than verification accepts.
_TOLERANCE = 1e-4
_ASSIGNED_SCHEMA = "shard bigint, node bigint, vector array<double>, is_first boolean"


def find_near_duplicate_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.95,
    shard_rows: int = 2048,
    audit_rows: int = 2000,
    max_audit_rows: int = 128_000,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns, per row, ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its
    own id). With ``within``, only rows with the same non-null value in that column are compared.

    Vectors that are null, zero, non-finite or contain a null are never linked, nor are vectors of
    different dimensions. Duplicate rows are linked, and a row with a null id is never kept.

    The measured recall of the result is never below ``recall``. It is estimated on a sample of
    ``audit_rows`` vectors, which grows while too few of them have links. If a sample of
    ``max_audit_rows`` still has none, a warning is logged: links are then too rare to estimate
    recall by sampling.
    """
    scope = F.col(within) if within else F.lit(0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        scope.alias("scope"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = is_usable("vector") & F.col("scope").isNotNull()
    fingerprint = F.struct(F.xxhash64("scope", "vector"), F.xxhash64("vector", "scope"))
    valid_rows = rows.where(is_valid).withColumn("identity", fingerprint)
    nodes = materialize(
        valid_rows.groupBy(
            "identity", F.xxhash64("scope", F.size("vector")).alias("scope")
        )
        .agg(
            *map(
                F.expr,
                ["count(*) copies", "min(vec_id) least_id", "first(vector) vector"],
            )
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "size": 8 * F.size("vector")}
        )
    )
    ground_truth = _audit_with_links(nodes, threshold, audit_rows, max_audit_rows)
    for method, candidates in _generate_candidate_sets(
        nodes, shard_rows, radius=2 - 2 * threshold + _TOLERANCE
    ):
        components = cluster_linked_nodes(
            nodes,
            candidates,
            lambda candidate_nodes: candidate_nodes.selectExpr(
                "node", "vector AS payload"
            ),
            partial(_make_comparator, threshold=threshold),
        )
        components = materialize(
            components["node", "identity", "copies", "n_links", "class_id"]
        )
        node_recall = F.expr("try_divide(n_links - (copies - 1), near - copies)")
        (measured_recall,) = (
            ground_truth.join(components, "node").agg(F.avg(node_recall)).first()
        )
        if measured_recall is None:
            break
        _LOG.info("Recall is %.3f with %s", measured_recall, method)
        if measured_recall >= recall:
            break
    linked_rows = salted_join(
        valid_rows["vec_id", "identity"], components, ["identity"]
    )
    return (
        linked_rows.selectExpr("vec_id", "n_links", "class_id AS component_id")
        .union(rows.where(~is_valid).selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
    )


def _generate_candidate_sets(
    nodes: DataFrame, shard_rows: int, radius: float
) -> Iterator[tuple[str, DataFrame]]:
    """Yield candidate sets of increasing recall and cost, ending with all pairs in each group."""
    for degree, overlap in _SEARCH_SCHEDULE:
        shards = _split_oversized_shards(nodes, shard_rows, overlap)
        yield f"{degree} neighbours per vector", _search(nodes, shards, degree, radius)
    with_roots = with_group_aggregates(
        nodes["node", "scope"], ["scope"], F.min("node").alias("b")
    )
    yield "all pairs", with_roots.where("node <> b").selectExpr(
        "node AS a", "b", "true AS crowded"
    )


def _split_oversized_shards(
    nodes: DataFrame, shard_rows: int, overlap: int
) -> DataFrame:
    """Split oversized shards until none remain. Only a vector's primary copy is replicated."""
    rows = nodes.selectExpr("scope AS shard", "node", "vector", "true AS is_first")
    finished = []
    while True:
        oversized = materialize(
            rows.groupBy("shard").count().where(F.col("count") > shard_rows)
        )
        if oversized.isEmpty():
            return materialize(union_all([*finished, rows]).drop("is_first"))
        finished.append(salted_join(rows, oversized, ["shard"], "left_anti"))
        n_clusters = F.expr(
            f"least(ceil({overlap + 1} * count / {shard_rows}), {_MAX_CLUSTERS})"
        )
        n_batches = F.ceil(F.col("count") / _ASSIGN_BATCH_SIZE)
        split_plans = oversized.withColumns(
            {"clusters": n_clusters, "lots": n_batches, "overlap": F.lit(overlap)}
        )
        hashed_rows = rows.withColumn("draw", F.xxhash64("shard", "vector"))
        rows_to_split = salted_join(hashed_rows, split_plans, ["shard"])
        centroids = (
            rows_to_split.where(
                F.pmod("draw", "count") < F.col("clusters") * _TRAINING_ROWS_PER_CLUSTER
            )
            .groupBy("shard")
            .applyInArrow(_fit_centres, "parent bigint, lots bigint, centres binary")
            .selectExpr("parent", "explode(sequence(0, lots - 1)) AS n", "centres")
        )
        batched = rows_to_split.withColumn("lot", F.pmod("draw", "lots")).groupBy(
            "shard", "lot"
        )
        rows = materialize(
            batched.cogroup(centroids.groupBy("parent", "n")).applyInArrow(
                _assign_to_shards, _ASSIGNED_SCHEMA
            )
        )


def _fit_centres(sample: pa.Table) -> pa.Table:
    points = l2_normalize(as_matrix(sample.sort_by("draw")["vector"]))
    centroids = k_means(points, sample["clusters"][0].as_py()).tobytes()
    first_row = sample[:1]
    return pa.table(
        {
            "parent": first_row["shard"],
            "lots": first_row["lots"],
            "centres": [centroids],
        }
    )


def _assign_to_shards(rows: pa.Table, fitted: pa.Table) -> pa.Table:
    points = l2_normalize(as_matrix(rows["vector"]))
    centroids = np.frombuffer(fitted["centres"][0].as_py()).reshape(-1, points.shape[1])
    cluster_ids = np.arange(1, len(centroids) + 1, dtype=np.uint64)
    # A tiny jitter breaks ties, so that vectors with the same direction can still be split.
    jitter = (
        arrays.mix64(rows["draw"].to_numpy().view(np.uint64)[:, None] + cluster_ids)
        / 2.0**94
    )
    nearest = np.argsort(distances(points, centroids) + jitter)
    primary_indices = np.flatnonzero(rows["is_first"].to_numpy())
    replica_clusters = nearest[primary_indices, 1 : rows["overlap"][0].as_py()]
    replica_indices = primary_indices.repeat(replica_clusters.shape[1])
    replicated_rows = rows.take(np.append(np.arange(len(rows)), replica_indices))
    child_shards = arrays.mix64(
        fitted["parent"].to_numpy().view(np.uint64) + cluster_ids
    )
    return pa.table(
        {
            "shard": child_shards.view(np.int64)[
                np.append(nearest[:, 0], replica_clusters)
            ],
            "node": replicated_rows["node"],
            "vector": replicated_rows["vector"],
            "is_first": np.append(
                rows["is_first"].to_numpy(), np.zeros(len(replica_indices), bool)
            ),
        }
    )


def _search(
    nodes: DataFrame, shards: DataFrame, degree: int, radius: float
) -> DataFrame:
    """Search each shard on the merged graph, including near neighbours just outside the shard."""
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    adjacency = shards.repartition(n_partitions, "shard").groupBy("shard")
    adjacency = adjacency.applyInArrow(
        lambda shard: _build_shard_graph(shard, degree, radius),
        "node bigint, neighbours array<bigint>, closest bigint",
    )
    graph = materialize(
        adjacency.groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_set("closest").alias("closest"),
        )
    )
    expanded = shards.join(graph, "node").select(
        "shard",
        F.posexplode(F.array_prepend("closest", F.col("node"))).alias("hops", "node"),
    )
    members = expanded.groupBy("shard", "node").agg(
        (F.min("hops") == 0).alias("is_query")
    )
    search_input = members.join(graph.drop("closest"), "node").join(
        nodes["node", "vector"], "node"
    )
    grouped = search_input.repartition(n_partitions, "shard").groupBy("shard")
    return grouped.applyInArrow(
        lambda shard: _search_shard(shard, degree, radius), CANDIDATES_SCHEMA
    )


def _sort_by_vector(shard: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort a shard by vector hash, so that the graph does not depend on input row order."""
    vectors = as_matrix(shard["vector"])
    order = np.argsort(arrays.hash_strings(arrays.pack_rows(vectors)))
    return shard.take(order), l2_normalize(vectors[order]).astype(np.float32)


def _build_shard_graph(shard: pa.Table, degree: int, radius: float) -> pa.Table:
    shard, points = _sort_by_vector(shard)
    node_ids = shard["node"].to_numpy()
    graph = pruned_graph.build(points, degree, degree, radius)
    squared_distances = ((points - points[graph[:, 0]]) ** 2).sum(axis=1)
    closest = pa.array(
        node_ids[graph[:, 0]], mask=(graph[:, 0] < 0) | (squared_distances > 4 * radius)
    )
    neighbours = arrays.lists(
        node_ids[graph[graph >= 0]], arrays.lengths_to_offsets((graph >= 0).sum(axis=1))
    )
    return pa.table({"node": node_ids, "neighbours": neighbours, "closest": closest})


def _search_shard(shard: pa.Table, beam_width: int, radius: float) -> pa.Table:
    shard, points = _sort_by_vector(shard)
    targets = pc.index_in(pc.list_flatten(shard["neighbours"]), value_set=shard["node"])
    sources = (
        pc.list_parent_indices(shard["neighbours"])
        .filter(targets.is_valid())
        .to_numpy()
    )
    graph = pruned_graph.edges_to_graph(
        sources, targets.drop_null().to_numpy(), len(shard)
    )
    graph = graph.astype(np.int32)
    entry_points = pruned_graph.find_medoids(points)
    candidate_batches = []
    query_indices = np.flatnonzero(shard["is_query"].to_numpy())
    for queries in np.array_split(query_indices, -(-len(query_indices) // 128)):
        seeds = pruned_graph.greedy_search(
            points, graph, entry_points, queries, beam_width
        )
        seeds = np.column_stack([queries, seeds])
        pairs = pruned_graph.range_search(points, graph, seeds, queries, radius)
        candidate_batches.append(to_candidate_batch(shard["node"].to_numpy(), *pairs))
    return (
        pa.Table.from_batches(candidate_batches)
        .group_by(["a", "b", "crowded"])
        .aggregate([])
    )


def _make_comparator(
    vectors: pa.Array, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    def are_linked(left: slice, right: slice) -> np.ndarray:
        tile = l2_normalize(as_matrix(vectors[left.start : right.stop]))
        return (
            tile[: left.stop - left.start] @ tile[right.start - left.start :].T
            >= threshold
        )

    return are_linked


def _audit_with_links(
    nodes: DataFrame, threshold: float, rows: int, max_rows: int
) -> DataFrame:
    n_nodes = nodes.count()
    while True:
        ground_truth = _compute_ground_truth(nodes, n_nodes, threshold, rows)
        n_linked = (
            ground_truth.join(nodes["node", "copies"], "node")
            .where("near > copies")
            .count()
        )
        if n_linked >= _MIN_LINKED_AUDIT_NODES or rows >= min(n_nodes, max_rows):
            break
        rows = min(4 * rows, max_rows)
    if not n_linked and rows < n_nodes:
        _LOG.warning(
            "Recall can't be measured, since none of %d audited vectors has a link",
            rows,
        )
    return ground_truth


def _compute_ground_truth(
    nodes: DataFrame, n_nodes: int, threshold: float, audit_rows: int
) -> DataFrame:
    """Count the rows ``near`` each sampled node by brute force, including its own copies."""
    nodes = nodes["node", "scope", "copies", "vector"]
    sampled_nodes = sample_rows(
        nodes, n_nodes, audit_rows, F.xxhash64("scope", "vector")
    )
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        sampled_nodes.toArrow().sort_by("scope")
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = broadcast_sample.value
        scopes = sample["scope"].to_numpy()
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            for scope in np.intersect1d(scopes, batch["scope"]):
                rows = batch.filter(batch["scope"].to_numpy() == scope)
                points = l2_normalize(as_matrix(rows["vector"]))
                query_indices = np.flatnonzero(scopes == scope)
                for queries in np.array_split(
                    query_indices, -(-len(query_indices) // 256)
                ):
                    similarities = (
                        l2_normalize(as_matrix(sample["vector"].take(queries)))
                        @ points.T
                    )
                    counts[queries] += (similarities >= threshold) @ rows[
                        "copies"
                    ].to_numpy()
        yield pa.record_batch(
            {"node": sample["node"].to_numpy(), "near": counts}
        ).filter(counts > 0)

    partial_counts = nodes.mapInArrow(count_neighbours, "node bigint, near bigint")
    return materialize(partial_counts.groupBy("node").agg(F.sum("near").alias("near")))
