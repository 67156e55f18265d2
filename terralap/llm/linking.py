"""Verifies candidate pairs exactly and computes clusters and link counts.

Low-degree nodes are compared with each of their candidates. High-degree nodes are merged with their
candidates into a *candidate group*, which each task emits as a *star*: one edge from each member to
a common root. Groups are split into blocks of bounded size, and each pair of blocks (a *tile*) is
compared as matrices. A near-duplicate cluster therefore costs one row per member per block, and its
pairs are counted without being materialized as rows.

A large group of small stars is a *chain*, such as the revisions of a page. Chains are blocked by
star, and only blocks that share a star are compared, so the cost is linear in the chain's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.llm.arrays import run_offsets, slice_by_size, rebatch_by_key
from terralap.llm.frames import materialize
from terralap.operators.components import component_labels, find_local_roots
from terralap.operators.groups import salted_join, with_group_aggregates
from terralap.session import get_shuffle_partitions

CANDIDATES_SCHEMA = "a bigint, b bigint, crowded boolean"
# A node with more candidates than this is merged with them into a candidate group.
MAX_PAIRS_PER_NODE = 4
# Bit flags for a row's side of a tile. Two rows are compared if their flags combine to BOTH.
LEFT, RIGHT, BOTH = 1, 2, 3

BLOCK_ROWS = 512
_BLOCK_BYTES = 2 << 20
# A multi-block group is a chain if it is more than this many times the size of its largest star.
_CHAIN_RATIO = 8

# Takes payloads and returns a function that computes the boolean link matrix of two row slices.
ComparatorFactory = Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]
# Takes members with their group's ``blocks`` count and the group column name, like ``into_tiles``.
Tiler = Callable[[DataFrame, str], DataFrame]


def to_candidate_batch(
    nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Compress a task's index pairs into ``nodes`` to at most ``MAX_PAIRS_PER_NODE`` + 1 rows per node.

    In a ``crowded`` row, ``a`` is a member of the star rooted at ``b``.
    """
    degree = np.bincount(np.concatenate([a, b]), minlength=len(nodes))
    is_high_degree = np.maximum(degree[a], degree[b]) > MAX_PAIRS_PER_NODE
    roots = find_local_roots(len(nodes), a[is_high_degree], b[is_high_degree])
    members = np.flatnonzero(roots != np.arange(len(nodes)))
    pairs = np.sort([nodes[a[~is_high_degree]], nodes[b[~is_high_degree]]], axis=0)
    a, b = np.hstack([[nodes[members], nodes[roots[members]]], pairs])
    return pa.record_batch(
        {"a": a, "b": b, "crowded": np.arange(len(a)) < len(members)}
    )


def into_tiles(members: DataFrame, group: str) -> DataFrame:
    """Hash each ``node`` into one of its group's ``blocks`` and replicate it for every other block.

    Adds ``tile``, which identifies the block pair within the group, and the row's ``side`` of that tile.
    """
    return meet_blocks(
        members, F.pmod(F.xxhash64("node", group), "blocks"), F.col("blocks")
    )


def meet_blocks(members: DataFrame, own: Column, reach: Column) -> DataFrame:
    """Pair each member's block, ``own``, with the first ``reach`` of its group's ``blocks``."""
    other_block = F.col("other")
    side = (
        F.when(own < other_block, LEFT).when(own > other_block, RIGHT).otherwise(BOTH)
    )
    tile = F.least(own, other_block) * F.col("blocks") + F.greatest(own, other_block)
    replicated = members.withColumn("other", F.explode(F.sequence(F.lit(0), reach - 1)))
    return replicated.withColumns({"tile": tile, "side": side}).drop("other", "blocks")


def cluster_linked_nodes(
    nodes: DataFrame,
    candidates: DataFrame,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    comparator_factory: ComparatorFactory,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and a ``component`` id unique to each cluster to ``nodes``.

    Each ``node`` represents ``copies`` identical, mutually linked rows. It carries their minimum id,
    ``least_id``, and its payload ``size`` in bytes. ``fetch_payloads`` takes a subset of the nodes and
    returns each ``node`` with its ``payload``. ``class_id`` is the minimum id in the cluster.
    """
    verified_links = verify_links(
        nodes,
        build_candidate_tiles(nodes, candidates, block_rows),
        fetch_payloads,
        comparator_factory,
    )
    linked_nodes = materialize(
        verified_links.groupBy(F.col("a").alias("node"))
        .agg(F.sum("links").alias("links"))
        .join(get_component_labels(verified_links), "node")
        .join(nodes["node", "least_id"], "node")
    )
    clusters = with_group_aggregates(
        linked_nodes, ["label"], F.min("least_id").alias("class_id")
    )
    return nodes.join(clusters.drop("least_id"), "node", "left").select(
        *nodes.columns,
        F.coalesce("label", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("class_id", "least_id").alias("class_id"),
    )


def build_candidate_tiles(
    nodes: DataFrame, candidates: DataFrame, block_rows: int, tiler: Tiler = into_tiles
) -> DataFrame:
    """Assign each pair to be verified to exactly one tile. ``tiler`` handles dense candidate groups."""
    return _tiles(nodes, materialize(candidates.distinct()), block_rows, tiler)


def verify_links(
    nodes: DataFrame,
    tiles: DataFrame,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    comparator_factory: ComparatorFactory,
) -> DataFrame:
    """Verify each tile, returning each linked node ``a``, its local root ``b`` and its ``links`` count."""
    tiles = materialize(tiles)
    payloads = fetch_payloads(nodes.join(tiles, "node", "left_semi"))
    tiles_with_payloads = salted_join(
        tiles, payloads.join(nodes["node", "copies", "size"], "node"), ["node"]
    )
    return materialize(
        tiles_with_payloads.withColumn("task", F.xxhash64("group", "tile"))
        .repartition(get_shuffle_partitions(nodes.sparkSession), "task")
        .sortWithinPartitions("task", "group", "tile", "side")
        .mapInArrow(
            lambda batches: _verify_batches(batches, comparator_factory),
            "a long, b long, links long",
        )
    )


def get_component_labels(star_edges: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each ``node``, given edges from ``a`` to a root ``b``."""
    return component_labels(star_edges.selectExpr("a", "b", "b AS place"))


def block_fill_fraction(block_rows: int) -> Column:
    """Return the fraction of a block a node fills, by row count or byte ``size``, whichever is larger."""
    return F.least(
        F.greatest(F.lit(1 / block_rows), F.col("size") / _BLOCK_BYTES), F.lit(1.0)
    )


def _tiles(
    nodes: DataFrame, candidates: DataFrame, block_rows: int, tiler: Tiler
) -> DataFrame:
    star_edges = candidates.where("crowded")
    labels = get_component_labels(star_edges).toDF("node", "group")
    root_degrees = star_edges.groupBy("b").count().toDF("node", "rays")
    members = materialize(
        labels.join(nodes["node", "size"], "node").join(root_degrees, "node", "left")
    )
    block_count = _block_count(block_rows)
    is_chain = (block_count > 1) & (F.count("*") > _CHAIN_RATIO * F.max("rays"))
    block_plans = materialize(
        members.groupBy("group").agg(
            block_count.alias("blocks"), is_chain.alias("is_chain")
        )
    )
    members_with_plan = salted_join(members, block_plans, ["group"])
    pairs = (
        candidates.where("NOT crowded")
        .join(members.selectExpr("node AS a", "group AS crowd_a"), "a", "left")
        .join(members.selectExpr("node AS b", "group AS crowd_b"), "b", "left")
    )
    standalone_pairs = pairs.where("(crowd_a = crowd_b) IS NOT TRUE")
    pair_tiles = standalone_pairs.selectExpr(
        "a", "-1 - b", f"stack(2, a, {LEFT}, b, {RIGHT})"
    )
    dense_tiles = tiler(members_with_plan.where("NOT is_chain"), "group")
    tiles = dense_tiles.select("group", "tile", "node", "side").union(pair_tiles)
    if block_plans.where("is_chain").isEmpty():
        return tiles
    intra_group_pairs = pairs.where("crowd_a = crowd_b").select("a", "b")
    return tiles.union(
        _build_chain_tiles(
            members_with_plan.where("is_chain"),
            star_edges,
            intra_group_pairs,
            block_rows,
        )
    )


def _block_count(block_rows: int) -> Column:
    required_blocks = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum("size") / _BLOCK_BYTES)
    )
    return F.least(required_blocks, F.count("*"))


def _build_chain_tiles(
    members: DataFrame, crowded: DataFrame, pairs: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each member to a block of one of its stars, and pair blocks connected by a candidate.

    Members pick the star with the minimum hash. Neighbours share most stars, so usually share a block.
    """
    star_memberships = crowded.selectExpr(
        "explode(array(a, b)) AS node", "b AS star"
    ).distinct()
    chain_memberships = star_memberships.join(members["node", "size"], "node")
    primary_stars = chain_memberships.groupBy("node", "size").agg(
        F.min(F.xxhash64("star")).alias("home")
    )
    with_block_counts = with_group_aggregates(
        primary_stars, ["home"], _block_count(block_rows).alias("blocks")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    node_blocks = materialize(with_block_counts.select("node", block_id))

    blocks_by_star = (
        star_memberships.join(node_blocks, "node")
        .groupBy("star")
        .agg(F.collect_set("block").alias("all"))
    )
    star_block_pairs = blocks_by_star.selectExpr("all", "explode(all) AS x").selectExpr(
        "x", "explode(all) AS y"
    )
    direct_block_pairs = pairs.join(node_blocks.toDF("a", "x"), "a").join(
        node_blocks.toDF("b", "y"), "b"
    )["x", "y"]
    tiles = star_block_pairs.union(direct_block_pairs).selectExpr(
        "least(x, y) AS group", "greatest(x, y) AS tile"
    )
    tile_blocks = tiles.distinct().selectExpr(
        "*", "explode(array_distinct(array(group, tile))) AS block"
    )
    side = F.expr(f"if(block = group, {LEFT}, 0) | if(block = tile, {RIGHT}, 0)")
    return tile_blocks.join(node_blocks, "block").select("group", "tile", "node", side)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], comparator_factory: ComparatorFactory
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's linked nodes with their local component root and number of linked rows."""
    for batch in rebatch_by_key(batches, "task"):
        tile_offsets = run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())
        for chunk in slice_by_size(
            np.add.reduceat(batch["size"].to_numpy(), tile_offsets[:-1]), _BLOCK_BYTES
        ):
            yield _verify_tiles(
                batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]],
                comparator_factory,
            )


def _verify_tiles(
    rows: pa.RecordBatch, comparator_factory: ComparatorFactory
) -> pa.RecordBatch:
    node_ids, sides, copies = (
        rows[name].to_numpy() for name in ("node", "side", "copies")
    )
    are_linked = comparator_factory(rows["payload"])
    tile_offsets = run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, end in zip(tile_offsets, tile_offsets[1:]):
        left = right = slice(start, end)
        if sides[start] != BOTH:
            right_start = start + np.searchsorted(sides[start:end], RIGHT)
            left = slice(start, right_start)
            right = slice(right_start, end)
        adjacency = are_linked(left, right)
        adjacency = np.triu(adjacency, 1) if left == right else adjacency
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        a, b = np.nonzero(adjacency)
        roots[start:end] = start + find_local_roots(
            end - start, a, b + right.start - start
        )
    return pa.record_batch(
        {"a": node_ids, "b": node_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
