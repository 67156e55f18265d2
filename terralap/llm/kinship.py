"""Finds near-duplicate clusters without counting their links.

Nodes already known to share a component need not be compared. Each oversized subtree of the forest
is first split into blocks, and each block is verified internally and against the subtree's most
central node (its hub). These links form preliminary components, labelled ``kin``. During candidate
generation and verification, the largest such component in a subtree or candidate group is compared
only with the remaining nodes. A near-duplicate cluster therefore costs a few rows per member, and a
node linked to just one member is still found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.llm import linking
from terralap.llm.forest import (
    LSHForest,
    find_candidates,
    assign_subtrees,
    find_shared_subtrees,
)
from terralap.llm.frames import materialize
from terralap.operators.groups import salted_join, union_all


def find_connected_components(
    nodes: DataFrame,
    forest: LSHForest,
    fetch_payloads: Callable[[DataFrame], DataFrame],
    comparator_factory: linking.ComparatorFactory,
    block_rows: int = linking.BLOCK_ROWS,
) -> DataFrame:
    """Add ``component`` to ``nodes`` with signatures. Same clusters as ``cluster_linked_nodes``, but cheaper."""
    subtrees = find_shared_subtrees(nodes, forest)
    large_subtrees = subtrees.where(F.col("count") > block_rows)
    known_links = []
    forest_tiler = linking.into_tiles
    group_tiler = linking.into_tiles
    if not large_subtrees.isEmpty():
        hub_tiles = _build_hub_tiles(
            nodes, assign_subtrees(nodes, forest), large_subtrees, block_rows
        )
        known_links.append(
            linking.verify_links(nodes, hub_tiles, fetch_payloads, comparator_factory)
        )
        known_components = materialize(
            linking.get_component_labels(*known_links).toDF("node", "kin")
        )
        forest_tiler = partial(
            open_tiles, kin=known_components, load=F.lit(1 / forest.block_rows)
        )
        group_tiler = partial(
            open_tiles,
            kin=known_components,
            load=linking.block_fill_fraction(block_rows),
        )
    candidates = find_candidates(nodes, forest, subtrees, forest_tiler)
    tiles = linking.build_candidate_tiles(nodes, candidates, block_rows, group_tiler)
    verified_links = union_all(
        [
            linking.verify_links(nodes, tiles, fetch_payloads, comparator_factory),
            *known_links,
        ]
    )
    labelled_nodes = nodes.join(
        linking.get_component_labels(verified_links), "node", "left"
    )
    return labelled_nodes.select(
        *nodes.columns, F.coalesce("label", "node").alias("component")
    )


def open_tiles(
    members: DataFrame, group: str, kin: DataFrame, load: Column
) -> DataFrame:
    """Like ``into_tiles``, but skip comparisons within each group's largest known component in ``kin``.

    ``load`` is the fraction of a block that a member fills. Single-block groups are compared in full.
    """
    single_block_tiles = linking.into_tiles(members.where("blocks = 1"), group)
    labelled_members = members.where("blocks > 1").join(kin, "node", "left")
    multi_block_members = materialize(
        labelled_members.withColumn("kin", F.coalesce("kin", "node"))
    )
    component_loads = multi_block_members.groupBy(group, "kin").agg(
        F.sum(load).alias("load")
    )
    block_plans = component_loads.groupBy(group).agg(
        F.max(F.struct("load", "kin"))["kin"].alias("main_kin"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("open_blocks"),
    )
    members_with_plan = salted_join(
        multi_block_members, materialize(block_plans.where("open_blocks > 0")), [group]
    )
    node_hash = F.xxhash64("node", group)
    in_main_component = F.col("kin") == F.col("main_kin")
    non_main_blocks = F.col("open_blocks")
    total_blocks = F.col("open_blocks") + F.col("main_blocks")
    block_id = F.when(
        in_main_component, non_main_blocks + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, non_main_blocks))
    blocks_to_compare = F.when(in_main_component, non_main_blocks).otherwise(
        total_blocks
    )
    multi_block_tiles = linking.meet_blocks(
        members_with_plan.withColumn("blocks", total_blocks),
        block_id,
        blocks_to_compare,
    )
    return single_block_tiles.union(
        multi_block_tiles.select(*single_block_tiles.columns)
    )


def _build_hub_tiles(
    nodes: DataFrame,
    subtree_assignments: DataFrame,
    large_subtrees: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Assign each node to one block of its largest subtree, and replicate the subtree's hub to every block.

    The hub is the node with the most LSH collisions across all trees, typically the original text.
    """
    by_node = salted_join(subtree_assignments, large_subtrees, ["subtree"]).groupBy(
        "node"
    )
    node_groups = materialize(
        by_node.agg(
            F.max(F.struct("count", "subtree"))["subtree"].alias("group"),
            F.sum("count").alias("company"),
            F.collect_list("subtree").alias("subtrees"),
        ).join(nodes["node", "size"], "node")
    )
    memberships = node_groups.select(
        "node", "company", F.explode("subtrees").alias("group")
    )
    hubs = memberships.groupBy("group").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    block_count = F.ceil(F.sum(linking.block_fill_fraction(block_rows))).alias("blocks")
    block_plans = materialize(
        node_groups.groupBy("group").agg(block_count).join(hubs, "group")
    )
    non_hub_nodes = salted_join(
        node_groups["group", "node"], block_plans, ["group"]
    ).where("node <> hub")
    tile_assignments = non_hub_nodes.selectExpr(
        "group", "pmod(xxhash64(node), blocks) AS tile", "node"
    )
    replicated_hubs = block_plans.selectExpr(
        "group", "explode(sequence(0, blocks - 1))", "hub"
    )
    return tile_assignments.union(replicated_hubs).withColumn(
        "side", F.lit(linking.BOTH)
    )
