"""Partitions documents into evenly sized shards, co-locating linked documents where sizes allow.

Implements balanced label propagation (Ugander and Backstrom, 2013) in native DataFrame operations.
Texts are read once and never shuffled. Only totals per pair of shards are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.llm.frames import materialize, with_prefix_sum
from terralap.operators.groups import salted_join
from terralap.session import get_shuffle_partitions

# Number of prefix sum buckets per level, for each shard or pair of shards.
_NUM_BUCKETS = 512
_GAIN_LEVELS = 4
_FILL_ROUNDS = 16
_NUMBERED_TOGETHER = 10_000
_PRIORITY_COLUMNS = ["level", "bucket"]
_NODE_COLUMNS = ["node", "size", "draw"]

log = logging.getLogger(__name__)


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    links: DataFrame | None = None,
    max_sweeps: int = 6,
) -> DataFrame:
    """Assign each row to a shard. Duplicate texts are linked, as are ids ``a``, ``b`` in ``links``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, a
    contiguous index within the shard in shuffled order. Each shard is within one document's size of
    the mean, so larger groups are split. Null texts are treated as empty. Each duplicate row gets
    its own slot. Ties are broken by a row hash, independent of the partitioning. A very long text
    counts at its full size, even if it alone exceeds a shard's capacity. ``max_sweeps`` only limits
    how far the number of cut links is reduced.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = docs.select(
        "doc_id",
        (F.octet_length(data).cast("long") + 1).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("digest"),
    )
    rows = materialize(
        _number_duplicates(doc_metadata)
        .withColumn("draw", F.xxhash64("doc_id", "digest", "copy"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = _link_duplicate_texts(rows)
    if links is not None:
        nodes = rows.groupBy("doc_id").agg(F.min_by("node", "draw"))
        resolved_links = salted_join(
            links.select("a", "b"), nodes.toDF("a", "node_a"), ["a"]
        )
        resolved_links = salted_join(resolved_links, nodes.toDF("b", "node_b"), ["b"])
        edges = edges.union(resolved_links.select("node_a", "node_b"))
    assignments = _with_bucket(
        balanced_partition(rows.select(*_NODE_COLUMNS), edges, shards, max_sweeps)
    )
    slots = with_prefix_sum(
        assignments, F.lit(1), ["shard"], ["bucket"], "draw", "node"
    )
    return rows.join(
        slots.select("node", "shard", F.col("before").alias("slot")), "node"
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def balanced_partition(
    nodes: DataFrame, links: DataFrame, shards: int, max_sweeps: int = 6
) -> DataFrame:
    """Add a ``shard`` to ``nodes`` (unique ``node``, ``size``, random ``draw``), cutting few links.

    Linked nodes start in random shards. Each sweep proposes moving them to the shard with the most
    neighbours and applies the moves that the quotas allow. Of two neighbours, only one may move to
    the other's shard per sweep, to prevent oscillation. Unlinked nodes then balance the sizes.
    Logs a warning with the number of cut links if it has not converged after ``max_sweeps``.
    """
    (total_size,) = nodes.selectExpr("coalesce(sum(size), 0)").first()
    capacities = [(total_size + shard) // shards for shard in range(shards)]
    both_directions = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = materialize(links.where("a <> b").selectExpr(both_directions))
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    initial_shard = F.pmod(F.hash("draw"), F.lit(shards))
    linked_nodes = materialize(
        nodes.join(degrees, "node").withColumn("shard", initial_shard)
    )
    proposals = materialize(_propose_moves(linked_nodes, edges, sweep=0))
    for sweep in range(1, max_sweeps + 1):
        flows = (
            proposals.groupBy("shard", "wanted")
            .agg(F.sum("size"), F.max("gain"))
            .collect()
        )
        if not any(gain for *_, gain in flows):
            break
        quotas = _compute_move_quotas(
            Counter({(a, b): size for a, b, size, _ in flows}), capacities
        )
        proposals = materialize(
            _propose_moves(materialize(_apply_moves(proposals, quotas)), edges, sweep)
        )
    else:
        totals = proposals.selectExpr(
            "count_if(gain > 0)", "sum(degree - at_home) DIV 2"
        )
        num_unconverged, num_cut_links = totals.first()
        if num_unconverged:
            log.warning(
                "Stopped after %d sweeps with %d links cut", max_sweeps, num_cut_links
            )
    return materialize(_rebalance_shards(nodes, proposals, capacities))


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Number identical rows in a ``copy`` column. Heavily duplicated rows are numbered in chunks."""
    counts = rows.groupBy(*rows.columns).count()
    chunk_start = F.col("first")
    chunk_starts = F.sequence(F.lit(1), "count", F.lit(_NUMBERED_TOGETHER))
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + _NUMBERED_TOGETHER - 1, "count")
    )
    return (
        counts.withColumn("first", F.explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns, chunk_start
        )
        .select(*rows.columns, F.explode(copy_numbers).alias("copy"))
    )


def _link_duplicate_texts(rows: DataFrame) -> DataFrame:
    """Link rows with the same text to one representative, so there is at most one link per row."""
    text_key = ["digest", "text_crc32"]
    groups = rows.groupBy(*text_key).agg(
        F.min_by("node", "draw").alias("b"), F.count("*").alias("n")
    )
    members = rows.select(*text_key, F.col("node").alias("a"))
    return salted_join(members, groups.where("n > 1"), text_key).select("a", "b")


def _with_bucket(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.pmod("draw", F.lit(_NUM_BUCKETS)))


def _propose_moves(linked_nodes: DataFrame, edges: DataFrame, sweep: int) -> DataFrame:
    """Add each node's intra-shard link count (``at_home``), best ``gain`` and ``wanted`` shard.

    ``leader`` is the neighbours' minimum ``draw``, so nodes with the same neighbours share it.
    """
    # Even sweeps move nodes towards higher-degree neighbours. Odd sweeps use a random priority.
    priority = (
        F.col("degree") * int(sweep % 2 == 0) + F.hash("draw", F.lit(sweep)) / 2**32
    )
    ranked = linked_nodes.withColumn("standing", priority)
    neighbours = ranked.selectExpr(
        "node AS other", "shard AS there", "standing AS rival", "draw"
    )
    votes = salted_join(edges, neighbours, ["other"]).groupBy("node", "there")
    votes = votes.agg(
        *map(F.expr, ["count(*) links", "max(rival) rival", "min(draw) leader"])
    )
    options = votes.groupBy("node").agg(
        F.expr("collect_list(struct(links, rival, there)) options"),
        F.expr("min(leader) leader"),
    )
    best = F.array_max("options")
    current = F.get(
        F.filter("options", lambda option: option["there"] == F.col("shard")), 0
    )
    local_links = F.coalesce(current["links"], F.lit(0))
    gain = best["links"] - local_links
    should_move = (gain > 0) & (best["rival"] > F.col("standing"))
    target_shard = F.when(should_move, best["there"]).otherwise(F.col("shard"))
    proposal_columns = {"at_home": local_links, "gain": gain, "wanted": target_shard}
    return (
        ranked.join(options, "node")
        .withColumns(proposal_columns)
        .drop("options", "standing")
    )


def _compute_move_quotas(flows: Counter, capacities: Sequence[int]) -> list[list[int]]:
    """Compute byte quotas per shard pair: an equal swap plus a share of the target's free capacity."""
    shards = range(len(capacities))
    quotas = [[min(flows[a, b], flows[b, a]) for b in shards] for a in shards]
    for b in shards:
        free_capacity = max(0, capacities[b] - sum(flows[b, c] for c in shards))
        pending = [flows[a, b] - quotas[a][b] for a in shards]
        for a in shards:
            quotas[a][b] += min(
                pending[a], free_capacity * pending[a] // max(1, sum(pending))
            )
    return quotas


def _apply_moves(proposals: DataFrame, quotas: list[list[int]]) -> DataFrame:
    """Apply the highest-gain moves first, until each shard pair's quota is exhausted."""
    level = -F.least(F.floor(F.log2(F.col("gain") + 1)), F.lit(_GAIN_LEVELS))
    queue = _with_bucket(proposals).withColumn("level", level)
    cumulative = with_prefix_sum(
        queue, F.col("size"), ["shard", "wanted"], _PRIORITY_COLUMNS, "draw", "node"
    )
    quota = F.array(*map(_bigint_array, quotas))[F.col("shard")][F.col("wanted")]
    shard = F.when(F.col("before") < quota, F.col("wanted")).otherwise(F.col("shard"))
    return cumulative.select(*_NODE_COLUMNS, "degree", shard.alias("shard"))


def _rebalance_shards(
    nodes: DataFrame, linked_nodes: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Keep nodes with intra-shard links in place if they fit, and fill free capacity with the rest.

    Nodes with the same neighbours are assigned together, so an oversized group spans few shards.
    """
    level = -F.least(F.floor(F.log2("at_home")), F.lit(_GAIN_LEVELS))
    queue = _with_bucket(linked_nodes.where("at_home > 0")).withColumn("level", level)
    cumulative = with_prefix_sum(
        queue, F.col("size"), ["shard"], _PRIORITY_COLUMNS, "draw", "node"
    )
    fits = F.col("before") + F.col("size") <= _bigint_array(capacities)[F.col("shard")]
    retained = materialize(cumulative.where(fits).select(*_NODE_COLUMNS, "shard"))
    loads = dict(retained.groupBy("shard").sum("size").collect())
    fill_bounds = _bigint_array(
        accumulate(capacity - loads.get(n, 0) for n, capacity in enumerate(capacities))
    )
    unassigned = nodes.join(retained, "node", "left_anti").join(
        linked_nodes["node", "leader"], "node", "left"
    )
    fill_round = F.pmod(F.hash(F.coalesce("leader", "draw")), F.lit(_FILL_ROUNDS))
    queue = _with_bucket(unassigned).withColumn("level", fill_round)
    fill_offsets = with_prefix_sum(
        queue, F.col("size"), [], _PRIORITY_COLUMNS, "draw", "node"
    )
    midpoint = F.col("before") + F.shiftright("size", 1)
    shard = F.size(F.filter(fill_bounds, lambda bound: bound <= midpoint))
    return retained.union(fill_offsets.select(*_NODE_COLUMNS, shard))


def _bigint_array(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<bigint>")
