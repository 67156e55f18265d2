"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a few digits of its signature. Sorted by label, a tree is a trie in
which every prefix is a contiguous range. A set is first compared with the sets that share its full
label, then with shorter prefixes until its probability of missing a link is within the target. Sets
without matches stop early; those with many search further, since they have more links to miss.
Subtrees are partitioned by the shortest searchable prefix, and large subtrees are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap.llm.arrays import (
    parent_indices,
    ranges,
    run_offsets,
    mix64,
    slice_by_size,
    unpack,
    rebatch_by_key,
)
from terralap.llm.frames import materialize
from terralap.llm.linking import (
    BOTH,
    CANDIDATES_SCHEMA,
    MAX_PAIRS_PER_NODE,
    Tiler,
    to_candidate_batch,
    into_tiles,
)
from terralap.operators.groups import salted_join
from terralap.session import get_shuffle_partitions

_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class LSHForest:
    """Finds each pair with similarity >= ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 6
    block_rows: int = 2048

    def miss_chance(self, prefix_len: int) -> float:
        """Return the probability that all trees miss a pair at the threshold for ``prefix_len``."""
        return (1 - self.threshold**prefix_len) ** self.trees

    @property
    def allowance(self) -> float:
        """The false-negative budget of the trie search. The signature filter has an equal one."""
        return (1 - self.recall) / 2

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length searched: one less than a set with a single link requires."""
        valid_lengths = [
            n for n in range(1, self.depth + 1) if self.miss_chance(n) <= self.allowance
        ]
        if not valid_lengths:
            raise ValueError(
                f"{self.trees} trees are too few for this threshold and recall"
            )
        return max(1, valid_lengths[-1] - 1)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature digits for a pair to be worth verifying."""
        n, p = self.trees * self.depth, self.threshold
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.allowance))

    def sign(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute MinHash signatures for non-empty sets of hashes.

        Returns the one-byte digits, and a second byte for each digit in a tree's shortest prefix.
        The second bytes prevent accidental collisions between unrelated sets on that prefix.
        """
        multipliers = mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64))
        multipliers = multipliers.astype(np.uint32) | 1
        hashes = hashes.astype(np.uint32)
        min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint64)
        for set_slice in slice_by_size(np.diff(offsets), 2 * _CHUNK_SIZE):
            base = offsets[set_slice.start]
            chunk = hashes[base : offsets[set_slice.stop]]
            starts = offsets[set_slice] - base
            for row, multiplier in enumerate(multipliers):
                min_hashes[row, set_slice] = np.minimum.reduceat(
                    chunk * multiplier, starts
                )
        mixed = mix64(min_hashes.T)
        in_prefix = np.arange(len(multipliers)) % self.depth < self.shortest_prefix
        return mixed.astype(np.uint8), (mixed[:, in_prefix] >> np.uint64(8)).astype(
            np.uint8
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find candidate pairs among a partition's leaves, which must be sorted by tile."""
        for batch in rebatch_by_key(batches, "tile"):
            offsets = run_offsets(batch["tile"].to_numpy())
            for tile_slice in slice_by_size(np.diff(offsets) ** 2, 1 << 20):
                yield self._ascend(
                    batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
                )

    def _ascend(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Sort a batch of subtrees and search them bottom-up from all leaves at once."""
        num_leaves = len(leaves)
        min_agreement = self.least_agreement
        indices, digits = np.arange(num_leaves), unpack(leaves["digits"])[0].reshape(
            num_leaves, -1
        )
        labels = digits.reshape(num_leaves, self.trees, self.depth)[
            indices, leaves["tree"].to_numpy()
        ]
        order = np.lexsort([*labels.T[::-1], leaves["tile"].to_numpy()])
        tile, node, side = (
            leaves[name].to_numpy()[order] for name in ("tile", "node", "side")
        )
        digits, labels = digits[order], labels[order]

        def filter_similar(pairs: np.ndarray) -> np.ndarray:
            is_equal = digits[pairs[0]] == digits[pairs[1]]
            return pairs[:, is_equal.sum(axis=1, dtype=np.uint16) >= min_agreement]

        # If many leaves match their tile's middle leaf (the hub), link them to it
        # instead of comparing them pairwise.
        offsets = run_offsets(tile)
        hubs = np.repeat((offsets[:-1] + offsets[1:]) // 2, np.diff(offsets))
        hub_pairs = filter_similar(np.stack([indices, hubs])[:, indices != hubs])
        hub_degree = np.bincount(hub_pairs[1], minlength=num_leaves)[hubs]
        candidates = [hub_pairs[:, hub_degree[hub_pairs[0]] > MAX_PAIRS_PER_NODE]]
        match_counts = np.where(hub_degree > MAX_PAIRS_PER_NODE, hub_degree, 0)
        is_active = ~np.isin(indices, candidates[0])

        prev_start, prev_end = indices, indices + 1
        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            offsets = run_offsets(tile, *labels.T[:prefix_len])
            start, end = (
                np.repeat(bound, np.diff(offsets))
                for bound in (offsets[:-1], offsets[1:])
            )
            for starts, lengths in (
                (start, prev_start - start),
                (prev_end, end - prev_end),
            ):
                lengths = lengths * is_active
                for chunk in slice_by_size(lengths, _CHUNK_SIZE):
                    a = chunk.start + parent_indices(lengths[chunk])
                    b = ranges(starts[chunk], lengths[chunk])
                    is_new = ((a < b) | ~is_active[b]) & (side[a] | side[b] == BOTH)
                    candidates.append(
                        filter_similar(np.stack([a, b])[:, is_new]).astype(np.int32)
                    )
                    match_counts += np.bincount(
                        candidates[-1].ravel(), minlength=num_leaves
                    )
            # One tree finds only some of a leaf's matches, so scale up and allow for one unseen.
            estimated_matches = 1 + match_counts / self.threshold**prefix_len
            is_active &= (
                estimated_matches * self.miss_chance(prefix_len) > self.allowance
            )
            prev_start, prev_end = start, end
        return to_candidate_batch(node, *np.hstack(candidates))


def assign_subtrees(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Assign each ``node`` a ``subtree`` per ``tree`` from its ``digits`` and ``second_bytes``."""
    tree = F.col("tree")
    prefix_len = forest.shortest_prefix
    prefix_hash = F.xxhash64(
        tree,
        F.substring("digits", tree * forest.depth + 1, prefix_len),
        F.substring("second_bytes", tree * prefix_len + 1, prefix_len),
    )
    exploded = nodes.withColumn("tree", F.explode(F.lit(list(range(forest.trees)))))
    return exploded.select("node", "tree", prefix_hash.alias("subtree"))


def find_shared_subtrees(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Materialize the leaf ``count`` of each ``subtree`` with more than one leaf."""
    return materialize(
        assign_subtrees(nodes, forest).groupBy("subtree").count().where("count > 1")
    )


def find_candidates(
    nodes: DataFrame, forest: LSHForest, subtrees: DataFrame, tiler: Tiler = into_tiles
) -> DataFrame:
    """Find candidate links for each ``node`` within the subtrees from ``find_shared_subtrees``."""
    block_counts = subtrees.select(
        "subtree", F.ceil(F.col("count") / forest.block_rows).alias("blocks")
    )
    assignments = salted_join(assign_subtrees(nodes, forest), block_counts, ["subtree"])
    members = assignments.join(nodes["node", "digits"], "node")
    # Sort deterministically so that a retried task picks the same spanning trees.
    return (
        tiler(members, "subtree")
        .select(
            F.xxhash64("subtree", "tile").alias("tile"),
            "node",
            "tree",
            "side",
            "digits",
        )
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(forest.search, CANDIDATES_SCHEMA)
    )
