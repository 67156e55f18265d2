"""Approximate maximum inner product search with an inverted multi-index.

Each half of a vector is quantised by its own codebook, and the pair of centroids is its *cell*
(Babenko and Lempitsky, 2012). A query pops chunks of cells from a heap, ordered by the sum of its
two distances, until they hold enough candidates. The last sum is its *search radius* (the ``reach``
column), and all entries within it are reranked exactly. Entries are partitioned in cell order into
shards of equal size, so a skewed cell is split across shards. A query is routed only to the shards
that hold its cells, and hot shards are replicated so that each task gets a bounded block of
queries.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terralap.llm import arrays
from terralap.llm.frames import sample_rows, materialize
from terralap.llm.vectors import as_matrix, is_usable, k_means, nearest_centres
from terralap.operators.groups import salted_join, union_all
from terralap.session import get_shuffle_partitions

_LOG = logging.getLogger(__name__)

_CELL_ENTRIES = 16
# Limits the table of cell sizes, which is broadcast to every task, to 8 MB.
_MAX_CENTROIDS = 1024
_SHARD_NUMBERS = 1 << 20
_BLOCK_QUERIES = 4096
_SCORING_BATCH_SIZE = 32
_MIN_CANDIDATES_PER_RESULT = 20
# The traversal pops about this many chunks per row of cells, and overshoots by less than one chunk.
_RUNS_PER_ROW = 16
# The measured recall may fall short of its target by this much, since it comes from a sample.
_RECALL_TOLERANCE = 0.03
_RESULT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, cell int, score double"


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Find the approximate nearest neighbours of the rows whose ``vec_id`` satisfies ``is_query``.

    Searches all of ``embeddings`` (``vec_id``, ``embedding``). Returns ``query_id``, the 1-based
    ``rank``, ``vec_id`` and the exact inner product ``score`` of up to ``k`` neighbours per query,
    excluding the query's own row. Ties go to the smaller id.

    Rows are ignored if their id is null, or their vector is null, zero, non-finite or contains a
    null. Vectors of different dimensions have no inner product, so each dimension is searched
    separately. Rows with duplicate ids are separate queries and candidates.
    """
    dim_col = F.size("embedding")

    def search_dimension(dim: int) -> DataFrame:
        index = MultiIndex.build(embeddings.where(dim_col == dim))
        queries = index.entries.where(is_query)
        return index.search(queries, k, index.tune(queries, k, recall)[0])

    valid_queries = embeddings["vec_id", "embedding"].where(
        is_query & is_usable("embedding")
    )
    dims = sorted(dim for (dim,) in valid_queries.select(dim_col).distinct().collect())
    return union_all(list(map(search_dimension, dims or [1])))


@dataclass(frozen=True)
class Codebooks:
    """The centroids of the first and the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise both halves of each vector and return its cell id."""
        left, right = np.split(vectors, [self.first.shape[1]], axis=1)
        rows = nearest_centres(left, self.first)
        columns = nearest_centres(right, self.second)
        return (rows * len(self.second) + columns).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negated inner products) from each query half to its centroids."""
        left, right = np.split(-query, [self.first.shape[1]])
        return self.first @ left, self.second @ right

    def reach(
        self, query: np.ndarray, cell_sizes: np.ndarray, num_candidates: int
    ) -> float:
        """Return a search radius that covers at least ``num_candidates`` entries, or infinity.

        Cells are traversed nearest first. For each visited row of cells, the heap holds the largest
        distance in that row's next chunk.
        """
        row_dists, col_dists = self.distances(query)
        rows = np.argsort(row_dists)
        cols = np.argsort(col_dists)
        chunk_size = 1 + int(
            len(cols) * min(num_candidates / cell_sizes.sum(), 1) / _RUNS_PER_ROW
        )
        starts = np.arange(0, len(cols), chunk_size)
        base_dists = row_dists[rows].tolist()
        chunk_dists = np.maximum.reduceat(col_dists[cols], starts).tolist()
        heap = [(base_dists[0] + chunk_dists[0], 0, 0)]
        chunk_counts = {}
        size_grid = cell_sizes.reshape(len(rows), -1)
        while heap:
            distance, i, j = heapq.heappop(heap)
            if j == 0:
                chunk_counts[i] = np.add.reduceat(
                    size_grid[rows[i], cols], starts
                ).tolist()
            if (num_candidates := num_candidates - chunk_counts[i][j]) <= 0:
                # Allow for floating-point rounding differences between machines.
                return distance + 1e-12 * (
                    np.abs(row_dists).max() + np.abs(col_dists).max()
                )
            if j + 1 < len(chunk_dists):
                heapq.heappush(heap, (base_dists[i] + chunk_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(base_dists):
                heapq.heappush(heap, (base_dists[i + 1] + chunk_dists[0], i + 1, 0))
        return math.inf


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``row``, ``vec_id``, ``embedding``, ``cell``) and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, embeddings: DataFrame, training_rows: int = 20_000) -> MultiIndex:
        """Fit the codebooks on up to ``training_rows`` vectors, and index every valid row."""
        valid_df = embeddings.where(
            is_usable("embedding") & F.col("vec_id").isNotNull()
        )
        (dim, num_rows), *other_dims = valid_df.groupBy(
            F.size("embedding")
        ).count().head(2) or [(1, 0)]
        if other_dims:
            raise ValueError("An index holds vectors of one length")
        # Upcast floats to doubles only inside the tasks, which halves storage and shuffle size.
        ((_, input_type),) = embeddings.select("embedding").dtypes
        storage_type = input_type if input_type == "array<float>" else "array<double>"
        typed_df = valid_df.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"cast(embedding AS {storage_type}) AS embedding",
        )
        sample = sample_rows(
            typed_df, num_rows, training_rows, F.xxhash64(*typed_df.columns)
        ).toArrow()
        vectors = as_matrix(sample["embedding"]) if len(sample) else np.zeros((1, dim))
        num_centroids = min(
            _MAX_CENTROIDS, math.ceil(math.sqrt(1 + num_rows / _CELL_ENTRIES))
        )
        codebooks = Codebooks(
            *(
                k_means(half, num_centroids)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                cells = codebooks.cells_of(as_matrix(batch["embedding"]))
                yield batch.append_column("cell", pa.array(cells))

        quantised_df = typed_df.mapInArrow(
            quantise, f"vec_id bigint, embedding {storage_type}, cell int"
        )
        entries = materialize(
            quantised_df.withColumn("row", F.monotonically_increasing_id())
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes)

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 400
    ) -> tuple[int, float]:
        """Return the candidate count needed for the target ``recall``, and its measured recall.

        Ground truth for up to ``sample_size`` queries is computed by brute force over all entries.
        Half of them calibrate the count and the other half validate it. The count is increased
        until the validation recall is within tolerance of the target.
        """
        queries_df = _prepare_queries(queries)
        sample = sample_rows(
            queries_df, queries_df.count(), sample_size, F.xxhash64("query_id")
        ).toArrow()

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches if len(sample) else ()):
                all_candidates = repeat(np.arange(len(batch)), len(sample))
                yield from _rerank(
                    sample, pa.table(batch), all_candidates, k
                ).to_batches()

        ground_truth_df = _best(
            self.entries.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
        )
        cells_by_query = dict(
            ground_truth_df.groupBy("query").agg(F.collect_list("cell")).collect()
        )
        required_counts = [
            self._needs(q["embedding"], cells_by_query.get(q["query"], []))
            for q in sample.to_pylist()
        ]
        calibration, validation = (
            np.concatenate([[0], *required_counts[half::2]]) for half in (0, 1)
        )
        num_candidates = max(
            _MIN_CANDIDATES_PER_RESULT * k, math.ceil(np.quantile(calibration, recall))
        )
        while True:
            measured_recall = 1 - float(np.sum(validation > num_candidates)) / max(
                1, len(validation) - 1
            )
            if measured_recall >= recall - _RECALL_TOLERANCE:
                break
            num_candidates = math.ceil(1.1 * num_candidates)
        _LOG.info(
            "Recall is %.3f with %d candidates per query",
            measured_recall,
            num_candidates,
        )
        return num_candidates, measured_recall

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_candidates: int,
        shard_numbers: int = _SHARD_NUMBERS,
    ) -> DataFrame:
        """Rerank at least ``num_candidates`` entries per query and return the top ``k``.

        ``queries`` has ``vec_id`` and ``embedding``. A query taken from ``entries`` also has a
        ``row``, which excludes its own entry from its results.
        """
        spark = self.entries.sparkSession
        codebooks = self.codebooks
        rows_per_shard = max(
            1, shard_numbers // (codebooks.first.shape[1] + codebooks.second.shape[1])
        )
        offsets_bc = spark.sparkContext.broadcast(
            arrays.lengths_to_offsets(self.cell_sizes)
        )

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch["cell"].to_numpy()
                row_ids = batch["row"].to_numpy()
                starts = offsets_bc.value[cells]
                ends = offsets_bc.value[cells + 1]
                row_hashes = arrays.mix64(row_ids.view(np.uint64)).view(np.int64)
                positions = starts + row_hashes % (ends - starts)
                yield batch.append_column(
                    "shard", pa.array(positions // rows_per_shard)
                )

        probes_df = materialize(
            _prepare_queries(queries)
            .repartition(get_shuffle_partitions(spark), "query")
            .mapInArrow(
                lambda batches: _route_queries(
                    batches, codebooks, offsets_bc.value, num_candidates, rows_per_shard
                ),
                "query long, query_id long, embedding array<double>, shard long, reach double",
            )
        )
        block_counts = probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / _BLOCK_QUERIES).alias("blocks")
        )
        salted_queries = salted_join(probes_df, block_counts, ["shard"]).selectExpr(
            "*", "pmod(xxhash64(query), blocks) AS block"
        )
        sharded_entries = self.entries.mapInArrow(
            assign_shards, f"{self.entries.schema.toDDL()}, shard bigint"
        )
        replicated_entries = sharded_entries.join(
            block_counts.toDF("shard", "copies"), "shard"
        ).selectExpr("*", "explode(sequence(0, copies - 1)) AS block")
        results_df = (
            salted_queries.groupBy("shard", "block")
            .cogroup(replicated_entries.groupBy("shard", "block"))
            .applyInArrow(
                lambda query_block, entries: _search_shard(
                    query_block, entries, codebooks, k
                ),
                _RESULT_SCHEMA,
            )
        )
        return _best(results_df, k).select("query_id", "rank", "vec_id", "score")

    def _needs(self, query: list[float], cells: list[int]) -> list[int]:
        """For each of ``cells``, return the candidate count that guarantees the query probes it."""
        distances = np.add.outer(*self.codebooks.distances(np.array(query))).ravel()
        bins = np.sort(distances[cells]).searchsorted(distances, "right")
        return (
            1 + np.bincount(bins, self.cell_sizes, len(cells) + 1).cumsum()[:-1]
        ).tolist()


def _prepare_queries(queries: DataFrame) -> DataFrame:
    if "row" not in queries.columns:
        queries = materialize(
            queries.withColumn("row", -1 - F.monotonically_increasing_id())
        )
    return queries.where(is_usable("embedding")).selectExpr(
        "row AS query",
        "bigint(vec_id) AS query_id",
        "cast(embedding AS array<double>) embedding",
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    cell_offsets: np.ndarray,
    num_candidates: int,
    rows_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each query, with its search radius, once per shard that holds any of its cells."""
    cell_sizes = np.diff(cell_offsets)
    nonempty_cells = np.flatnonzero(cell_sizes)
    shard_starts = np.arange(0, cell_offsets[-1], rows_per_shard)
    # Each shard covers the non-empty cells from ``cell_starts`` up to ``cell_ends`` (exclusive).
    cell_starts = cell_offsets[nonempty_cells].searchsorted(shard_starts, "right") - 1
    cell_ends = cell_offsets[nonempty_cells].searchsorted(shard_starts + rows_per_shard)

    def build_probes(query: pa.RecordBatch) -> pa.RecordBatch:
        vector = as_matrix(query["embedding"])[0]
        radius = (
            codebooks.reach(vector, cell_sizes, num_candidates)
            if len(nonempty_cells)
            else math.inf
        )
        cumulative_hits = arrays.lengths_to_offsets(
            _within_search_radius(codebooks, vector, radius, nonempty_cells)
        )
        shards = np.flatnonzero(
            cumulative_hits[cell_ends] > cumulative_hits[cell_starts]
        )
        probes = query.take(np.zeros(len(shards), int)).append_column(
            "shard", pa.array(shards)
        )
        return probes.append_column("reach", pa.array(np.full(len(shards), radius)))

    for batch in batches:
        for chunk in arrays.slice_by_size(np.ones(len(batch), int), 64):
            yield pa.concat_batches(
                [build_probes(batch[i : i + 1]) for i in range(len(batch))[chunk]]
            )


def _within_search_radius(
    codebooks: Codebooks, query: np.ndarray, radius: float, cells: np.ndarray
) -> np.ndarray:
    row_dists, col_dists = codebooks.distances(query)
    rows = cells // len(col_dists)
    return ~(row_dists[rows] + col_dists[cells - rows * len(col_dists)] > radius)


def _search_shard(
    queries: pa.Table, entries: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    cells = entries["cell"].to_numpy().astype(np.int64)

    def find_candidates(query: pa.ListScalar, radius: pa.DoubleScalar) -> np.ndarray:
        return np.flatnonzero(
            _within_search_radius(
                codebooks, query.values.to_numpy(), radius.as_py(), cells
            )
        )

    return _rerank(
        queries,
        entries,
        map(find_candidates, queries["embedding"], queries["reach"]),
        k,
    )


def _rerank(
    queries: pa.Table, entries: pa.Table, candidate_lists: Iterator, k: int
) -> pa.Table:
    """Score each query's candidates exactly, and keep the top ``k``."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(entries):
        query_vectors = as_matrix(queries["embedding"])
        vectors = as_matrix(entries["embedding"])
        vec_ids = entries["vec_id"].to_numpy()
        row_ids = entries["row"].to_numpy()
        query_row_ids = queries["query"].to_numpy()
        for i, shortlist in enumerate(
            _shortlist_candidates(query_vectors, vectors, candidate_lists, k + 1)
        ):
            entry_indices = shortlist[row_ids[shortlist] != query_row_ids[i]]
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[entry_indices], query_vectors[i])
            top_k = np.lexsort([vec_ids[entry_indices], -scores])[:k]
            results.append(
                (np.full(len(top_k), i), entry_indices[top_k], scores[top_k])
            )
    query_indices, entry_indices, scores = map(np.concatenate, zip(*results))
    query_columns = {
        name: queries[name].take(query_indices) for name in ("query", "query_id")
    }
    entry_columns = {
        name: entries[name].take(entry_indices) for name in ("vec_id", "cell")
    }
    return pa.table({**query_columns, **entry_columns, "score": scores})


def _shortlist_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    candidate_lists: Iterator[np.ndarray],
    k: int,
) -> Iterator[np.ndarray]:
    """Filter each query's candidates to those that may be in its top ``k``.

    Each batch of queries shares one matrix product. Candidates within its rounding error of the
    k-th best score are kept, so no tie is lost.
    """
    finfo = np.finfo(np.float64)
    dim = vectors.shape[1]
    error_bound = 4 * dim * (finfo.eps * np.abs(vectors).max() + finfo.tiny)
    for start in range(0, len(queries), _SCORING_BATCH_SIZE):
        batch = queries[start : start + _SCORING_BATCH_SIZE]
        batch_candidates = list(islice(candidate_lists, len(batch)))
        is_used = np.zeros(len(vectors), bool)
        is_used[np.concatenate(batch_candidates)] = True
        products = batch @ vectors[is_used].T
        column_indices = np.cumsum(is_used) - 1
        margins = error_bound * np.abs(batch).sum(axis=1) + finfo.tiny
        for candidates, row, margin in zip(batch_candidates, products, margins):
            scores = row[column_indices[candidates]]
            kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            yield candidates[~(scores < kth_score - margin)]


def _best(results_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return results_df.withColumn("rank", rank).where(F.col("rank") <= k)
