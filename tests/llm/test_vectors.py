import itertools
import logging
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terralap.llm import pruned_graph, vector_dedup
from terralap.llm.multi_index import Codebooks, MultiIndex, find_nearest_neighbours
from terralap.llm.vector_dedup import find_near_duplicate_components
from terralap.llm.vectors import l2_normalize
from terralap.session import create_local_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, row_multiset, connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] * 16,
    [-math.inf] + [1.0] * 15,
]


def table(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, topic int"
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def recall_of(result_rows, vectors, k):
    """Validate scores and ranking, and return recall@k against the exact nearest neighbours."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_rows, key=lambda row: row.rank):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [row.score for row in rows] == pytest.approx(scores[ids], abs=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(rows_by_query))


def test_search_achieves_tuned_recall_with_many_shards_and_skewed_cell(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 16)) * rng.uniform(0.5, 2, (4500, 1))
    vectors[::3] = vectors[0]
    index = MultiIndex.build(
        table(spark, [(n, v.tolist(), 0) for n, v in enumerate(vectors)])
    )
    queries_df = index.entries.where("vec_id % 20 = 0")
    num_candidates, measured_recall = index.tune(queries_df, 10, 0.95)
    result_rows = index.search(
        queries_df, 10, num_candidates, shard_numbers=16 * 500
    ).collect()
    assert len(result_rows) == 10 * 225 and num_candidates < len(vectors) / 2
    assert (
        recall_of(result_rows, vectors, 10) == pytest.approx(measured_recall, abs=0.03)
        and measured_recall > 0.9
    )


def test_small_input_returns_all_valid_neighbours_and_breaks_ties_by_lowest_id(spark):
    ones, twos = [1.0] * 16, [2.0] * 16
    rows = [
        (0, ones, 0),
        (9, twos, 0),
        (4, twos, None),
        (4, twos, 0),
        (None, twos, 0),
        (5, [9.0], 0),
    ]
    rows += [(20 * n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, 1)]
    neighbours_df = find_nearest_neighbours(
        table(spark, rows), F.col("vec_id") % 20 == 0
    )
    assert sorted(row_multiset(neighbours_df)) == [
        (0, 1, 4, 32.0),
        (0, 2, 4, 32.0),
        (0, 3, 9, 32.0),
    ]


def test_search_supports_mixed_embedding_dimensions(spark):
    rows = [(n, [1.0, n], 0) for n in range(4)] + [
        (20 + n, [1.0, 1.0, n], 0) for n in range(3)
    ]
    neighbours_df = find_nearest_neighbours(
        table(spark, rows), F.col("vec_id") % 20 == 0, k=2
    )
    assert sorted(row_multiset(neighbours_df)) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (20, 1, 21, 2),
        (20, 2, 22, 2),
    ]


def test_tune_increases_candidates_until_target_recall_is_met(spark, monkeypatch):
    index = MultiIndex.build(table(spark, [(n, [1.0, n], 0) for n in range(40)]))
    required_candidates = itertools.cycle([[1], [500]])
    monkeypatch.setattr(MultiIndex, "_needs", lambda *_: next(required_candidates))
    num_candidates, measured_recall = index.tune(index.entries, 1, 0.95)
    assert 500 <= num_candidates <= 550 and measured_recall == 1


@pytest.mark.parametrize("candidates", [1, 300, 20_000, 10**6])
def test_heap_traversal_stops_shortly_after_full_sort_cutoff(candidates):
    rng = np.random.default_rng(0)
    codebooks = Codebooks(*rng.normal(size=(2, 100, 8)))
    query = rng.normal(size=16)
    cell_sizes = rng.integers(0, 9, 100**2)
    distances = np.add.outer(*codebooks.distances(query)).ravel()
    num_selected = cell_sizes[
        distances <= codebooks.reach(query, cell_sizes, candidates)
    ].sum()
    assert min(candidates, cell_sizes.sum()) <= num_selected <= 1.07 * candidates + 8


@pytest.mark.parametrize("kind", ["float", "double"])
def test_exhaustive_search_is_exact_when_scores_differ_only_by_rounding(spark, kind):
    rng = np.random.default_rng(1)
    shuffled = rng.permuted(np.tile(np.logspace(-12, 0, 16), (300, 1)), axis=1)
    vectors = np.vstack([np.full((40, 16), 1 / 30), shuffled, shuffled[:60]])
    vectors = vectors.astype(np.float32 if kind == "float" else np.float64).astype(
        np.float64
    )
    df = table(spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)])
    index = MultiIndex.build(
        df.withColumn("embedding", df.embedding.cast(f"array<{kind}>"))
    )
    neighbours_df = index.search(index.entries.where("vec_id < 70"), 5, len(vectors))
    expected = []
    for query_id in range(70):
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert dict(index.entries.dtypes)["embedding"] == f"array<{kind}>"
    assert sorted(row_multiset(neighbours_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_nearest_neighbours(table(spark, []), F.lit(True)).count() == 0
    assert find_near_duplicate_components(table(spark, [])).count() == 0


def test_near_duplicates_match_brute_force_when_dense_cluster_exceeds_shard_size(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16))
    vectors[:300] = vectors[0] + rng.normal(size=(300, 16)) * 0.08
    vectors[300:360] = vectors[360:420] * 3 + rng.normal(size=(60, 16)) * 0.2
    vectors[420:440] = vectors[420] * np.repeat([1, 2, 1e200, 1e-200], 5)[:, None]
    topics = [None if n % 50 == 7 else int(n % 5 == 0) for n in range(900)]
    rows = [
        (n, vector.tolist(), topic)
        for n, (vector, topic) in enumerate(zip(vectors, topics))
    ]
    edge_case_vectors = [*INVALID_VECTORS, *INVALID_VECTORS, [1.0, 0.0], [1.0, 0.01]]
    rows += [(900 + n, vector, 0) for n, vector in enumerate(edge_case_vectors)]
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T

    def is_near_duplicate(a, b):
        if max(a, b) >= 900:
            return min(a, b) == len(rows) - 2
        return (
            topics[a] is not None
            and topics[a] == topics[b]
            and similarities[a, b] >= 0.98
        )

    components_df = find_near_duplicate_components(
        table(spark, rows), within="topic", shard_rows=200
    )
    expected = connected_components(range(len(rows)), is_near_duplicate)
    assert row_multiset(components_df, "vec_id", "component_id", "n_links") == expected
    assert components_df.where("kept <> (vec_id = component_id)").count() == 0


def test_failed_recall_audit_retries_with_higher_graph_degree(
    spark, monkeypatch, caplog
):
    original_search = vector_dedup._search

    def search_with_empty_first_attempt(nodes, shards, degree, radius):
        return original_search(nodes, shards, degree, radius).where(F.lit(degree > 16))

    monkeypatch.setattr(vector_dedup, "_search", search_with_empty_first_attempt)
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.1], 0),
        (2, [1.0, 0.1], 0),
        (None, [1.0, 0.0], 0),
    ]
    with caplog.at_level(logging.INFO, "terralap"):
        actual = row_multiset(find_near_duplicate_components(table(spark, rows)))
    assert actual == {(1, 3, 1, True): 1, (2, 3, 1, False): 2, (None, 3, 1, False): 1}
    assert "0.000 with 16" in caplog.text and "1.000 with 32" in caplog.text


def test_expands_audit_sample_until_edges_are_found_and_falls_back_to_exact_search(
    spark, monkeypatch
):
    replicated_row_counts = []

    def return_no_candidates(nodes, shards, degree, radius):
        replicated_row_counts.append(shards.count())
        return create_local_dataframe(spark, [], vector_dedup.CANDIDATES_SCHEMA)

    monkeypatch.setattr(vector_dedup, "_search", return_no_candidates)
    vectors = np.random.default_rng(0).normal(size=(600, 16))
    vectors[1] = vectors[0] + 0.01
    df = table(spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)])
    duplicates_df = find_near_duplicate_components(
        df, shard_rows=590, audit_rows=5
    ).where("n_links > 0")
    assert sorted(row_multiset(duplicates_df)) == [(0, 1, 0, True), (1, 1, 0, False)]
    assert (
        replicated_row_counts[0] < replicated_row_counts[1] < replicated_row_counts[2]
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.array([0.0, 0.3, 0.4, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[2, 3, 1, 0, -1]]), 4, 0.0
    )
    assert neighbours.tolist() == [[1, 3, -1, -1]]
