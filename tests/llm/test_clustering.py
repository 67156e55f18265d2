"""Tests that k-means with distance-bound pruning matches an integer-only Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terralap.llm.clustering import as_long, assign_vectors, cluster_vectors
from terralap.llm.queries import read_table, vector_clusters
from terralap.llm.simplex import Simplex, distance_bounds
from terralap.session import create_local_dataframe
from tests.llm.corpora import row_multiset


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows, partitions=3):
    vectors = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("cluster", "distance", "point", "apex", "draw")
    }
    return vectors.repartition(partitions).withColumns(conflicting_columns)


def reference_lloyd(rows, dimensions, clusters=8, steps=10):
    """Run Lloyd's algorithm and return the (ID, cluster, squared distance) rows and centroids."""
    valid_points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and None not in vector
        and np.isfinite(vector).all()
    ]
    hash_ordered = sorted(
        (sha256(f"3:{'' if vec_id is None else vec_id}"), point)
        for vec_id, point in valid_points
    )
    centroids = [point for _, point in hash_ordered[:clusters]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(steps):
        members = [[] for _ in centroids]
        for _, point in valid_points:
            members[find_nearest_centroid(point)[0]].append(point)
        means = [
            [sum(coords) // len(points) for coords in zip(*points)]
            for points in members
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in valid_points
    ], centroids


def assert_equals_lloyd(spark, rows, dimensions, **options):
    members, centroids = reference_lloyd(rows, dimensions, **options)
    result = cluster_vectors(table(spark, rows), dimensions, **options)
    assert row_multiset(result.members) == Counter(
        (vec_id, k, as_long(distance)) for vec_id, k, distance in members
    )
    for cluster_id, (centroid, size, inertia) in enumerate(result.clusters):
        distances = [
            distance for _, cluster, distance in members if cluster == cluster_id
        ]
        assert (centroid, size, inertia) == (
            centroids[cluster_id],
            len(distances),
            sum(distances),
        )
    assert len(result.clusters) == len(centroids)
    return result


def test_bounds_prune_most_centroids_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 48))[np.arange(500) % 12] + rng.normal(
        0, 0.1, (500, 48)
    )
    result = assert_equals_lloyd(
        spark, list(enumerate(vectors.tolist())), 48, clusters=12, steps=4
    )
    assert result.compared < 0.3


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    lattice = [(n, [n % 5 / 1024, -(n // 5 % 5) / 1024]) for n in range(75)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    edge_cases = [
        (None, [0.0, 0.0]),
        (None, [-0.0001, 0.002]),
        (7, [0.001, 0.001]),
        *[lattice[3]] * 40,
    ]
    assert_equals_lloyd(
        spark, [*lattice, *edge_cases, *enumerate(invalid_vectors, 100)], 2
    )


def test_large_components_are_compared_exactly(spark):
    large_vectors = [
        [3e38, 1.0],
        [3e38, 2.0],
        [-1e200, 5.0],
        [2.0**21, 0.0],
        [2.0**19, -(2.0**19)],
    ]
    rows = list(enumerate([*large_vectors, *[[n / 7, n % 3 / 1.0] for n in range(20)]]))
    assert_equals_lloyd(spark, rows, 2, clusters=4, steps=4)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5]), (2, [0.5]), (3, [1.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_equals_lloyd(spark, rows, 1)


def test_warm_start_resumes_from_previous_centroids(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(200, 6)).tolist()))
    initial_fit = cluster_vectors(table(spark, rows), 6, clusters=5, steps=2)
    resumed_fit = cluster_vectors(
        table(spark, rows), 6, steps=2, start=initial_fit.centroids
    )
    members, centroids = reference_lloyd(rows, 6, clusters=5, steps=4)
    assert initial_fit.centroids != resumed_fit.centroids == centroids
    assert row_multiset(resumed_fit.members) == Counter(members)


def test_streaming_assignment_matches_batch_fit(spark, tmp_path):
    vectors = [[n % 7 / 8, n % 5 / 8, 0.0] for n in range(70)]
    edge_cases = [[3e38, 0.0, 1.0], None, [1.0], [math.nan] * 3]
    rows = [*enumerate(vectors + edge_cases), (None, [0.0] * 3)]
    members, centroids = reference_lloyd(rows, 3, clusters=20, steps=3)
    batch_df = table(spark, rows)
    batch_df.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/in")
    writer = assign_vectors(stream_df, centroids, pivots=2).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log")
    assert query.awaitTermination(120)
    expected = Counter(
        (vec_id, k, as_long(distance)) for vec_id, k, distance in members
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out")) == expected
    assert row_multiset(assign_vectors(batch_df, centroids)) == expected
    assert assign_vectors(table(spark, []), centroids).count() == 0


@pytest.mark.parametrize("centroids", [[], [[]], [[1, 2], [3]]])
def test_rejects_empty_or_ragged_centroids(spark, centroids):
    with pytest.raises(ValueError, match="must be centroids"):
        assign_vectors(table(spark, []), centroids)


@pytest.mark.parametrize("rank", [1, 5, 64])
def test_distance_bounds_hold_and_are_tight_in_pivot_subspace(rank):
    rng = np.random.default_rng(rank)
    points = (
        rng.integers(-500, 500, (300, rank)) @ rng.integers(-9, 9, (rank, 64)) + 10**6
    )
    simplex = Simplex.fit(points[:100], 16)
    apexes = simplex.apexes(points)
    lower, upper = distance_bounds(apexes, apexes)
    exact = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert len(simplex.pivots) == min(rank + 1, 16)
    assert rank == 64 or (upper - lower).max() < exact.max() / 100


def test_vector_clusters_query_matches_lloyd(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = read_table(spark, data_dir, "embeddings")["vec_id", "embedding"].collect()
    members, centroids = reference_lloyd(rows, 64)
    inertias = [
        sum(d for _, k, d in members if k == cluster_id) for cluster_id in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result = vector_clusters(spark, data_dir)
    assert [
        dtype for _, dtype in result.dtypes
    ] == "bigint int bigint bigint bigint string".split()
    assert row_multiset(result) == Counter(
        (vec_id, k, distance, inertias[k], sum(inertias), digests[k])
        for vec_id, k, distance in members
    )


def test_vector_clusters_query_handles_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_clusters(spark, str(tmp_path)).collect() == []
