"""Test each job against a brute-force reference on edge-case, empty and realistic-size datasets."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pytest

from terralap.cli import discover_table_jobs
from terralap.session import SMALL_INPUT_SETTING
from tests.support import small_map
from tests.support.brute_force import BruteForce, group_by, filter_valid
from tests.support.compare import (
    assert_same_rows,
    schema_string,
    executed_plans,
    expected_schema,
    collect_rows,
)

JOBS = discover_table_jobs()


class JobResult(NamedTuple):
    rows: list[tuple]
    columns: str
    plans: list[str]


@pytest.fixture(scope="module", params=["small", "empty", "sf0.01"])
def folder(request, tmp_path_factory):
    if request.param == "empty":
        return small_map.write(tmp_path_factory.mktemp("empty"), {})
    if request.param == "small":
        return request.getfixturevalue("small_dir")
    return f"{request.getfixturevalue('data_root')}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    return BruteForce(folder)


@pytest.fixture(scope="module")
def outcome(spark, folder, pytestconfig):
    """Run jobs concurrently and yield a blocking result getter. With -k, run only selected jobs.

    The sf0.01 dataset exercises the large-input code paths, synthetic data the small-input ones.
    """
    session = spark.newSession()
    if folder.endswith("sf0.01"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    else:
        session.conf.unset(SMALL_INPUT_SETTING)
        session.conf.set("spark.sql.session.timeZone", "America/Vancouver")

    def run_job(job):
        with executed_plans(session) as plans:
            result = job(session, folder)
            rows = collect_rows(result)
        return JobResult(rows, schema_string(result), plans)

    pool = ThreadPoolExecutor(max_workers=6)
    submit_job = cache(lambda name: pool.submit(run_job, JOBS[name]))
    if not pytestconfig.getoption("keyword"):
        for name in JOBS:
            submit_job(name)
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(BruteForce, name)])
def test_job_matches_brute_force(name, outcome, expected):
    rows = outcome(name).rows
    if name == "validate_shapes":
        assert all(detail for *_, detail in rows)
        rows = [row[:-1] for row in rows]
    assert_same_rows(rows, getattr(expected, name)())


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_expected_schema(name, outcome):
    assert outcome(name).columns == expected_schema(name)


@pytest.mark.parametrize("name", JOBS)
def test_job_plans_avoid_cartesian_joins_and_python_udfs(name, outcome):
    plan = "".join(outcome(name).plans)
    assert plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_approx_disturbed_share_is_within_tolerance(outcome, expected):
    exact_shares = expected.covered_shares(expected.cutblocks + expected.road_buffers)
    approx_shares = dict(outcome("approx_disturbed_share").rows)
    assert approx_shares == pytest.approx(exact_shares, abs=0.005)
    assert all(
        approx_shares[key] == 0 for key in exact_shares if exact_shares[key] == 0
    )


def test_approx_size_quantiles_are_within_rank_tolerance(outcome, expected):
    cutblocks_by_year = group_by(filter_valid(expected.cutblocks), "harvest_year")
    rows = outcome("approx_cutblock_size_quantiles").rows
    assert Counter(row[0] for row in rows) == Counter(cutblocks_by_year.keys())
    for year, count, *estimates in rows:
        sizes = sorted(cutblock.area / 1e4 for cutblock in cutblocks_by_year[year])
        assert count == len(sizes)
        for quantile, size in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sizes, size * 0.999999) + 1
            max_rank = bisect_right(sizes, size * 1.000001)
            assert (
                min_rank <= max_rank
                and min_rank - 1 <= quantile * count <= max_rank + 1
            )


def test_approx_roads_per_habitat_is_within_tolerance(outcome, expected):
    exact_counts = {
        tag: len({r.id for r in roads})
        for tag, roads in expected.roads_per_habitat().items()
    }
    assert dict(outcome("approx_roads_per_habitat").rows) == pytest.approx(
        exact_counts, rel=0.02
    )


def test_watershed_clusters_are_compact_and_ordered_by_centroid(outcome, expected):
    rows = outcome("cluster_watersheds_by_disturbance").rows
    for column, disturbances in ((1, expected.harvested), (2, expected.road_buffers)):
        exact_shares = expected.covered_shares(disturbances)
        assert {row[0]: row[column] for row in rows} == pytest.approx(
            exact_shares, abs=1e-6
        )
    if not rows:
        return
    stddevs = [statistics.pstdev(row[column] for row in rows) for column in (1, 2)]
    points = {row: (row[1] / stddevs[0], row[2] / stddevs[1]) for row in rows}
    clusters = group_by(rows, lambda row: row[3])
    assert sorted(clusters) == [0, 1, 2, 3]
    centroids = [
        tuple(map(statistics.mean, zip(*map(points.get, clusters[n]))))
        for n in range(4)
    ]
    assert centroids == sorted(centroids)
    assigned_distances = [
        math.dist(point, centroids[row[3]]) for row, point in points.items()
    ]
    min_distances = [
        min(math.dist(point, centroid) for centroid in centroids)
        for point in points.values()
    ]
    assert sum(a == b for a, b in zip(assigned_distances, min_distances)) >= 0.95 * len(
        rows
    )
    assert sum(distance**2 for distance in assigned_distances) <= 0.6 * 2 * len(rows)


def test_road_classifier_beats_majority_baseline_on_test_split(outcome, expected):
    def get_split(road):
        if road.integrated_road_class_num is None:
            return "unlabelled"
        return "train" if road.id % 5 else "test"

    rows = outcome("infer_road_class").rows
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (road.id, get_split(road), road.integrated_road_class_num)
            for road in filter_valid(expected.roads)
        ],
    )
    train_label_counts = Counter(
        label for _, split, label, _ in rows if split == "train"
    )
    assert {row[3] for row in rows} <= set(train_label_counts)
    held_out = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    if len(held_out) >= 300:
        majority_class = train_label_counts.most_common(1)[0][0]
        assert (
            statistics.mean((a == b) - (a == majority_class) for a, b in held_out)
            >= 0.15
        )
