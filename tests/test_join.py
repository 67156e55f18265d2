"""Test that spatial joins match brute-force results on any grid and produce scalable plans."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terralap import join_by_shape, layer
from terralap.operators import join
from terralap.operators.cells import TOP_LEVEL
from terralap.operators.census import compute_layer_stats, collect_join_stats
from terralap.operators.grid import Grid, CellSplit, fit_grid, build_tiers, default_grid
from terralap.plans.overlaps import harvested_habitat_overlap
from terralap.session import create_local_dataframe
from tests.support import plain_geometry as geo
from tests.support.compare import (
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    count_shuffled_rows,
)
from tests.support.shapes import (
    INVALID_WKTS,
    box,
    lattice_polygons,
    line,
    make_layer,
    make_indexed_layer,
    path,
    make_random_boxes,
)

ANGLES = [step * math.tau / 2500 for step in range(2500)]
CIRCLE = [(300 * math.cos(angle), 300 * math.sin(angle)) for angle in ANGLES]
LEFT = [
    *lattice_polygons(seed=1, count=80),
    *[box(-64, -64, 128, 128)] * 2,
    line((-2000, -1500), (1800, 2100)),
    "POINT (0 0)",
    box(7000, 7000, 1, 1),
    *INVALID_WKTS,
]
RIGHT = [
    *lattice_polygons(seed=2, count=80),
    f"POLYGON ({path([*CIRCLE, CIRCLE[0]])})",
    box(-1e12, 400, 2e12, 16),
    *INVALID_WKTS,
]
EVERY_LEVEL = range(TOP_LEVEL + 1)
GRIDS = {
    "fitted": None,
    "fine": Grid(build_tiers(0, EVERY_LEVEL, EVERY_LEVEL), heavy=["left", "right"]),
    "coarse": Grid(
        build_tiers(6, EVERY_LEVEL, EVERY_LEVEL), broadcast="left", spread_over=3
    ),
    "outdated": Grid(build_tiers(2, [3], [1, 5, TOP_LEVEL])),
    "split": Grid(
        build_tiers(4, EVERY_LEVEL, EVERY_LEVEL),
        [
            CellSplit(0, 0, 0, 3, 2),
            CellSplit(0, -1, -1, 1, 4),
            CellSplit(2, 0, 0, 5, 1),
        ],
    ),
    "split often": Grid(
        build_tiers(4, EVERY_LEVEL, EVERY_LEVEL),
        [CellSplit(0, x, y, x + 3, y + 3) for x in range(-2, 2) for y in range(-2, 1)],
    ),
    "usual": default_grid(),
}


def expected_pairs(within=0.0):
    left, right = (
        [
            (n, geom)
            for n, geom in enumerate(map(geo.parse, wkts))
            if geom and not geom.problem
        ]
        for wkts in (LEFT, RIGHT)
    )
    candidates = geo.near_pairs([g for _, g in left], [g for _, g in right], within)
    return [
        (left[i][0], right[j][0])
        for i, j in candidates
        if geo.distance(left[i][1], right[j][1]) <= within
    ]


@pytest.fixture(scope="module")
def layers(spark):
    return make_indexed_layer(spark, LEFT, "a"), make_indexed_layer(spark, RIGHT, "b")


@pytest.mark.parametrize("within", [0.0, 48.0])
@pytest.mark.parametrize("grid", GRIDS)
def test_spatial_join_returns_each_pair_once_on_any_grid(layers, grid, within):
    pairs_df = join.spatial_join(*layers, within, GRIDS[grid])
    assert_same_rows(pairs_df.select("a", "b"), expected_pairs(within))
    assert layer.geometry_column(pairs_df) == "geometry"


def test_each_level_pair_maps_to_exactly_one_tier():
    rng = random.Random(0)
    for _ in range(300):
        observed_levels = [
            sorted(rng.sample(EVERY_LEVEL, rng.randint(1, 6))) for _ in range(2)
        ]
        tier_counts = Counter(
            (a, b)
            for tier in build_tiers(rng.choice(EVERY_LEVEL), *observed_levels)
            for a in range(tier.left[0], tier.left[1] + 1)
            for b in range(tier.right[0], tier.right[1] + 1)
        )
        assert tier_counts == {(a, b): 1 for a in EVERY_LEVEL for b in EVERY_LEVEL}


def test_semi_anti_and_left_joins_preserve_duplicates_and_invalid_rows(layers):
    pairs = expected_pairs()
    matched = [(a,) for a in {a for a, _ in pairs}]
    unmatched = [(a,) for a in range(len(LEFT)) if (a,) not in matched]
    left, right = layers
    assert_same_rows(
        join.spatial_semi_join(left.union(left), right).select("a"), matched * 2
    )
    assert_same_rows(join.spatial_semi_join(left, right, key="a").select("a"), matched)
    assert_same_rows(join.spatial_anti_join(left, right).select("a"), unmatched)
    assert_same_rows(
        join.spatial_left_join(left, right).select("a", "b"),
        pairs + [(a, None) for (a,) in unmatched],
    )


@pytest.mark.parametrize(
    "how, within, condition",
    [
        ("right", 48.0, None),
        ("full", 0.0, None),
        ("inner", 0.0, "A < b"),
        ("right", 0.0, "A < b"),
        ("full", 48.0, "A < b"),
        ("semi", 0.0, "A < b"),
    ],
)
def test_each_join_type_preserves_duplicate_rows(layers, how, within, condition):
    pairs = [(a, b) for a, b in expected_pairs(within) if not condition or a < b]
    matched_left, matched_right = map(set, zip(*pairs))
    left_only = [(a, None) for a in range(len(LEFT)) if a not in matched_left]
    right_only = [(None, b) for b in range(len(RIGHT)) if b not in matched_right]
    expected = {
        "inner": 4 * pairs,
        "right": 4 * pairs + 2 * right_only,
        "full": 4 * pairs + 2 * right_only + 2 * left_only,
        "semi": 2 * [(a,) for a in matched_left],
    }
    joined_df = join_by_shape(*(df.union(df) for df in layers), how, within, condition)
    assert layer.geometry_column(
        joined_df
    ) == "geometry" and "NestedLoop" not in get_physical_plan(joined_df)
    assert_same_rows(
        layer.attributes(joined_df).drop(join.RIGHT_GEOMETRY), expected[how]
    )


def test_condition_columns_distinguish_rows_with_identical_geometry(spark, tmp_path):
    df = spark.range(4).selectExpr(
        "id",
        "timestamp_micros(id) AS seen",
        "map('odd', id % 2) AS tags",
        "uuid() AS notes",
    )
    df.withColumn("wkt", F.lit(box(0, 0, 9, 9))).write.parquet(f"{tmp_path}/sites")
    sites = layer.from_wkt(spark.read.parquet(f"{tmp_path}/sites"), "wkt")
    zones = make_indexed_layer(spark, [box(5, 5, 9, 9)], "zone")
    condition = "unix_micros(seen) > zone + 1 AND tags.odd = 1"
    with executed_plans(spark) as plans:
        joined_df = join_by_shape(sites, zones, "left", condition=condition)
    assert not any("st_intersects" in plan or "InsertInto" in plan for plan in plans)
    assert "notes" not in get_physical_plan(joined_df["id", "zone"])
    assert_same_rows(joined_df["id", "zone"], [(0, None), (1, None), (2, None), (3, 0)])


@pytest.mark.parametrize("grid", ["fine", "coarse", "split"])
def test_distance_semi_join_preserves_all_columns_on_any_grid(
    layers, grid, monkeypatch
):
    monkeypatch.setattr(join, "fit_grid", lambda *_, **__: GRIDS[grid])
    left, right = layers
    matched_df = join.spatial_semi_join(left, right, 48.0, key="a")
    expected_df = left.where(F.col("a").isin([a for a, _ in expected_pairs(48.0)]))
    assert matched_df.schema["geometry"].metadata == left.schema["geometry"].metadata
    assert matched_df.orderBy("a").collect() == expected_df.orderBy("a").collect()


@pytest.mark.parametrize("broadcast_limit", ["-1", "100m"])
def test_semi_join_of_dense_layers_stops_at_first_match(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    size = F.expr("200 + id % 50")
    left = make_random_boxes(spark, "a", 15_000, 100, size)
    right = make_random_boxes(spark, "b", 20_000, 100, size)
    matched_df = join.spatial_semi_join(left, right, key="a")
    plan_nodes = get_physical_plan(matched_df).splitlines()
    assert any("LeftSemi" in node and "st_intersects" in node for node in plan_nodes)
    assert matched_df.count() == 15_000


def test_rejects_invalid_arguments(spark, layers):
    albers, utm = (
        make_layer(spark, [], f"id{srid} int", srid) for srid in (3005, 26910)
    )
    with pytest.raises(ValueError, match="coordinate systems"):
        join.spatial_join(albers, utm)
    with pytest.raises(ValueError, match="rename"):
        join.spatial_join(albers, albers)
    with pytest.raises(ValueError, match="negative"):
        join.spatial_join(*layers, within=-1)
    with pytest.raises(ValueError, match="one of"):
        join_by_shape(*layers, "cross")


def test_broadcasts_only_layers_measured_below_threshold(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    large_df = make_random_boxes(spark, "a", 5000, 10_000)
    small_df = make_random_boxes(spark, "b", 50, 10_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        join.spatial_join(large_df, small_df)
    )
    long_notes_df = small_df.withColumn("notes", F.repeat(F.lit("x"), 10_000))
    assert (
        fit_grid(spark, collect_join_stats(large_df, long_notes_df)).broadcast is None
    )
    assert "SortMergeJoin" in get_physical_plan(
        join.spatial_join(large_df, long_notes_df)
    )


def test_skewed_join_is_balanced_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    roads = make_random_boxes(spark, "a", 30_000, "if(id % 3 = 0, 900, 500000)")
    pairs_df = join.spatial_join(
        roads, make_indexed_layer(spark, [box(0, 0, 1000, 1000)], "b")
    )
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == roads.where("_bbox.xmin <= 1000 AND _bbox.ymin <= 1000").count()
    )
    assert len(partition_sizes) > 2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_fit_grid_limits_candidate_pairs_when_both_layers_are_skewed(spark):
    extent = "if(id % 3 = 0, 900, 500000)"
    size = F.expr("if(id % 3 = 0, 1, 500)")
    stats = collect_join_stats(
        *[make_random_boxes(spark, key, 30_000, extent, size) for key in "ab"]
    )
    assert stats.pairs[6] > 1000 * stats.rows
    assert stats.pairs[fit_grid(spark, stats).tiers[0].level] < 50 * stats.rows


def test_counted_join_counts_duplicates_without_materializing_pairs(spark):
    duplicates_df = layer.select(make_random_boxes(spark, "a", 100_000, 1))
    assert [
        row.pair_count
        for row in join.counted_join(duplicates_df, duplicates_df).collect()
    ] == [10**10]


def test_pushes_down_filters_and_prunes_columns(spark, small_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(harvested_habitat_overlap(spark, small_dir))
    assert "GreaterThanOrEqual(harvest_year,2016)" in plan
    assert "updated_at" not in plan
    assert plan.count("st_inspect_wkt") == 2 and plan.count("st_intersects") == 1


def test_left_join_computes_pairs_lazily_and_pushes_down_filters(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n % 5, wkt)
        for n, wkt in enumerate([box(0, 0, 9, 9), box(50, 0, 9, 9), None] * 10)
    ]
    create_local_dataframe(spark, rows, "year int, wkt string").write.parquet(
        f"{tmp_path}/sites"
    )
    sites = layer.from_wkt(spark.read.parquet(f"{tmp_path}/sites"), "wkt")
    with executed_plans(spark) as plans:
        joined_df = join.spatial_left_join(
            sites, make_indexed_layer(spark, [box(5, 5, 9, 9)] * 2, "zone")
        )
    assert not any("st_intersects" in plan or "InsertInto" in plan for plan in plans)
    recent_df = joined_df.where("year > 3").select("year", "zone")
    scans = [
        node for node in get_physical_plan(recent_df).splitlines() if "FileScan" in node
    ]
    assert scans and all("GreaterThan(year,3)" in scan for scan in scans)
    assert_same_rows(recent_df, [(4, 0), (4, 1), (4, None), (4, None)] * 2)


def test_rows_far_from_large_mask_are_not_shuffled(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    sites = make_random_boxes(spark, "a", 50_000, 10**5, 50)
    mask = make_random_boxes(spark, "b", 2000, 10**4, 50)
    matched_df = join.spatial_semi_join(sites, mask, key="a").select("a")
    rows = matched_df.collect()
    assert rows and set(rows) == set(
        join.spatial_join(sites, mask).select("a").collect()
    )
    assert count_shuffled_rows(matched_df) < 5000


def test_join_scans_each_stored_layer_once(spark, workspace):
    sites = workspace.replace(
        "sites", make_random_boxes(spark, "a", 20_000, "if(id % 3 = 0, 10, 100000)")
    )
    zones = workspace.replace("zones", make_random_boxes(spark, "b", 5000, 10**5, 300))
    with executed_plans(spark) as plans:
        join.spatial_join(
            layer.select(layer.filter_usable(sites), layer.area()), zones
        ).collect()
    initial_plans = "".join(plan.partition("== Initial Plan ==")[2] for plan in plans)
    scanned_tables = re.findall(r"Location: .*/workspace/(\w+)/[^/]*\]", initial_plans)
    assert sorted(scanned_tables) == ["sites", "zones"]

    stored = compute_layer_stats(sites, zones)
    recomputed = compute_layer_stats(sites.where("a >= 0"), zones)
    assert (stored.left.rows, stored.left.levels) == (
        recomputed.left.rows,
        recomputed.left.levels,
    )
    assert stored.left.bytes >= recomputed.left.bytes and stored.crowded


def test_stale_stats_are_not_used_after_layer_grows(spark, workspace):
    sites = workspace.replace(
        "sites", make_layer(spark, [("x", box(0, 0, 9, 9))], "name string")
    )
    assert compute_layer_stats(sites.union(sites)).left.rows == 2
    assert (
        compute_layer_stats(
            sites.withColumn("name", F.repeat("name", 10**6))
        ).left.bytes
        > 10**6
    )
    assert compute_layer_stats(sites.withColumn("again", sites.name)).left.longest == (
        compute_layer_stats(sites).left.longest + 16 + 1
    )


def test_layer_stats_are_merged_across_appends(spark, workspace, settings):
    workspace.replace(
        "sites",
        make_random_boxes(spark, "a", 3000, 10**5).withColumn("name", F.lit("x")),
    )
    workspace.append("sites", make_random_boxes(spark, "a", 2000, 10**5, 900))
    settings("spark.terralap.smallInputBytes", str(1 << 20))
    sites = workspace.append("sites", make_random_boxes(spark, "a", 7, 10**5, 30_000))
    with executed_plans(spark) as plans:
        stored = compute_layer_stats(sites.withColumnRenamed("name", "site_name"))
    scanned_versions = re.findall(
        r"Location: .*/workspace/sites/0*(\d+)-[^/]*\]", "".join(plans)
    )
    assert set(scanned_versions) == {"3"} and "-whole-" not in re.sub(
        r".*_census.*", "", "".join(plans)
    )
    recomputed = compute_layer_stats(sites.where("a >= 0"))
    assert (stored.left.rows, stored.left.levels) == (5007, recomputed.left.levels)
    assert stored.left.bytes >= recomputed.left.bytes
