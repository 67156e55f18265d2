"""Tests for graph operators across block sizes and for skew handling in joins and aggregations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from terralap.operators.blocks import BLOCK_ROWS
from terralap.operators.components import connected_components
from terralap.operators.flow import trace_downstream
from terralap.operators.groups import (
    has_hot_keys,
    latest,
    salted_join,
    with_group_aggregates,
)
from terralap.operators.links import link_intersecting_shapes
from terralap.session import create_local_dataframe
from tests.support import plain_geometry as geo
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.shapes import (
    INVALID_WKTS,
    box,
    line,
    make_indexed_layer,
    path,
    make_random_boxes,
)


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 300])
def test_connected_components_on_chains_stars_and_random_edges(spark, block_rows):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-500, 0)),
        *[(0, leaf) for leaf in range(300)],
        *[(rng.randint(300, 700), rng.randint(300, 700)) for _ in range(200)],
    ]
    edge_rows = [(a, b, rng.randint(0, 99)) for a, b in edges]
    actual = connected_components(
        spark.range(-500, 720),
        create_local_dataframe(spark, edge_rows, "a bigint, b bigint, place int"),
        block_rows,
    )
    components = geo.groups(range(-500, 720), edges)
    assert_same_rows(actual, [(node, min(c), len(c)) for c in components for node in c])


def test_dense_cluster_is_connected_with_few_edges(spark):
    cluster = make_random_boxes(spark, "id", 20_000, 20, size=100).withColumn(
        "id", F.col("id") + 2
    )
    shapes = cluster.union(
        make_indexed_layer(spark, [box(119, 119, 5, 5), box(120, 0, 5, 5)])
    )
    edges = link_intersecting_shapes(shapes, "id")
    assert edges.count() < 21_000
    sizes = connected_components(shapes.select("id"), edges).drop("id").distinct()
    assert_same_rows(sizes, [(0, 20_001), (1, 1)])


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 120])
def test_trace_downstream_handles_long_rivers_braids_and_cycles(spark, block_rows):
    rng = random.Random(2)
    river = [(10 * step, 0) for step in range(200)]
    segments = [*pairwise(river), (river[-1], river[90]), (river[20], river[25])]
    segments += [((x, 50), (x, 0)) for x, _ in rng.sample(river, 40)]
    segments += [
        tuple((10 * rng.randint(0, 50), y) for y in (90, 91)) for _ in range(40)
    ]
    segments += [((x, 91), (x, 90)) for x in range(0, 500, 20)]
    origins = [3, 205, 210, 250, 251, 260]

    shortest_paths = {origin: (0, origin) for origin in origins}
    edges = [
        (a, b)
        for a, up in enumerate(segments)
        for b, down in enumerate(segments)
        if up[1] == down[0]
    ]
    for _ in segments:
        for a, b in edges:
            if a in shortest_paths:
                candidate = shortest_paths[a][0] + 1, shortest_paths[a][1]
                shortest_paths[b] = min(candidate, shortest_paths.get(b, candidate))

    lines = make_indexed_layer(
        spark, [line(*segment) for segment in segments] + INVALID_WKTS
    )
    sources = create_local_dataframe(
        spark, [(origin,) for origin in origins], "id bigint"
    )
    actual = trace_downstream(lines, "id", sources, block_rows)
    assert_same_rows(actual, [(key, *label) for key, label in shortest_paths.items()])


def test_group_aggregates_keep_hot_key_spread_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(90_000).selectExpr("id", "if(id < 30000, 0, id) AS owner")
    totals = with_group_aggregates(skewed_df, ["owner"], F.count("*").alias("size"))
    assert_same_rows(totals.groupBy("size").count(), [(30_000, 30_000), (1, 60_000)])
    partition_ids = (
        totals.withColumn("task", F.spark_partition_id())
        .where("owner = 0")
        .select("task")
    )
    assert partition_ids.distinct().count() > 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(80_000).selectExpr(
        "get(array(1, 2, NULL, id), int(id % 4)) AS key"
    )
    lookup_df = spark.range(1, 99, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS note"
    )
    salted = salted_join(skewed_df, lookup_df, ["key"], how)
    unsalted = skewed_df.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert Counter(collect_rows(salted)) == Counter(collect_rows(unsalted))


def test_salted_join_supports_unhashable_column_types(spark):
    df = spark.range(30_000).selectExpr(
        "id", "1L AS key", "struct(map('a', id)) AS tags", "parse_json('{}') AS notes"
    )
    assert has_hot_keys(df, ["key"]) and not has_hot_keys(df, ["id"])
    salted = salted_join(df, spark.range(3).toDF("key"), ["key"])
    assert (
        "_salt" in get_physical_plan(salted)
        and salted.where("tags.col1['a'] = id").count() == 30_000
    )


def test_latest_treats_null_as_smallest_value(spark):
    rows = [
        (1, None, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (None, None, None),
        (None, None, ""),
    ]
    df = create_local_dataframe(spark, rows, "key int, version int, note string")
    assert_same_rows(latest(df, ["key"], ["version"]), [(1, 2, "b"), (None, None, "")])


@pytest.mark.parametrize("copies", [3, 400])
def test_touching_polygon_connects_to_cluster_regardless_of_cluster_size(spark, copies):
    def make_polygon(site, *vertices):
        translated = [
            (400_000 + 10_000 * site + x, 350_000 + y)
            for x, y in (*vertices, vertices[0])
        ]
        return f"POLYGON ({path(translated)})"

    wkts = []
    for site in range(8):
        wkts += [
            make_polygon(site, (-500, -500), (700, -500), (700, 600), (-500, 200))
        ] * copies
        wkts += [
            make_polygon(
                site, (-500, -500), (700, -500), (700, 131 + site), (-500, 277)
            )
        ] * copies
        wkts += [make_polygon(site, (-50, 350), (-48, 390), (-52, 390))]
    shapes = make_indexed_layer(
        spark, [*wkts, make_polygon(0, (10, 370.00001), (12, 400), (8, 400))]
    )
    components = connected_components(
        shapes.selectExpr("bigint(id) id"), link_intersecting_shapes(shapes, "id")
    )
    assert (
        sorted(Counter(row.component for row in components.collect()).values())
        == [1] + [2 * copies + 1] * 8
    )
