"""Test that repairing invalid polygons recovers their area, using synthetic geometries."""

import random
import struct

from terralap import layer, spatial_join, st
from terralap.plans.repairs import repair_layers, repair_polygons
from terralap.session import create_local_dataframe
from tests.support import plain_geometry as geo
from tests.support.compare import ShapeMatcher, assert_same_rows
from tests.support.plain_regions import find_regions
from tests.support.shapes import (
    BOW_TIE,
    INVALID_WKTS,
    box,
    make_layer,
    make_indexed_layer,
    path,
    ring,
)

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10)]
# Each case is (input WKT, area after repair, polygon count after repair).
CASES = [
    (BOW_TIE, 5000.0, 2),
    (f"MULTIPOLYGON (({ring(0, 0, 10, 10)}), ({ring(5, 5, 10, 10)}))", 175.0, 1),
    (f"MULTIPOLYGON (({ring(0, 0, 10, 10)}), ({ring(2, 2, 3, 3)}))", 100.0, 1),
    (
        f"MULTIPOLYGON (({ring(0, 0, 9, 9)}, {ring(1, 1, 7, 7)}), ({ring(0, 0, 9, 5)}))",
        60.0,
        1,
    ),
    (f"POLYGON ({path([*SQUARE, *SQUARE, (0, 0)])})", 100.0, 1),
    (f"POLYGON ({path(SQUARE)})", 100.0, 1),
    (f"POLYGON ({ring(0, 0, 10, 10)}, {ring(4, -5, 2, 20)})", 80.0, 2),
    (f"POLYGON ({ring(0, 0, 10, 10)}, {ring(50, 50, 2, 2)})", 100.0, 1),
    (
        f"POLYGON ({ring(0, 0, 10, 10)}, {ring(1, 1, 4, 4)}, {ring(3, 3, 4, 4)})",
        72.0,
        1,
    ),
    ("POLYGON ((0 0, 5 5, 9 9, 0 0))", 0.0, 0),
    ("POLYGON ((1 1, 1 1))", 0.0, 0),
]


def measured(df):
    return df.select("id", st.polygon_count("geometry"), "geometry")


def test_repairs_each_type_of_invalid_polygon(spark):
    repaired_df = repair_polygons(
        make_indexed_layer(spark, [wkt for wkt, _, _ in CASES])
    )
    expected = [
        (n, count, ShapeMatcher(area)) for n, (_, area, count) in enumerate(CASES)
    ]
    assert_same_rows(measured(repaired_df.where("_original IS NOT NULL")), expected)


def test_repair_recovers_regions_enclosed_by_random_rings(spark):
    rng = random.Random(0)
    rings = [
        [(rng.random() * 99, rng.random() * 99) for _ in range(8)] for _ in range(90)
    ]
    ring_wkts = [path([*points, points[0]]) for points in rings]
    wkts = [
        "MULTIPOLYGON (({}, {}), ({}))".format(*ring_wkts[n : n + 3])
        for n in range(0, 90, 3)
    ]
    regions = [find_regions([geo.parse(wkt)]) for wkt in wkts]
    expected = [
        (n, len(parts), ShapeMatcher(sum(p.area for p in parts)))
        for n, parts in enumerate(regions)
    ]
    assert_same_rows(
        measured(repair_polygons(make_indexed_layer(spark, wkts))), expected
    )


def test_repair_drops_nan_vertices(spark):
    wkb = struct.pack(
        "<BIII10d", 1, 3, 1, 5, 0, 0, 10, 0, float("nan"), 10, 0, 10, 0, 0
    )
    df = layer.from_wkb(
        create_local_dataframe(spark, [(1, wkb)], "id int, wkb binary"), "wkb"
    )
    assert_same_rows(measured(repair_polygons(df)), [(1, 1, ShapeMatcher(50.0))])


def test_repair_layers_stores_all_rows_and_reports_originals_and_unrepairable_rows(
    spark, workspace
):
    degenerate_wkt = "POLYGON ((0 0, 5 5, 9 9, 0 0))"
    rows = enumerate(
        [*INVALID_WKTS, degenerate_wkt, "POLYGON Z ((0 0 1, 4 0 1, 0 4 1, 0 0 1))"]
    )
    repairs = repair_layers(
        {"sites": make_layer(spark, rows, "id bigint", 3005)}, workspace
    )
    assert_same_rows(
        repairs.select("feature_id", "original", "area_m2", "piece_count"),
        [
            (3, geo.parse(BOW_TIE).wkb, 5000.0, 2),
            (4, geo.parse(degenerate_wkt).wkb, 0.0, 0),
        ],
    )
    assert_same_rows(
        workspace.read("still_unusable").drop("table_name"),
        [(0, "null"), (1, "unreadable"), (2, "empty"), (4, "empty")],
    )
    sites = workspace.read("sites")
    assert (sites.count(), layer.srid_of(sites)) == (6, 3005)
    joined_df = spatial_join(
        sites, make_indexed_layer(spark, [box(0, 0, 9, 9)], "zone")
    )
    triangle = geo.parse("POLYGON ((0 0, 4 0, 0 4, 0 0))").wkb
    assert_same_rows(
        joined_df.select("id", "geometry"), [(3, ShapeMatcher(5000.0)), (5, triangle)]
    )
