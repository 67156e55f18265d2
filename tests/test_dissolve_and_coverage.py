"""Test that dissolve and coverage results are independent of the tiling."""

import pytest
from pyspark.sql import functions as F

from terralap import dissolve, dissolve_to_parts, dissolve_to_pieces, layer, st
from terralap.operators import coverage
from terralap.operators.census import HOT_CELL_ROWS, collect_join_stats
from terralap.operators.dissolve import union_measures
from terralap.operators.sampling import estimate_covered_fraction
from terralap.operators.tiling import TILE_KEYS, Tiling
from tests.support import plain_geometry as geo
from tests.support.compare import (
    ShapeMatcher,
    assert_same_rows,
    merged,
    get_physical_plan,
)
from tests.support.shapes import (
    INVALID_WKTS,
    box,
    lattice_polygons,
    line,
    make_layer,
    make_indexed_layer,
    make_random_boxes,
)

TILINGS = {
    "fitted": None,
    "fine": Tiling(64),
    "divided": Tiling(1024, [{(0, 0), (-1, -1)}, None, {(1, 1)}]),
    "salted": Tiling(256, salts=3),
}
GROUPS = [1, 2, None]
TEXTS = [*lattice_polygons(seed=3, count=150, steps=20), box(-900, 5, 1800, 3)]
SHAPES = {group: list(map(geo.parse, TEXTS[n::3])) for n, group in enumerate(GROUPS)}
ZONES = [
    *lattice_polygons(seed=4, count=12, steps=5, step=48),
    TEXTS[0],
    box(5000, 0, 9, 9),
]


@pytest.fixture(scope="module")
def polygons(spark):
    rows = [(GROUPS[n % 3], wkt) for n, wkt in enumerate(TEXTS)]
    return make_layer(
        spark, rows * 2 + [(9, wkt) for wkt in INVALID_WKTS], "kind int"
    ).repartition(3)


@pytest.mark.parametrize(
    "steps", [[], ["fine"], ["divided"], ["fine", "salted", "divided"]], ids="-".join
)
def test_dissolve_is_independent_of_tiling_sequence(polygons, steps):
    unions = dissolve(polygons, ["kind"], tilings=[TILINGS[name] for name in steps])
    assert_same_rows(
        unions.select("kind", "feature_count", *union_measures()),
        [
            (
                kind,
                2 * len(shapes),
                area,
                len(geo.union_components(shapes)),
                merged(shapes),
            )
            for kind, shapes in SHAPES.items()
            for area in [geo.covered(shapes)]
        ],
    )


def test_disjoint_roads_spanning_tiles_are_dissolved_separately(spark):
    rows = [
        (1, box(90 * segment, 50 * road, 100, 10))
        for road in range(200)
        for segment in range(40)
    ]
    buffers = make_layer(spark, rows, "kind int").repartition(3)
    component_sizes = (
        dissolve_to_parts(buffers, ["kind"], Tiling(1024)).groupBy("chain_id").count()
    )
    assert [count for _, count in component_sizes.collect()] == [4] * 200
    pieces = dissolve_to_pieces(buffers, ["kind"], [Tiling(1024)])
    assert "chain_id" in get_physical_plan(pieces)
    assert_same_rows(pieces.select(st.area("geometry")), [(36_100.0,)] * 200)


def test_dissolve_to_pieces_merges_across_tile_boundaries(polygons):
    pieces = dissolve_to_pieces(polygons, ["kind"], [Tiling(64), Tiling(256)])
    assert_same_rows(
        layer.drop_helper_columns(pieces),
        [
            (kind, merged(component))
            for kind, shapes in SHAPES.items()
            for component in geo.union_components(shapes)
        ],
    )


def test_dissolve_removes_shared_boundaries_and_preserves_holes(spark):
    squares = [
        box(x, y, 10, 10)
        for x in (-10, 0, 10)
        for y in (-10, 0, 10)
        if (x, y) != (0, 0)
    ]
    union = dissolve(
        make_indexed_layer(spark, [*squares, box(20, 20, 1, 1), line((15, 5), (30, 5))])
    )
    measures = st.area, st.polygon_count, st.hole_count, st.length
    assert union.select(*[m("geometry") for m in measures]).collect() == [
        (801, 2, 1, 10)
    ]


def test_dissolve_without_valid_input_returns_one_null_geometry_row(spark):
    assert layer.drop_helper_columns(
        dissolve(make_indexed_layer(spark, INVALID_WKTS))
    ).collect() == [(0, None)]


def test_tiling_subdivides_dense_tiles(spark):
    skewed_boxes = make_random_boxes(
        spark, "id", 30_000, "if(id % 3 = 0, 2000, 500000)", size=4
    )
    tiling = Tiling.fit(collect_join_stats(skewed_boxes))
    (max_tile_rows,) = (
        tiling.assign(skewed_boxes)
        .groupBy(*TILE_KEYS)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_tile_rows < 1.5 * HOT_CELL_ROWS
    (area,) = coverage.covered_area(skewed_boxes, [], Tiling(10**6)).first()
    assert dissolve(skewed_boxes).select("feature_count", layer.area()).collect() == [
        (30_000, area)
    ]


def test_tiling_salts_heavily_overlapping_geometries(spark):
    overlapping_boxes = make_random_boxes(spark, "id", 30_000, 10, size=100)
    assert Tiling.fit(collect_join_stats(overlapping_boxes)).salts > 10
    assert coverage.covered_area(overlapping_boxes, []).first().area_m2 == 109**2


@pytest.mark.parametrize("tiling", TILINGS)
def test_zonal_cover_does_not_double_count_overlaps(spark, polygons, tiling):
    expected = []
    for zone_id, zone in enumerate(map(geo.parse, ZONES)):
        lower_ranked = []
        for kind in (None, 1, 2):
            added_area = geo.covered(lower_ranked + SHAPES[kind], zone) - geo.covered(
                lower_ranked, zone
            )
            if covered_area := geo.covered(SHAPES[kind], zone):
                expected.append((zone_id, kind, covered_area, added_area))
            lower_ranked += SHAPES[kind]
    zones = make_indexed_layer(spark, ZONES + INVALID_WKTS)
    assert_same_rows(
        coverage.zonal_cover(zones, "id", polygons, "kind", TILINGS[tiling]), expected
    )


@pytest.mark.parametrize("tiling", TILINGS)
def test_erase_returns_valid_geometries(spark, polygons, tiling):
    result = coverage.erase(
        make_indexed_layer(spark, ZONES + INVALID_WKTS), "id", polygons, TILINGS[tiling]
    )
    covers = list(map(geo.parse, TEXTS))
    assert_same_rows(
        layer.drop_helper_columns(result),
        [
            (zone_id, ShapeMatcher(zone.area - geo.covered(covers, zone)))
            for zone_id, zone in enumerate(map(geo.parse, ZONES))
        ],
    )


def test_covers_are_shuffled_only_once(spark, polygons):
    covers = polygons.checkpoint()
    result = coverage.zonal_cover(
        make_indexed_layer(spark, ZONES), "id", covers, "kind", Tiling(256)
    )
    assert get_physical_plan(result).count("Exchange hashpartitioning(_tile_x") == 2


def test_flatten_preserves_coverage_without_overlaps(polygons):
    parts = coverage.flatten(
        polygons, "kind", highest_on_top=True, tiling=Tiling(256)
    ).collect()
    exposed = [geo.parse(row.exposed) for row in parts]
    total_area = geo.covered(list(map(geo.parse, TEXTS)))
    assert sum(shape.area for shape in exposed) == pytest.approx(total_area)
    assert geo.covered([shape for shape in exposed if shape.area]) == pytest.approx(
        total_area
    )
    assert all(row.exposed == row.polygon for row in parts if row.kind == 2)


def test_estimate_covered_fraction_handles_thin_strips_and_sliver_zones(spark):
    sliver = "POLYGON ((0 0, 10 0, 4000 3990, 4000 4000, 0 0))"
    zones = [box(0, 0, 4096, 4096), sliver, box(9000, 0, 10, 10)]
    strips = [box(128 * n, 0, 6, 4096) for n in range(32)] * 2
    estimates = estimate_covered_fraction(
        make_indexed_layer(spark, zones), "id", make_indexed_layer(spark, strips, "b")
    )
    fractions = dict(estimates.collect())
    expected = [
        geo.covered(list(map(geo.parse, strips)), z) / z.area
        for z in map(geo.parse, zones)
    ]
    assert fractions == {
        0: pytest.approx(expected[0], abs=0.002),
        1: round(expected[1], 6),
        2: 0,
    }
