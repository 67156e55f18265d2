"""Example-based and property-based tests for the spatial column functions."""

import re
import struct
from itertools import product

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from terralap import layer, register, st, units
from terralap.functions import build
from terralap.session import create_local_dataframe
from tests.support import plain_geometry as geo
from tests.support.compare import assert_same_rows
from tests.support.shapes import BOW_TIE, box, lattice_polygons, line, path, ring

SQUARE = box(0, 0, 100, 100)
FRAME = f"POLYGON ({ring(-100, -100, 300, 300)}, {ring(-10, -10, 120, 120)})"


def evaluate_on_wkt(spark, wkts, *columns):
    df = create_local_dataframe(spark, [(wkt,) for wkt in wkts], "wkt string")
    return [tuple(row) for row in df.select(*columns).collect()]


def evaluate_on_pairs(spark, pairs, *columns):
    wkt_df = create_local_dataframe(spark, pairs, "a string, b string")
    geometry_df = wkt_df.select(*[st.geomfromtext(name).alias(name) for name in "ab"])
    return [tuple(row) for row in geometry_df.select(*columns).collect()]


def test_bundled_jar_is_up_to_date():
    assert build.is_jar_up_to_date(), "Run python -m terralap.functions"


def test_functions_can_be_registered_in_a_second_session(spark):
    new_session = register(spark.newSession())
    assert (
        new_session.sql(f"SELECT ST_Area(ST_GeomFromText('{SQUARE}'))").first()[0]
        == 10_000
    )


def test_inspect_wkt_classifies_geometry_problems(spark):
    # The malformed WKT strings are synthetic.
    cases = {
        None: "null",
        "": "unreadable",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)": "unreadable",
        "POINT (1 2) more": "unreadable",
        "POINT (1)": "unreadable",
        "POINT (1 2, 3 4)": "unreadable",
        "POINT (1.2.3 4)": "unreadable",
        "CIRCLE (1 2)": "unreadable",
        "GEOMETRYCOLLECTION (" * 5000: "unreadable",
        "POINT EMPTY": "empty",
        "multipolygon z empty": "empty",
        "MULTIPOLYGON (EMPTY)": "empty",
        BOW_TIE: "invalid",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))": "invalid",
        "LINESTRING (1 1)": "invalid",
        "LINESTRING Z (1 1 1, 1 1 2)": "invalid",
        "LINESTRING (0 0, 1 NaN)": "invalid",
        f"MULTIPOLYGON (({ring(0, 0, 2, 2)}), ({ring(1, 1, 2, 2)}))": "invalid",
        "POLYGON (EMPTY, (0 0, 1 0, 1 1, 0 0))": "invalid",
        "linestring zm(0 0 1 2,2 2 1 2,0 2 1 2,\n2 0 1 2) ": None,
        "MULTIPOINT (1 2, (3 4))": None,
        FRAME: None,
    }
    actual = evaluate_on_wkt(spark, cases, st.inspect_wkt("wkt").problem)
    assert dict(zip(cases, [problem for (problem,) in actual])) == cases


def test_invalid_geometries_are_converted_without_repair(spark):
    wkts = [
        BOW_TIE,
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "LINESTRING (1 1)",
        "POLYGON EMPTY",
    ]
    geometry = st.inspect_wkt("wkt").geometry
    actual = evaluate_on_wkt(
        spark, wkts, geometry, st.geomfromtext(st.astext(geometry))
    )
    assert actual == [(geo.parse(wkt).wkb,) * 2 for wkt in wkts]


def test_wkb_variants_normalize_to_same_bytes(spark):
    variants = [
        struct.pack("<BII4d", 1, 2, 2, 1, 2, 3, 4),
        struct.pack(">BII4d", 0, 2, 2, 1, 2, 3, 4),
        struct.pack(">BII6d", 0, 1002, 2, 1, 2, 9, 3, 4, 9),
        struct.pack("<BII6d", 1, 2002, 2, 1, 2, 9, 3, 4, 9),
        struct.pack("<BII8d", 1, 3002, 2, 1, 2, 9, 8, 3, 4, 9, 8),
        struct.pack("<BIII6d", 1, 0xA0000002, 3005, 2, 1, 2, 9, 3, 4, 9),
    ]
    # Synthetic malformed WKB: every truncation, a huge vertex count, a Point in a MultiLineString.
    malformed = [variants[0][:size] for size in range(41)]
    malformed += [
        struct.pack("<BII", 1, 2, 2**32 - 1),
        struct.pack("<BIIBI2d", 1, 5, 1, 1, 1, 0, 0),
    ]
    df = create_local_dataframe(
        spark, [(wkb,) for wkb in variants + malformed], "shape binary"
    )
    assert_same_rows(
        layer.from_wkb(df, "shape").select(layer.PROBLEM, layer.GEOMETRY),
        [(None, variants[0])] * len(variants) + [("unreadable", None)] * len(malformed),
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    some.lists(
        some.floats(allow_nan=False, allow_infinity=False)
        | some.decimals(0, 10**7, places=2).map(float),
        min_size=40,
        max_size=60,
    )
)
def test_wkt_round_trip_preserves_double_precision(spark, coordinates):
    points = list(zip(coordinates, reversed(coordinates)))
    geometry = st.geomfromtext("wkt")
    actual = evaluate_on_wkt(
        spark, [line(*points)], geometry, st.geomfromtext(st.astext(geometry))
    )
    assert actual == [(geo.Shape(2, [(2, points)]).wkb,) * 2]


def test_astext_writes_member_types_only_in_geometry_collections(spark):
    wkts = [
        "GEOMETRYCOLLECTION (POINT EMPTY, MULTIPOINT ((1.0 2.0)), LINESTRING (0.0 0.0, 1.5 -2.0))",
        "MULTIPOLYGON EMPTY",
    ]
    assert evaluate_on_wkt(spark, wkts, st.astext(st.geomfromtext("wkt"))) == [
        (wkt,) for wkt in wkts
    ]


def test_measures_include_only_applicable_geometry_types(spark):
    mixed = f"GEOMETRYCOLLECTION ({FRAME}, LINESTRING Z (0 0 0, 3 4 99), POINT (1 5))"
    geometry = st.geomfromtext("wkt")
    measures = (
        st.area,
        st.length,
        st.dimension,
        st.polygon_count,
        st.hole_count,
        st.place_count,
    )
    assert evaluate_on_wkt(
        spark, [SQUARE, mixed, "POINT (1 1)", None], *[m(geometry) for m in measures]
    ) == [
        (10_000, 0, 2, 1, 0, 1),
        (75_600, 5, 2, 1, 1, 3),
        (0, 0, 0, 0, 0, 1),
        (None,) * 6,
    ]


def test_spatial_relations_match_known_values(spark):
    arch = [
        (10, 50),
        (30, 50),
        (30, 120),
        (70, 120),
        (70, 50),
        (90, 50),
        (90, 150),
        (10, 150),
    ]
    cases = {
        box(50, 50, 100, 100): (True, 2500, 0, True),
        box(100, 0, 100, 100): (True, 0, 0, True),
        box(100, 100, 100, 100): (True, 0, 0, True),
        f"POLYGON ({path([*arch, arch[0]])})": (True, 2000, 0, True),
        FRAME: (False, 0, 10, True),
        line((-1000, 50), (1000, 50)): (True, 0, 0, True),
        "POINT (400 500)": (False, 0, 500, True),
        "POINT (100 600.5)": (False, 0, 500.5, False),
        "POLYGON EMPTY": (False, 0, None, False),
        None: (None,) * 4,
    }
    relations = [
        f("a", "b") for f in (st.intersects, st.intersection_area, st.distance)
    ]
    for pairs in ([(SQUARE, b) for b in cases], [(b, SQUARE) for b in cases]):
        assert evaluate_on_pairs(
            spark, pairs, *relations, st.dwithin("a", "b", 500)
        ) == [*cases.values()]


def test_intersection_area_matches_overlay_and_slab_decomposition(spark):
    wkts = lattice_polygons(seed=1, count=40, steps=3)
    triangles = [
        [(-7.3 * n, 1.1), (61.7, n), (n, 77.9), (-7.3 * n, 1.1)] for n in range(9)
    ]
    wkts += [f"POLYGON ({path(vertices)})" for vertices in triangles]
    pairs = [(a, b) for a in wkts for b in wkts]
    overlay_area = st.area(st.intersection("a", "b"))
    actual = evaluate_on_pairs(
        spark, pairs, st.intersection_area("a", "b"), overlay_area
    )
    for (a, b), areas in zip(pairs, actual):
        assert areas == pytest.approx(
            [geo.shared_area(geo.parse(a), geo.parse(b))] * 2, abs=1e-6
        )


def test_integer_intersection_area_is_exact_for_low_and_high_edge_counts(spark):
    def make_wedge(x, y, rise, num_segments):
        base = [
            (x + 210 * n / num_segments, y - 10 - n % 2)
            for n in range(num_segments + 1)
        ]
        return f"POLYGON ({path([*base, (x + 210, y + rise), (x, y), base[0]])})"

    def make_block(x, y, num_segments):
        top = [
            (x + 210 * n / num_segments, y + 900 + n % 2)
            for n in range(num_segments + 1)
        ]
        return f"POLYGON ({path([*top, (x + 210, y), (x, y), top[0]])})"

    origins = [(400_000 + 977 * n, 350_000 + 313 * n) for n in range(8)]
    for num_segments in (2, 2048):
        pairs = [
            (make_wedge(x, y, 81, num_segments), make_block(x, y + 72, num_segments))
            for x, y in origins
        ]
        assert (
            evaluate_on_pairs(spark, pairs, st.intersection_area("a", "b"))
            == [(105.0,)] * 8
        )


def test_erase_drops_only_slivers_narrower_than_ten_nanometres(spark):
    pairs = [(box(0, 0, 100, 100), box(width, -1, 200, 200)) for width in (2e-8, 5e-9)]
    assert evaluate_on_pairs(spark, pairs, st.polygon_count(st.erase("a", "b"))) == [
        (1,),
        (0,),
    ]


def test_intersection_supports_mixed_geometry_collections(spark):
    mixed = f"GEOMETRYCOLLECTION ({box(90, 0, 20, 10)}, {line((50, 50), (50, 300))})"
    intersection = st.intersection("a", "b")
    assert evaluate_on_pairs(
        spark, [(mixed, SQUARE)], st.area(intersection), st.length(intersection)
    ) == [(100, 50)]


def test_binary_functions_support_all_geometry_type_pairs(spark):
    wkts = [
        SQUARE,
        f"MULTIPOLYGON (EMPTY, ({ring(50, 50, 100, 100)}, EMPTY))",
        "MULTILINESTRING (EMPTY, (-50 60, 70 60), (300 0, 300 9))",
        "MULTIPOINT (EMPTY, (100 100), (400 0))",
        "POINT (-30 -40)",
    ]
    reference_geometries = [
        geo.parse(re.sub(r"EMPTY, |, EMPTY", "", wkt)) for wkt in wkts
    ]
    reference_geometries[3] = geo.parse("MULTIPOINT (100 100, 400 0)")
    geometry_array = F.array("a", "b")
    actual = evaluate_on_pairs(
        spark,
        product(wkts, repeat=2),
        st.distance("a", "b"),
        st.dwithin("a", "b", 50),
        st.intersection_area("a", "b"),
        st.area(st.intersection("a", "b")),
        st.area(st.erase("a", "b")),
        st.interval_length(st.intervals_inside("a", "b")),
        st.area(st.collect(geometry_array)),
    )
    for (a, b), row in zip(
        product(reference_geometries, repeat=2), actual, strict=True
    ):
        distance = geo.distance(a, b)
        overlap = geo.shared_area(a, b)
        length_inside = geo.length_inside(a, b.pieces)
        expected = (
            distance,
            distance <= 50,
            overlap,
            overlap,
            a.area - overlap,
            length_inside,
            a.area + b.area,
        )
        assert row == pytest.approx(expected)


def test_intervals_include_boundary_and_count_overlaps_once(spark):
    road = f"MULTILINESTRING ({path([(-50, 0), (150, 0)])}, {path([(0.1, -0.7), (99.3, 133.1)])})"
    zones = [SQUARE, SQUARE, box(30, 0, 100, 70)]
    df = create_local_dataframe(
        spark, [(road, zone) for zone in zones], "road string, zone string"
    )
    intervals = st.intervals_inside(st.geomfromtext("road"), st.geomfromtext("zone"))
    (length,) = df.agg(st.interval_length(st.interval_union_agg(intervals))).first()
    assert length == pytest.approx(
        geo.length_inside(geo.parse(road), [*map(geo.parse, zones)])
    )


def test_nest_rings_assigns_holes_to_smallest_enclosing_ring(spark):
    def make_clockwise_ring(x, size):
        return path(
            [(x, x), (x, x + size), (x + size, x + size), (x + size, x), (x, x)]
        )

    rings = [
        ring(45, 45, 2, 2),
        make_clockwise_ring(0, 100),
        make_clockwise_ring(40, 20),
        ring(10, 10, 80, 80),
    ]
    wkts = [
        f"POLYGON ({', '.join(rings)})",
        f"POLYGON ({ring(0, 0, 1, 1)}, {ring(5, 5, 1, 1)})",
    ]
    nested = st.nest_rings(st.geomfromtext("wkt"))
    measures = st.polygon_count(nested), st.area(nested), st.inspect_wkb(nested).problem
    assert evaluate_on_wkt(spark, wkts, *measures) == [(2, 3996, None), (2, 2, None)]


def test_hectare_rounding_matches_duckdb_on_doubles(spark):
    areas = spark.range(200_000).select(
        units.to_rounded_hectares(F.col("id").cast("double"))
    )
    expected = duckdb.sql(
        "SELECT round(range::DOUBLE / 10000.0, 2) FROM range(200000)"
    ).fetchall()
    assert areas.toArrow().column(0).to_pylist() == [value for (value,) in expected]
    assert (expected[1250], expected[1450]) == ((0.13,), (0.14,))
