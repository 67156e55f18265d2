"""Small synthetic dataset for all tables, with touching, duplicate, null and invalid geometries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from terralap.sources.tables import SCHEMAS
from tests.support import gis_files as gis
from tests.support import plain_geometry as geo
from tests.support.shapes import INVALID_WKTS, box, lattice_polygon, line, path, ring

# The extent is 6 km wide and spans a corner shared by four tiles.
WEST, SOUTH, STEP = 406_600, 357_448, 100
INVALID_LINES = [
    None,
    "LINESTRING (1 2, 3",
    "LINESTRING EMPTY",
    line(*[(WEST, SOUTH)] * 2),
]
BUSINESS_UNIT = "VI - LAND MGMNT - VANCOUVER ISLAND SERVICE REGION"

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    tokens = [token.rstrip(",") for token in SCHEMAS[name].split()]
    schema = pa.schema(zip(tokens[::2], map(_TYPES.get, tokens[1::2])))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def to_wkb(text: str | None) -> bytes | None:
    shape = geo.parse(text)
    return shape.wkb if shape else text and b"\1\3\0\0\0\1"


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def make_sampler(*values):
        return lambda: rng.choice([*values, *values, None])

    def random_point():
        return WEST + STEP * rng.randint(-5, 60), SOUTH + STEP * rng.randint(-5, 60)

    def make_polygons(count):
        wkts = [lattice_polygon(rng, *random_point(), STEP) for _ in range(count)]
        return [
            *wkts,
            wkts[0],
            wkts[1].lower(),
            box(WEST - 90_000, -300, 50, 25),
            *INVALID_WKTS,
        ]

    def make_line_networks(count):
        wkts = []
        for _ in range(count):
            points = [random_point()]
            for _ in range(10):
                dx, dy = rng.choice([(1, 0), (0, 1), (1, 1), (1, -1)])
                points.append(
                    (points[-1][0] + 2 * STEP * dx, points[-1][1] + 2 * STEP * dy)
                )
            wkts += [line(*points[start : start + 3]) for start in (0, 2, 4)]
            wkts.append(f"MULTILINESTRING ({path(points[6:8])}, {path(points[8:])})")
            wkts.append(
                rng.choice([line(points[2], points[6]), line(points[6], points[0])])
            )
        return wkts + INVALID_LINES

    def make_rows(wkts, *samplers, encode=lambda text: text):
        return [
            (n, *[sample() for sample in samplers], encode(wkt))
            for n, wkt in enumerate(wkts, 1)
        ]

    def with_duplicate_keys(rows):
        return rows + rows[:6] + [(rng.randint(1, 20), *row[1:]) for row in rows[-25:]]

    midyear = datetime(2024, 7, 1, tzinfo=timezone.utc)
    timestamp = make_sampler(
        *[midyear + timedelta(seconds=s) for s in (-9e6, -1, 0, 9e6)]
    )
    status = make_sampler(
        "PENDING", "PENDING", "ACTIVE", "RETIRED", "Retired", "PENDING "
    )
    text = make_sampler("A", 'Près, "B"\nC', "", " 007")
    district = make_sampler("DA", "DB")
    tile = make_sampler("114P", "114P", "114O", " 114", "092G")
    grid = [
        box(WEST + x, SOUTH + y, 2000, 2000)
        for x in (0, 2000, 4000)
        for y in (0, 2000, 3900)
    ]
    hole = ring(WEST, SOUTH + 500, 2000, 2000)
    region = f"POLYGON ({ring(WEST - 9000, SOUTH, 12_000, 4000)}, {hole})"
    project_rows = [
        (feature_id, name, None, 3005, to_wkb(wkt))
        for feature_id, (name, wkt) in enumerate(
            [("aoi", wkt) for wkt in [region, *make_polygons(4)]]
            + [
                (name, s)
                for name in ("draft_habitat", "habitat_retention")
                for s in make_polygons(40)
            ]
        )
    ]
    years = make_sampler(0, 2015, 2016, 2020, 2020, 9999)
    roads = make_rows(
        make_line_networks(25), tile, make_sampler(1, 2, 3), text, text, encode=to_wkb
    )
    reported_area = make_sampler(Decimal("1.005"), Decimal("-2.675"), Decimal("7.1"))
    purposes = make_sampler("PRIVATE MOORAGE", "LOG SORT"), make_sampler(
        "APPLICATION", "APPLICATION "
    )
    equivalent_wkts = [
        box(WEST, SOUTH, 8, 5),
        f"MULTIPOLYGON(({ring(WEST, SOUTH, 8.0, 5.0)}))",
    ]
    return {
        "watersheds": make_rows([*grid[:-1], grid[0], *INVALID_WKTS], text),
        "habitat_areas": make_rows(
            make_polygons(30), make_sampler("4-282", "4-282 ", "9-1", "9-2"), text
        ),
        "cutblocks": with_duplicate_keys(
            make_rows(make_polygons(90), years, text, timestamp)
        ),
        "harvest_authorities": make_rows(
            make_polygons(60), text, status, district, timestamp
        ),
        "woodlots": make_rows(
            make_polygons(60),
            *[text] * 4,
            status,
            text,
            text,
            district,
            make_sampler(865, 867),
        ),
        "deferral_areas": make_rows(make_polygons(70) + equivalent_wkts),
        "tenures": make_rows(
            make_polygons(60),
            text,
            text,
            reported_area,
            *purposes,
            make_sampler(BUSINESS_UNIT),
        ),
        "watercourses": make_rows(make_line_networks(20), text),
        "project_layers": project_rows[::-1],
        "roads": with_duplicate_keys(roads),
        "road_buffers": make_rows(
            make_polygons(90),
            make_sampler("Track"),
            make_sampler(5),
            lambda: 5.0,
            make_sampler(2.5),
            tile,
            encode=to_wkb,
        ),
        "vector_files": [
            (name, midyear, content) for name, content in deliveries().items()
        ],
    }


def deliveries() -> dict[str, bytes]:
    """Build a valid delivery folder and one with uppercase extensions, corrupt and unrelated files."""
    x, y = WEST + 1900, SOUTH + 100
    rings = [
        gis.hole(x + 20, y + 20, 10),
        gis.clockwise_ring(x, y, 200),
        gis.clockwise_ring(x, y + 500, 100),
    ]
    paths = [[(x, y, 5), (x + 300, y + 400, 9)], [(x, y, 1), (x, y + 100, 2)]]
    burn_fields = [
        ("FIRE_NO", "C", 8, 0),
        ("FIRE_NAME", "C", 40, 0),
        ("SEVERITY", "N", 6, 2),
    ]
    burn_fields.append(("MAPPED_ON", "D", 8, 0))
    burn_rows = [
        (rings, ["K1", " Élan €", "  1.25", "20240229"]),
        gis.DELETED,
        (None, [""] * 4),
    ]
    trail_fields = [
        ("TRAIL_NAME", "C", 40, 0),
        ("WIDTH_M", "N", 6, 1),
        ("MOTORIZED", "L", 1, 0),
    ]
    trail_rows = [(paths, ["Ridge", "   2.5", "y"]), (paths[:1], ["", "******", "?"])]
    trail_rows.append((None, ["", "", "F"]))
    power_line_rows = [(paths, ["", 138, datetime(1987, 6, 5, 4, 3, 2)])]
    pit_fields = [("PIT_NAME", "C", 40, 0), ("VOLUME_M3", "N", 9, 0)]
    id_field = ("OBJECTID", gis.OBJECT_ID)
    depth_field = ("DEPTH_M", gis.DOUBLE)
    reservoir_fields = [
        id_field,
        ("Shape", gis.SHAPE),
        ("SITE_NAME", gis.TEXT),
        ("FLOOD_YEAR", gis.INT16),
        depth_field,
    ]
    power_line_fields = [
        id_field,
        ("CIRCUIT", gis.TEXT),
        ("VOLTAGE_KV", gis.INT32),
        ("BUILT_ON", gis.DATETIME),
    ]
    power_line_fields.append(("SHAPE", gis.SHAPE))
    reservoir_rows = [gis.DELETED, (rings, ["Å ", 1971, 0.1]), (None, [None] * 3)]
    layers = [
        ("reservoirs", gis.POLYGON, reservoir_fields, reservoir_rows),
        gis.DELETED,
        ("power_lines", gis.GEODATABASE_LINE_Z, power_line_fields, power_line_rows),
        (
            "well_sites",
            gis.POINT,
            [id_field, ("GEOM", gis.SHAPE), depth_field],
            [([[(x + 100, y)]], [3.5])],
        ),
    ]
    files = {
        **gis.shapefile("d1/burn_scars", gis.POLYGON, burn_fields, burn_rows, "UTF-8"),
        **gis.shapefile(
            "d1/trails",
            gis.SHAPEFILE_LINE_Z,
            trail_fields,
            trail_rows,
            crs=gis.CRS_WITHOUT_CODE,
        ),
        **gis.shapefile("d1/gravel_pits", gis.POINT, pit_fields, [], crs=None),
        **gis.geodatabase("d1/disturbance.gdb", layers),
        **gis.shapefile(
            "d2/burn_scars", gis.POLYGON, burn_fields, burn_rows[:1], upper=True
        ),
        **gis.shapefile(
            "d2/trails", gis.SHAPEFILE_LINE_Z, trail_fields, trail_rows, upper=True
        ),
        **gis.shapefile(
            "d2/gravel_pits",
            gis.POINT,
            pit_fields,
            [([[(x, y)]], ["P", "12"])],
            upper=True,
        ),
        **gis.geodatabase("d2/disturbance.GDB", layers),
        **gis.geodatabase("d2/broken.gdb", layers),
        **dict.fromkeys(
            ["d2/trails.shp.xml", "d2/old.gdb.txt", "d2/a.shp_old/b.txt"], b"stray"
        ),
    }
    del files["d2/trails.SHX"], files["d2/disturbance.GDB/a00000003.gdbtablx"]
    for truncated_path in (
        "gravel_pits.DBF",
        "disturbance.GDB/a00000006.gdbtable",
        "broken.gdb/a00000001.gdbtablx",
    ):
        files[f"d2/{truncated_path}"] = files[f"d2/{truncated_path}"][:-5]
    return files
