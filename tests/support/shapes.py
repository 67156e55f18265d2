"""Helpers for building test geometries and layers."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer, st
from terralap.session import create_local_dataframe

BOW_TIE = "POLYGON ((0 0, 100 100, 100 0, 0 100, 0 0))"
# Synthetic bad inputs: null, truncated, empty and self-intersecting geometries.
INVALID_WKTS = [None, "POLYGON ((0 0, 100 0, 10", "POLYGON EMPTY", BOW_TIE]


def path(points: Iterable[Sequence[float]]) -> str:
    return "(" + ", ".join(" ".join(map(str, point)) for point in points) + ")"


def ring(x: float, y: float, width: float, height: float) -> str:
    return path(
        [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]
    )


def box(x: float, y: float, width: float, height: float) -> str:
    return f"POLYGON ({ring(x, y, width, height)})"


def line(*points: Sequence[float]) -> str:
    return f"LINESTRING {path(points)}"


def lattice_polygon(rng: random.Random, x: int, y: int, step: int) -> str:
    """Return WKT for a random box, triangle, box with a hole, L-shape or pair of boxes.

    Vertices lie on a lattice so that many geometries touch without overlapping.
    """
    width, height = (step * rng.randint(3, 6) for _ in range(2))
    side = min(width, height)
    corner = [
        (x + width, y),
        (x + width, y + step),
        (x + step, y + step),
        (x + step, y + height),
    ]
    return rng.choice(
        [
            box(x, y, width, height),
            box(x, y, step, step),
            f"POLYGON ({path([(x, y), (x + side, y), (x, y + side), (x, y)])})",
            f"POLYGON ({ring(x, y, width, height)}, {ring(x + step, y + step, step, step)})",
            f"POLYGON ({path([(x, y), *corner, (x, y + height), (x, y)])})",
            f"MULTIPOLYGON (({ring(x, y, step, height)}), ({ring(x + width, y, step, step)}))",
        ]
    )


def lattice_polygons(
    seed: int, count: int, steps: int = 30, step: int = 16
) -> list[str]:
    """Generate random polygons around the origin, with vertices on grid cell boundaries."""
    rng = random.Random(seed)
    corners = [
        [step * rng.randint(-steps, steps) for _ in range(2)] for _ in range(count)
    ]
    return [lattice_polygon(rng, x, y, step) for x, y in corners]


def make_layer(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, srid=0
) -> DataFrame:
    """Create a layer from rows of attribute values followed by a WKT geometry."""
    return layer.from_wkt(
        create_local_dataframe(spark, rows, f"{schema}, wkt string"), "wkt", srid
    )


def make_indexed_layer(
    spark: SparkSession, wkts: Iterable[str | None], id_col: str = "id"
) -> DataFrame:
    """Create a layer whose only attribute is each geometry's index in ``wkts``."""
    return make_layer(spark, enumerate(wkts), f"{id_col} bigint")


def make_random_boxes(
    spark: SparkSession, id_col: str, count: int, extent: int | str, size=1
) -> DataFrame:
    """Create pseudo-random boxes within ``extent`` metres (a number or SQL expression on ``id``)."""
    x, y = (
        F.expr(f"double(pmod(hash(id, '{id_col}', '{axis}'), {extent}))")
        for axis in "xy"
    )
    boxes = spark.range(count, numPartitions=4).select(
        F.col("id").alias(id_col),
        st.makeenvelope(x, y, x + size, y + size).alias("geometry"),
    )
    return layer.from_geometries(boxes)
