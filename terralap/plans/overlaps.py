"""Overlay analyses of harvest and roads against habitat areas and watersheds.

The six analysis functions take layers, so the habitat study can run them on its extracts. The jobs
below run them over the full map extent. Measurements are rounded to two decimal places, and the
resulting rows are deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from terralap import layer
from terralap.functions import st
from terralap.functions.units import (
    to_kilometres,
    round_to_hundredths,
    to_rounded_hectares,
    to_square_km,
)
from terralap.layer import GEOMETRY
from terralap.operators.join import RIGHT_GEOMETRY, counted_join
from terralap.plans.selections import (
    CUTBLOCK_ID,
    FIRST_HARVEST_YEAR,
    ROAD_ID,
    WATERSHED_ID,
    get_pending_authorities,
    get_recent_cutblocks,
)
from terralap.sources.tables import ParquetTables

CUTBLOCK_COLUMNS = (CUTBLOCK_ID, "harvest_year")
AUTHORITY_COLUMNS = ("map_label",)
HABITAT_COLUMNS = ("wha_tag", "feature_notes")
WATERSHED_COLUMNS = (WATERSHED_ID,)


def intersection_area() -> Column:
    """Return a joined pair's intersection area in square metres, or 0 if they only touch."""
    return st.intersection_area(GEOMETRY, RIGHT_GEOMETRY)


def with_intersection(pairs: DataFrame) -> DataFrame:
    """Add each pair's intersection as ``shared``, so later aggregations sort only that geometry."""
    return pairs.withColumn(
        "shared", layer.evaluate_once(st.intersection(GEOMETRY, RIGHT_GEOMETRY))
    )


def with_clipped_lines(pairs: DataFrame) -> DataFrame:
    """Add ``stretches``: the left line's intervals inside the right polygon or on its boundary."""
    return pairs.withColumn(
        "stretches", layer.evaluate_once(st.intervals_inside(GEOMETRY, RIGHT_GEOMETRY))
    )


def harvested_in_habitat(cutblocks: DataFrame, habitat: DataFrame) -> DataFrame:
    """Return intersecting cutblock-habitat pairs with their areas and overlap in hectares."""
    return _compute_overlaps(
        cutblocks, CUTBLOCK_COLUMNS, habitat, HABITAT_COLUMNS, "wha_area_ha"
    )


def harvested_in_watersheds(cutblocks: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Return intersecting cutblock-watershed pairs with their areas and overlap in hectares."""
    return _compute_overlaps(
        cutblocks, CUTBLOCK_COLUMNS, watersheds, WATERSHED_COLUMNS, "wsh_area_ha"
    )


def pending_in_habitat(authorities: DataFrame, habitat: DataFrame) -> DataFrame:
    """Return intersecting authority-habitat pairs with their areas and overlap in hectares."""
    return _compute_overlaps(
        authorities, AUTHORITY_COLUMNS, habitat, HABITAT_COLUMNS, "wha_area_ha"
    )


def pending_in_watersheds(authorities: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Return intersecting authority-watershed pairs with their areas and overlap in hectares."""
    return _compute_overlaps(
        authorities, AUTHORITY_COLUMNS, watersheds, WATERSHED_COLUMNS, "wsh_area_ha"
    )


def roads_in_habitat(roads: DataFrame, habitat: DataFrame) -> DataFrame:
    """List roads per habitat area. The area column is ``wsh_area_sqkm``, as for watersheds."""
    return _list_roads_by_zone(roads, habitat, HABITAT_COLUMNS)


def roads_in_watersheds(roads: DataFrame, watersheds: DataFrame) -> DataFrame:
    """List roads per watershed, with the watershed area and each road's unclipped length."""
    return _list_roads_by_zone(roads, watersheds, WATERSHED_COLUMNS)


def _compute_overlaps(
    blocks: DataFrame,
    block_columns: Sequence[str],
    zones: DataFrame,
    zone_columns: Sequence[str],
    zone_area_column: str,
) -> DataFrame:
    area_ha = to_rounded_hectares(layer.area())
    pairs = counted_join(
        layer.select(blocks, *block_columns, area_ha.alias("ctb_area_ha")),
        layer.select(zones, *zone_columns, area_ha.alias(zone_area_column)),
    )
    overlap_ha = to_rounded_hectares(intersection_area()).alias("intrsct_area_ha")
    return pairs.select(
        *block_columns, *zone_columns, "ctb_area_ha", zone_area_column, overlap_ha
    ).distinct()


def _list_roads_by_zone(
    roads: DataFrame, zones: DataFrame, zone_columns: Sequence[str]
) -> DataFrame:
    pairs = counted_join(
        layer.select(
            roads,
            ROAD_ID,
            round_to_hundredths(to_kilometres(layer.length())).alias("rds_length_km"),
        ),
        layer.select(
            zones,
            *zone_columns,
            round_to_hundredths(to_square_km(layer.area())).alias("wsh_area_sqkm"),
        ),
    )
    return pairs.select(
        *zone_columns, ROAD_ID, "wsh_area_sqkm", "rds_length_km"
    ).distinct()


def harvested_habitat_overlap(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Compute the overlap in hectares between each recent cutblock and habitat area."""
    tables = ParquetTables(spark, data_dir)
    return harvested_in_habitat(
        get_recent_cutblocks(tables, first_year), tables.layer("habitat_areas")
    )


def harvested_watershed_overlap(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Compute the overlap in hectares between each recent cutblock and watershed."""
    tables = ParquetTables(spark, data_dir)
    return harvested_in_watersheds(
        get_recent_cutblocks(tables, first_year), tables.layer("watersheds")
    )


def pending_habitat_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in hectares between each pending harvest authority and habitat area."""
    tables = ParquetTables(spark, data_dir)
    return pending_in_habitat(
        get_pending_authorities(tables), tables.layer("habitat_areas")
    )


def pending_watershed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in hectares between each pending harvest authority and watershed."""
    tables = ParquetTables(spark, data_dir)
    return pending_in_watersheds(
        get_pending_authorities(tables), tables.layer("watersheds")
    )


def habitat_road_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List roads per habitat area, with the habitat's area and each road's unclipped length."""
    tables = ParquetTables(spark, data_dir)
    return roads_in_habitat(tables.layer("roads"), tables.layer("habitat_areas"))


def watershed_road_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List roads per watershed, with the watershed area and each road's unclipped length."""
    tables = ParquetTables(spark, data_dir)
    return roads_in_watersheds(tables.layer("roads"), tables.layer("watersheds"))
