"""Habitat jobs: dissolved boundaries and the area undisturbed by harvest and roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import to_rounded_hectares
from terralap.layer import GEOMETRY
from terralap.operators.coverage import erase
from terralap.operators.dissolve import FEATURE_COUNT, dissolve, union_measures
from terralap.operators.groups import union_all
from terralap.operators.join import spatial_anti_join
from terralap.plans.selections import FIRST_HARVEST_YEAR, get_recent_cutblocks
from terralap.sources.tables import ParquetTables


def dissolve_habitat_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve habitat polygons into one geometry per tag."""
    dissolved = dissolve(
        ParquetTables(spark, data_dir).layer("habitat_areas"), ["wha_tag"]
    )
    return dissolved.select("wha_tag", FEATURE_COUNT, *union_measures())


def habitat_intact_area(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Erase recent cutblocks and road buffers from each habitat area and measure the remainder."""
    tables = ParquetTables(spark, data_dir)
    habitat = layer.select(
        tables.layer("habitat_areas"),
        "objectid",
        "wha_tag",
        layer.area().alias("area_m2"),
    )
    disturbances = [
        get_recent_cutblocks(tables, first_year),
        tables.layer("road_buffers"),
    ]
    intact_habitat = erase(
        habitat, "objectid", union_all([layer.select(df) for df in disturbances])
    )
    # Ignore area loss within floating-point tolerance so it cannot change the rounded result.
    intact_area = F.expr("if(intact_m2 > area_m2 * (1 - 1e-11), area_m2, intact_m2)")
    return intact_habitat.withColumn("intact_m2", st.area(GEOMETRY)).select(
        "objectid",
        "wha_tag",
        to_rounded_hectares(F.col("area_m2")).alias("area_ha"),
        to_rounded_hectares(intact_area).alias("intact_ha"),
        GEOMETRY,
    )


def roadless_habitat(
    spark: SparkSession, data_dir: str, distance: float = 500.0
) -> DataFrame:
    """Return the least accessible habitat areas: those with no road within ``distance``."""
    tables = ParquetTables(spark, data_dir)
    habitat = layer.select(
        layer.filter_usable(tables.layer("habitat_areas")), "objectid", "wha_tag"
    )
    return spatial_anti_join(habitat, tables.layer("roads"), within=distance).select(
        "objectid", "wha_tag", to_rounded_hectares(layer.area()).alias("area_ha")
    )
