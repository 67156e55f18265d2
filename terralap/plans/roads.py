"""Road analyses: footprint, density, connectivity and distance to planned harvest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import (
    to_kilometres,
    zero_if_null,
    round_to_hundredths,
    to_square_km,
)
from terralap.layer import GEOMETRY
from terralap.operators.aoi import Aoi, clip_to
from terralap.operators.census import collect_join_stats
from terralap.operators.components import connected_components
from terralap.operators.coverage import covered_area
from terralap.operators.dissolve import dissolve, dissolve_to_pieces, union_measures
from terralap.operators.join import counted_join
from terralap.operators.links import link_shared_endpoints
from terralap.operators.nearest import nearest
from terralap.operators.tiling import Tiling
from terralap.plans.overlaps import with_clipped_lines
from terralap.plans.selections import (
    ROAD_CLASS,
    ROAD_ID,
    WATERSHED_ID,
    get_area_of_interest,
    get_pending_authorities,
    get_watershed_zones,
)
from terralap.session import checkpoint
from terralap.sources.tables import ParquetTables, Tables, to_layer
from terralap.sources.workspace import Workspace

BUFFER_CLASS_COLUMNS = (
    "integrated_road_class_descr",
    ROAD_CLASS,
    "cef_full_buffer_width_metres",
    "cef_half_buffer_width_metres",
)


def get_fingerprinted_roads(tables: Tables) -> DataFrame:
    """Return usable roads with a ``fingerprint`` hash of all columns, for deduplication."""
    fingerprint = layer.digest(F.to_json(F.struct("*")))
    return layer.filter_usable(
        to_layer(tables.table("roads").withColumn("fingerprint", fingerprint))
    )


def dissolve_road_buffers(
    spark: SparkSession,
    data_dir: str,
    tile_prefix: str = "114",
    table_name: str = "roads_dissolved",
    workspace: str | None = None,
) -> DataFrame:
    """Dissolve a map series' road buffers by class and width. The output table must not exist."""
    output_workspace = Workspace(spark, workspace)
    output_workspace.require_absent(table_name)
    buffers = ParquetTables(spark, data_dir).layer("road_buffers")
    series_buffers = buffers.where(F.col("map_tile").startswith(tile_prefix))
    dissolved_df = layer.select(
        dissolve(series_buffers, BUFFER_CLASS_COLUMNS), *BUFFER_CLASS_COLUMNS
    )
    return output_workspace.create(table_name, dissolved_df).select(
        *BUFFER_CLASS_COLUMNS, *union_measures()
    )


def road_footprint_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve all road buffers by class, returning one row per polygon rather than per class."""
    buffers = ParquetTables(spark, data_dir).layer("road_buffers")
    polygons = dissolve_to_pieces(buffers, [ROAD_CLASS])
    return polygons.select(ROAD_CLASS, st.area(GEOMETRY).alias("area_m2"), GEOMETRY)


def clip_roads_to_aoi(
    spark: SparkSession,
    data_dir: str,
    aoi: Aoi | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Clip roads to an AOI (the project AOI by default) and write them to ``roads_clipped``."""
    tables = ParquetTables(spark, data_dir)
    roads = layer.select(
        tables.layer("roads"),
        ROAD_ID,
        round_to_hundredths(layer.length()).alias("whole_m"),
    )
    clipped_df = layer.select(
        clip_to(roads, aoi or get_area_of_interest(tables)),
        ROAD_ID,
        "whole_m",
        F.least(round_to_hundredths(st.length(GEOMETRY)), "whole_m").alias("inside_m"),
    )
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("roads_clipped", clipped_df)
    )


def watershed_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road density per watershed in km per square km. Duplicate rows count once."""
    tables = ParquetTables(spark, data_dir)
    watersheds = get_watershed_zones(tables)
    roads = layer.select(get_fingerprinted_roads(tables), ROAD_ID, "fingerprint")
    totals_df = (
        with_clipped_lines(counted_join(roads, watersheds))
        .withColumn("metres", st.interval_length("stretches"))
        .select(WATERSHED_ID, ROAD_ID, "fingerprint", "metres")
        .distinct()
        .groupBy(WATERSHED_ID)
        .agg(
            F.countDistinct(ROAD_ID).alias("road_count"),
            F.sum("metres").alias("metres"),
        )
    )
    return (
        watersheds.select(WATERSHED_ID, to_square_km(layer.area()).alias("area_sqkm"))
        .join(totals_df, WATERSHED_ID, "left")
        .select(
            WATERSHED_ID,
            "area_sqkm",
            zero_if_null("road_count").alias("road_count"),
            to_kilometres(zero_if_null("metres")).alias("road_km"),
        )
        .withColumn("km_per_sqkm", F.try_divide("road_km", "area_sqkm"))
    )


def habitat_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road density per habitat and road class.

    A road segment inside multiple polygons of the same habitat counts once.
    """
    tables = ParquetTables(spark, data_dir)
    roads = layer.select(get_fingerprinted_roads(tables), ROAD_CLASS, "fingerprint")
    habitat = _get_habitat_with_non_null_tag(tables)
    join_stats = collect_join_stats(roads, habitat)
    lengths_df = (
        with_clipped_lines(counted_join(roads, habitat, census=join_stats))
        .groupBy("wha_tag", ROAD_CLASS, "fingerprint")
        .agg(st.interval_length(st.interval_union_agg("stretches")).alias("metres"))
        .groupBy("wha_tag", ROAD_CLASS)
        .agg(to_kilometres(F.sum("metres")).alias("road_km"))
    )
    return (
        lengths_df.join(
            covered_area(habitat, ["wha_tag"], Tiling.fit(join_stats)), "wha_tag"
        )
        .select(
            "wha_tag",
            ROAD_CLASS,
            to_square_km(F.col("area_m2")).alias("area_sqkm"),
            "road_km",
        )
        .withColumn("km_per_sqkm", F.try_divide("road_km", "area_sqkm"))
    )


def approx_roads_per_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of roads intersecting each habitat, with about 1% error."""
    tables = ParquetTables(spark, data_dir)
    pairs = counted_join(
        layer.select(tables.layer("roads"), ROAD_ID),
        _get_habitat_with_non_null_tag(tables),
    )
    approx_count = F.hll_sketch_estimate(F.hll_sketch_agg(ROAD_ID, lgConfigK=14))
    return pairs.groupBy("wha_tag").agg(approx_count.alias("road_count"))


def road_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road count and length of each network of roads connected at their endpoints.

    Small networks indicate isolated roads.
    """
    all_roads = get_fingerprinted_roads(ParquetTables(spark, data_dir))
    roads = checkpoint(layer.select(all_roads, ROAD_ID, "fingerprint").distinct())
    lengths_df = roads.groupBy(ROAD_ID).agg(F.sum(st.length(GEOMETRY)).alias("metres"))
    return (
        connected_components(
            roads.select(ROAD_ID), link_shared_endpoints(roads, ROAD_ID)
        )
        .join(lengths_df, ROAD_ID)
        .groupBy(F.col("component").alias("network_id"))
        .agg(
            F.count("*").alias("road_count"),
            to_kilometres(F.sum("metres")).alias("length_km"),
        )
    )


def nearest_road_to_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest existing road to each pending harvest authority, with no distance limit."""
    tables = ParquetTables(spark, data_dir)
    nearest_df = nearest(
        get_pending_authorities(tables), tables.layer("roads"), ROAD_ID
    )
    return nearest_df.select("objectid", ROAD_ID, "distance_m")


def _get_habitat_with_non_null_tag(tables: Tables) -> DataFrame:
    return layer.select(tables.layer("habitat_areas"), "wha_tag").where(
        "wha_tag IS NOT NULL"
    )
