"""Net harvest and road footprints per watershed, without double-counting overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions.units import zero_if_null, to_rounded_hectares
from terralap.operators.census import collect_join_stats
from terralap.operators.coverage import layered_cover, zonal_area, zonal_cover
from terralap.operators.groups import union_all
from terralap.operators.join import counted_join, spatial_join
from terralap.operators.sampling import estimate_covered_fraction
from terralap.operators.tiling import Tiling
from terralap.plans.overlaps import intersection_area
from terralap.plans.selections import (
    FIRST_HARVEST_YEAR,
    WATERSHED_ID,
    get_pending_authorities,
    get_recent_cutblocks,
    get_watershed_zones,
)
from terralap.sources.tables import ParquetTables


def watershed_disturbance_footprint(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Return recent harvest and road hectares per watershed, with and without pending harvest."""
    tables = ParquetTables(spark, data_dir)
    disturbances = {
        "harvest": get_recent_cutblocks(tables, first_year),
        "road": tables.layer("road_buffers"),
        "pending": get_pending_authorities(tables),
    }
    area_columns = {
        "area_ha": "area_m2",
        "harvest_ha": "harvest_m2",
        "road_ha": "road_m2",
        "disturbed_ha": "up_to_road_m2",
        "projected_ha": "up_to_pending_m2",
    }
    return layered_cover(
        get_watershed_zones(tables), WATERSHED_ID, disturbances
    ).select(
        WATERSHED_ID,
        *[
            to_rounded_hectares(F.col(column)).alias(name)
            for name, column in area_columns.items()
        ],
    )


def watershed_harvest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual and cumulative harvested hectares per watershed.

    A year has a row even if its cutblocks only touch the watershed boundary.
    """
    tables = ParquetTables(spark, data_dir)
    watersheds = get_watershed_zones(tables)
    dated_cutblocks = tables.layer("cutblocks").where("harvest_year IS NOT NULL")
    cutblocks = layer.select(dated_cutblocks, "harvest_year")
    join_stats = collect_join_stats(cutblocks, watersheds)
    keys = [WATERSHED_ID, "harvest_year"]
    years = (
        counted_join(cutblocks, watersheds, census=join_stats).select(*keys).distinct()
    )
    coverage = zonal_cover(
        watersheds, WATERSHED_ID, cutblocks, "harvest_year", Tiling.fit(join_stats)
    )
    cumulative_window = Window.partitionBy(WATERSHED_ID).orderBy("harvest_year")
    return years.join(coverage, keys, "left").select(
        *keys,
        to_rounded_hectares(zero_if_null("covered_m2")).alias("harvested_ha"),
        to_rounded_hectares(
            F.sum(zero_if_null("added_m2")).over(cumulative_window)
        ).alias("cumulative_ha"),
    )


def top_pending_watersheds(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each district's top watersheds, ranked by hectares of pending harvest."""
    tables = ParquetTables(spark, data_dir)
    district_column = "admin_district_code"
    watersheds = get_watershed_zones(tables)
    authorities = layer.select(
        get_pending_authorities(tables), district_column, "map_label"
    )
    join_stats = collect_join_stats(authorities, watersheds)
    permits = counted_join(authorities, watersheds, census=join_stats).select(
        district_column, WATERSHED_ID, "map_label", F.lit(True).alias("meets")
    )
    coverage = zonal_area(
        watersheds, WATERSHED_ID, authorities, [district_column], Tiling.fit(join_stats)
    )
    rank_window = Window.partitionBy(district_column).orderBy(
        F.desc("pending_ha"), WATERSHED_ID
    )
    return (
        union_all([permits.distinct(), coverage])
        .groupBy(district_column, WATERSHED_ID)
        .agg(
            to_rounded_hectares(zero_if_null(F.sum("covered_m2"))).alias("pending_ha"),
            F.count("map_label").alias("permit_count"),
            F.bool_or("meets").alias("meets"),
        )
        .where("meets")
        .withColumn("district_rank", F.row_number().over(rank_window))
        .where(F.col("district_rank") <= top)
        .select(
            district_column, "district_rank", WATERSHED_ID, "pending_ha", "permit_count"
        )
    )


def authority_main_watershed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each harvest authority to the intersecting watershed it overlaps most, if any."""
    tables = ParquetTables(spark, data_dir)
    authorities = layer.select(tables.layer("harvest_authorities"), "objectid")
    overlap_sort_key = F.struct(
        (-F.col("overlap_ha")).alias("rank"), WATERSHED_ID, "overlap_ha"
    )
    assignments = (
        spatial_join(authorities, get_watershed_zones(tables))
        .withColumn("overlap_ha", to_rounded_hectares(intersection_area()))
        .groupBy("objectid")
        .agg(
            F.count("*").alias("watershed_count"), F.min(overlap_sort_key).alias("main")
        )
    )
    return (
        tables.table("harvest_authorities")
        .join(assignments, "objectid", "left")
        .select(
            "objectid",
            zero_if_null("watershed_count").alias("watershed_count"),
            f"main.{WATERSHED_ID}",
            "main.overlap_ha",
        )
    )


def approx_disturbed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each watershed covered by roads or cutblocks of any year."""
    tables = ParquetTables(spark, data_dir)
    disturbances = union_all(
        [layer.select(tables.layer(name)) for name in ("cutblocks", "road_buffers")]
    )
    fractions = estimate_covered_fraction(
        get_watershed_zones(tables), WATERSHED_ID, disturbances
    )
    return fractions.withColumnRenamed("share", "disturbed_share")
