"""Harvest jobs: the location, year and patch size of harvested areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import hectares, zero_if_null, to_rounded_hectares
from terralap.layer import GEOMETRY
from terralap.operators.census import compute_layer_stats
from terralap.operators.components import connected_components
from terralap.operators.coverage import covered_area, flatten, grid_cover
from terralap.operators.groups import salted_join
from terralap.operators.join import RIGHT_GEOMETRY
from terralap.operators.join_kinds import join_by_shape
from terralap.operators.links import link_intersecting_shapes
from terralap.operators.tiling import Tiling
from terralap.plans.selections import (
    CUTBLOCK_ID,
    FIRST_HARVEST_YEAR,
    get_issued_authorities,
    get_recent_cutblocks,
)
from terralap.session import checkpoint
from terralap.sources.tables import ParquetTables
from terralap.sources.workspace import Workspace


def flatten_harvest_years(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write non-overlapping polygons with their latest harvest year to ``latest_harvest``.

    Returns, per year, the gross hectares harvested and the hectares not harvested again later.
    """
    cutblocks = (
        ParquetTables(spark, data_dir)
        .layer("cutblocks")
        .where("harvest_year IS NOT NULL")
    )
    flattened = checkpoint(
        flatten(cutblocks, "harvest_year", highest_on_top=True).select(
            "harvest_year", st.area("polygon").alias("gross_m2"), "exposed"
        )
    )
    polygons = flattened.select(
        "harvest_year", F.explode(st.polygons("exposed")).alias(GEOMETRY)
    )
    Workspace(spark, workspace).replace(
        "latest_harvest", layer.from_geometries(polygons, layer.srid_of(cutblocks))
    )
    return flattened.groupBy("harvest_year").agg(
        to_rounded_hectares(F.sum("gross_m2")).alias("gross_ha"),
        to_rounded_hectares(F.sum(st.area("exposed"))).alias("latest_ha"),
    )


def harvest_grid(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_HARVEST_YEAR,
    cell_size: int = 1000,
) -> DataFrame:
    """Return recently harvested area per grid cell, omitting cells with under 1 square metre."""
    coverage = grid_cover(
        get_recent_cutblocks(ParquetTables(spark, data_dir), first_year), cell_size
    )
    return coverage.where("covered_m2 >= 1").withColumnRenamed(
        "covered_m2", "harvested_m2"
    )


def harvest_patches(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Assign each recent cutblock to a patch: a connected component of intersecting cutblocks."""
    recent_cutblocks = get_recent_cutblocks(ParquetTables(spark, data_dir), first_year)
    cutblocks = checkpoint(
        layer.select(layer.filter_usable(recent_cutblocks), CUTBLOCK_ID)
    )
    stats = compute_layer_stats(cutblocks)
    edges = link_intersecting_shapes(cutblocks, CUTBLOCK_ID, stats)
    components = connected_components(cutblocks.select(CUTBLOCK_ID), edges)
    patches = checkpoint(components.toDF(CUTBLOCK_ID, "patch_id", "block_count"))
    cutblocks_with_patch = salted_join(cutblocks, patches, [CUTBLOCK_ID])
    patch_areas = covered_area(cutblocks_with_patch, ["patch_id"], Tiling.fit(stats))
    return salted_join(patches, patch_areas, ["patch_id"], "left").select(
        *patches.columns, to_rounded_hectares(zero_if_null("area_m2")).alias("patch_ha")
    )


def reconcile_harvest_authorities(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_HARVEST_YEAR,
    min_ha: float = 0.1,
) -> DataFrame:
    """Reconcile recent cutblocks against issued authorities using a full outer spatial join.

    A match requires an overlap of at least ``min_ha``, which excludes boundary slivers. Each
    unmatched feature produces one row whose ``finding`` is 'no authority' or 'no harvest', or
    'unusable shape' if it could not be checked.
    """
    tables = ParquetTables(spark, data_dir)
    area_ha = to_rounded_hectares(layer.area())
    cutblocks = layer.select(
        get_recent_cutblocks(tables, first_year),
        CUTBLOCK_ID,
        "harvest_year",
        area_ha.alias("cutblock_ha"),
    )
    authorities = layer.select(
        get_issued_authorities(tables),
        F.col("objectid").alias("authority_id"),
        "map_label",
        area_ha.alias("authority_ha"),
    )
    overlap_ha = to_rounded_hectares(st.intersection_area(GEOMETRY, RIGHT_GEOMETRY))
    joined = join_by_shape(
        cutblocks, authorities, "full", condition=overlap_ha >= min_ha
    )
    has_cutblock = F.isnotnull("cutblock_ha")
    has_authority = F.isnotnull("authority_ha")
    finding = (
        F.when(has_cutblock & has_authority, "matched")
        .when(has_cutblock, "no authority")
        .when(has_authority, "no harvest")
        .otherwise("unusable shape")
    )
    reconciled = joined.withColumns({"shared_ha": overlap_ha, "finding": finding})
    return layer.attributes(reconciled).drop(RIGHT_GEOMETRY)


def approx_cutblock_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 cutblock area per harvest year using mergeable sketches."""
    cutblocks = layer.filter_usable(ParquetTables(spark, data_dir).layer("cutblocks"))
    quantiles = {"p50_ha": 0.5, "p90_ha": 0.9, "p99_ha": 0.99}
    area_quantiles = F.percentile_approx(
        hectares(st.area(GEOMETRY)), list(quantiles.values()), 10_000
    )
    return cutblocks.groupBy("harvest_year").agg(
        F.count("*").alias("block_count"),
        *[area_quantiles[index].alias(name) for index, name in enumerate(quantiles)],
    )
