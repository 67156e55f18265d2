"""Impact of deferrals, habitat plans and areas of interest on woodlots and licence holders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import (
    hectares,
    to_hundredths,
    zero_if_null,
    round_to_hundredths,
    to_rounded_hectares,
)
from terralap.layer import GEOMETRY
from terralap.operators.census import collect_join_stats
from terralap.operators.coverage import holding_cover, layered_cover
from terralap.operators.groups import union_all
from terralap.operators.join import (
    PAIR_COUNT,
    RIGHT_GEOMETRY,
    counted_join,
    spatial_join,
)
from terralap.operators.tiling import Tiling
from terralap.plans.overlaps import with_intersection
from terralap.plans.selections import (
    AOI_LAYER,
    DEFERRAL_DISTANCE,
    DEFERRAL_ID,
    DRAFT_HABITAT,
    HABITAT_RETENTION,
    WOODLOT_DISTANCE,
    current_woodlots,
    get_project_layer,
)
from terralap.session import new_temp_path, run_concurrently
from terralap.sources.shapefile_export import export_shapefiles
from terralap.sources.tables import ParquetTables
from terralap.sources.workspace import Workspace


def overlay_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersections of woodlots and deferral areas: polygons, lines or points."""
    tables = ParquetTables(spark, data_dir)
    woodlots = layer.select(
        tables.layer("woodlots"), F.col("objectid").alias("woodlot_id")
    )
    return with_intersection(
        spatial_join(woodlots, tables.layer("deferral_areas"))
    ).select(
        "woodlot_id",
        DEFERRAL_ID,
        st.dimension("shared").alias("dimension"),
        to_rounded_hectares(st.area("shared")).alias("area_ha"),
        layer.as_geometry(F.col("shared"), layer.srid_of(woodlots)),
    )


def woodlots_near_draft_habitat(
    spark: SparkSession, data_dir: str, distance: float = WOODLOT_DISTANCE
) -> DataFrame:
    """Return the woodlots within ``distance`` of each draft habitat polygon, with distances."""
    tables = ParquetTables(spark, data_dir)
    pairs = spatial_join(
        layer.select(tables.layer("woodlots"), F.col("objectid").alias("woodlot_id")),
        layer.select(
            get_project_layer(tables, DRAFT_HABITAT),
            F.col("objectid").alias("draft_id"),
        ),
        within=distance,
    )
    distance_m = round_to_hundredths(st.distance(GEOMETRY, RIGHT_GEOMETRY))
    return pairs.select("draft_id", "woodlot_id", distance_m.alias("distance_m"))


def woodlot_net_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deferral, retention and free hectares per current woodlot, counting overlaps once."""
    tables = ParquetTables(spark, data_dir)
    woodlots = layer.select(current_woodlots(tables), "objectid", "map_label")
    constraints = {
        "deferral": tables.layer("deferral_areas"),
        "retention": get_project_layer(tables, HABITAT_RETENTION),
    }
    area_exprs = {
        "area_ha": "area_m2",
        "deferral_ha": "deferral_m2",
        "retention_ha": "retention_m2",
        "constrained_ha": "up_to_retention_m2",
        "free_ha": "area_m2 - up_to_retention_m2",
    }
    return layered_cover(woodlots, "objectid", constraints).select(
        "objectid",
        "map_label",
        *[
            to_rounded_hectares(F.expr(expr)).alias(name)
            for name, expr in area_exprs.items()
        ],
    )


def draft_habitat_holder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the woodlots and hectares that draft habitat would affect, per licence holder."""
    tables = ParquetTables(spark, data_dir)
    woodlots = layer.select(
        layer.filter_usable(current_woodlots(tables)), "objectid", "client_number"
    )
    drafts = layer.select(get_project_layer(tables, DRAFT_HABITAT))
    join_stats = collect_join_stats(woodlots, drafts)
    affected = counted_join(woodlots, drafts, census=join_stats).select(
        "client_number", F.col("objectid").alias("affected_id")
    )
    coverage = holding_cover(
        woodlots, ["client_number"], drafts, Tiling.fit(join_stats)
    )
    return (
        union_all(
            [
                woodlots.select("client_number", "objectid"),
                affected.distinct(),
                coverage,
            ]
        )
        .groupBy("client_number")
        .agg(
            F.count("objectid").alias("woodlot_count"),
            F.count("affected_id").alias("affected_count"),
            to_rounded_hectares(zero_if_null(F.sum("area_m2"))).alias("held_ha"),
            to_rounded_hectares(zero_if_null(F.sum("covered_m2"))).alias("affected_ha"),
        )
    )


def screen_all_aois(
    spark: SparkSession,
    data_dir: str,
    woodlot_distance: float = WOODLOT_DISTANCE,
    deferral_distance: float = DEFERRAL_DISTANCE,
) -> DataFrame:
    """Summarize the nearby woodlots and deferral areas for every area of interest in one run."""
    tables = ParquetTables(spark, data_dir)
    aois = layer.select(
        get_project_layer(tables, AOI_LAYER), F.col("objectid").alias("aoi_id")
    )
    area_ha_hundredths = to_hundredths(hectares(layer.area())).alias("size")
    woodlots = layer.select(current_woodlots(tables), area_ha_hundredths)
    deferrals = layer.select(tables.layer("deferral_areas"))
    nearby_woodlots, nearby_deferrals = run_concurrently(
        spark,
        partial(counted_join, woodlots, aois, woodlot_distance),
        partial(counted_join, deferrals, aois, deferral_distance),
    )
    summary_inputs = [
        aois.select("aoi_id"),
        nearby_woodlots.select("aoi_id", "size", F.col(PAIR_COUNT).alias("woodlots")),
        nearby_deferrals.select("aoi_id", F.col(PAIR_COUNT).alias("deferrals")),
    ]
    return (
        union_all(summary_inputs)
        .groupBy("aoi_id")
        .agg(
            zero_if_null(F.sum("woodlots")).alias("woodlot_count"),
            (zero_if_null(F.sum(F.expr("woodlots * size"))) / 100).alias("woodlot_ha"),
            zero_if_null(F.sum("deferrals")).alias("deferral_count"),
        )
    )


def export_district_shapefiles(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Export all woodlots as Shapefiles partitioned by district, and read them back."""
    district_column = "admin_district_code"
    woodlots = ParquetTables(spark, data_dir).layer("woodlots")
    stored = Workspace(spark, workspace).replace("woodlots", woodlots)
    return export_shapefiles(
        stored, district_column, folder or new_temp_path(spark, "shapefiles")
    ).select(
        "objectid",
        district_column,
        "map_label",
        "client_number",
        "client_name",
        "feature_class_skey",
        st.polygon_count(GEOMETRY).alias("polygon_count"),
        st.hole_count(GEOMETRY).alias("hole_count"),
        st.area(GEOMETRY).alias("area_m2"),
        GEOMETRY,
    )
