"""Data quality checks for geometries that overlays would exclude or double-count."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import (
    to_kilometres,
    zero_if_null,
    round_to_hundredths,
    to_rounded_hectares,
    to_square_km,
)
from terralap.layer import GEOMETRY, PROBLEM
from terralap.operators.census import collect_join_stats
from terralap.operators.groups import salted_join, union_all, with_group_aggregates
from terralap.operators.join import PAIR_COUNT, RIGHT_GEOMETRY, counted_join, self_join
from terralap.plans.overlaps import (
    CUTBLOCK_COLUMNS,
    intersection_area,
    with_intersection,
)
from terralap.plans.selections import DEFERRAL_ID, WATERSHED_ID
from terralap.session import checkpoint
from terralap.sources.tables import (
    LAYER_TABLES,
    WKB_COLUMN,
    WKT_COLUMN,
    ParquetTables,
    Tables,
)
from terralap.sources.workspace import Workspace

UNUSABLE_SHAPES = "unusable_shapes"
QUARANTINE = "quarantine"

log = logging.getLogger(__name__)


def union_layers_with_ids(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Union layers, labelling rows with ``table_name`` and ``feature_id`` (the first column)."""
    return union_all(
        [
            layer.select(df, *_feature_id_columns(name, df))
            for name, df in layers.items()
        ]
    )


def union_table_features(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Load the named tables as layers and combine them with ``union_layers_with_ids``."""
    return union_layers_with_ids({name: tables.layer(name) for name in table_names})


def report_unusable(workspace: Workspace, layers: Mapping[str, DataFrame]) -> None:
    """Write the features a job must exclude to ``unusable_shapes``, and warn if there are any."""
    rejected_df = (
        union_layers_with_ids(layers)
        .select("table_name", "feature_id", F.col(PROBLEM).alias("problem"))
        .where("problem IS NOT NULL")
    )
    if count := workspace.replace(UNUSABLE_SHAPES, rejected_df).count():
        log.warning(
            "%d shapes are unusable; see %s/%s",
            count,
            workspace.folder,
            UNUSABLE_SHAPES,
        )


def get_rejected_rows(table_name: str, df: DataFrame) -> DataFrame:
    """A table's rows with unusable shapes: why, the attributes as JSON, and the original shape."""
    geometry_column = WKT_COLUMN if WKT_COLUMN in df.columns else WKB_COLUMN
    inspect = st.inspect_wkt if geometry_column == WKT_COLUMN else st.inspect_wkb
    return (
        df.withColumn("_shape", layer.evaluate_once(inspect(geometry_column)))
        .where("_shape.problem IS NOT NULL")
        .select(
            *_feature_id_columns(table_name, df),
            "_shape.problem",
            "_shape.detail",
            F.to_json(F.struct(*df.drop(geometry_column).columns)).alias("attributes"),
            geometry_column,
        )
    )


def validate_shapes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find every unusable shape, say why, and keep its row in the table ``quarantine``."""
    tables = ParquetTables(spark, data_dir)
    rejected_df = union_all(
        [get_rejected_rows(name, tables.table(name)) for name in LAYER_TABLES]
    )
    quarantine_df = Workspace(spark, workspace).replace(QUARANTINE, rejected_df)
    return quarantine_df.select("table_name", "feature_id", "problem", "detail")


def measure_features(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("tenures", "habitat_areas", "watercourses"),
) -> DataFrame:
    """Area and length of every feature in the reporting units; null for unusable shapes."""
    return union_table_features(ParquetTables(spark, data_dir), table_names).select(
        "table_name",
        "feature_id",
        to_rounded_hectares(layer.area()).alias("area_ha"),
        round_to_hundredths(to_square_km(layer.area())).alias("area_sqkm"),
        round_to_hundredths(to_kilometres(layer.length())).alias("length_km"),
    )


def find_repeated_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deferral areas that duplicate the geometry of one with a lower id, inflating totals."""
    deferrals = layer.filter_usable(
        ParquetTables(spark, data_dir).layer("deferral_areas")
    )
    hashes_df = deferrals.select(
        DEFERRAL_ID, layer.digest(st.canonicalize(GEOMETRY)).alias("shape")
    )
    with_counts_df = with_group_aggregates(
        checkpoint(hashes_df),
        ["shape"],
        F.min(DEFERRAL_ID).alias("kept_id"),
        F.count("*").alias("copy_count"),
    )
    return with_counts_df.where(f"copy_count > 1 AND {DEFERRAL_ID} > kept_id").drop(
        "shape"
    )


def deferral_self_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping deferral areas, whose overlap woodlot totals double-count."""
    deferrals = layer.select(
        ParquetTables(spark, data_dir).layer("deferral_areas"),
        F.col(DEFERRAL_ID).alias("id"),
        to_rounded_hectares(layer.area()).alias("hectares"),
    )
    return (
        self_join(deferrals, "id")
        .select(
            "id_a",
            "id_b",
            F.col("hectares_a").alias("area_a_ha"),
            F.col("hectares_b").alias("area_b_ha"),
            layer.evaluate_once(to_rounded_hectares(intersection_area())).alias(
                "overlap_ha"
            ),
        )
        .where("overlap_ha > 0")
    )


def watershed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbouring watersheds with their exactly shared boundary length and overlap area."""
    watersheds = ParquetTables(spark, data_dir).layer("watersheds")
    shared_boundary = st.intersection(
        st.boundary(GEOMETRY), st.boundary(RIGHT_GEOMETRY)
    )
    return self_join(
        layer.select(watersheds, F.col(WATERSHED_ID).alias("id")), "id"
    ).select(
        "id_a",
        "id_b",
        round_to_hundredths(st.length(shared_boundary)).alias("border_m"),
        to_rounded_hectares(intersection_area()).alias("overlap_ha"),
    )


def cutblocks_outside_watersheds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cutblocks with area outside all watersheds, which the watershed summaries omit."""
    tables = ParquetTables(spark, data_dir)
    cutblocks = layer.select(
        layer.filter_usable(tables.layer("cutblocks")),
        *CUTBLOCK_COLUMNS,
        layer.digest(GEOMETRY).alias("shape"),
    )
    geometries = layer.select(cutblocks, "shape")
    watersheds = layer.select(tables.layer("watersheds"))
    pairs = counted_join(
        geometries.distinct(),
        watersheds,
        census=collect_join_stats(geometries, watersheds),
    )
    coverage_df = (
        with_intersection(pairs)
        .groupBy("shape")
        .agg(
            F.sum(PAIR_COUNT).alias("watershed_count"),
            st.area(st.union_agg("shared")).alias("inside_m2"),
        )
    )
    areas_df = cutblocks.select(
        *CUTBLOCK_COLUMNS, "shape", st.area(GEOMETRY).alias("area_m2")
    )
    outside_area = F.greatest(F.col("area_m2") - zero_if_null("inside_m2"), F.lit(0.0))
    return (
        salted_join(areas_df, coverage_df, ["shape"], "left")
        .select(
            *CUTBLOCK_COLUMNS,
            zero_if_null("watershed_count").alias("watershed_count"),
            to_rounded_hectares(F.col("area_m2")).alias("ctb_area_ha"),
            to_rounded_hectares(outside_area).alias("outside_ha"),
        )
        .where("watershed_count = 0 OR outside_ha > 0")
    )


def _feature_id_columns(table_name: str, df: DataFrame) -> list[Column]:
    return [
        F.lit(table_name).alias("table_name"),
        layer.named(df.columns[0]).alias("feature_id"),
    ]
