"""Watercourse analysis: road crossings, logged length and downstream impact of harvest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import zero_if_null, round_to_hundredths
from terralap.operators.flow import trace_downstream
from terralap.operators.groups import union_all
from terralap.operators.join import counted_join
from terralap.plans.overlaps import with_intersection, with_clipped_lines
from terralap.plans.selections import (
    FIRST_HARVEST_YEAR,
    ROAD_ID,
    WATERCOURSE_ID,
    WATERSHED_ID,
    get_recent_cutblocks,
    get_watercourse_lines,
    get_watershed_zones,
)
from terralap.session import run_concurrently
from terralap.sources.tables import ParquetTables


def road_watercourse_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the separate crossings per watercourse and road, and locate the westernmost."""
    tables = ParquetTables(spark, data_dir)
    pairs = counted_join(
        layer.select(tables.layer("roads"), ROAD_ID), get_watercourse_lines(tables)
    )
    intersections = (
        with_intersection(pairs)
        .groupBy(WATERCOURSE_ID, ROAD_ID)
        .agg(st.union_agg("shared").alias("shared"))
    )
    return intersections.withColumn(
        "first", layer.evaluate_once(st.min_vertex("shared"))
    ).select(
        WATERCOURSE_ID,
        ROAD_ID,
        st.place_count("shared").cast("bigint").alias("crossing_count"),
        "first.x",
        "first.y",
    )


def logged_watercourse_length(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Return watercourse length in metres per watershed, in total and within recent cutblocks."""
    tables = ParquetTables(spark, data_dir)
    watersheds = get_watershed_zones(tables)

    def get_clipped_intervals(
        zones: DataFrame, keys: list[str], alias: str
    ) -> DataFrame:
        pairs = counted_join(get_watercourse_lines(tables), layer.select(zones, *keys))
        per_line = with_clipped_lines(pairs).groupBy(WATERCOURSE_ID, *keys)
        return per_line.agg(st.interval_union_agg("stretches").alias(alias))

    watershed_intervals, harvest_intervals = run_concurrently(
        spark,
        partial(get_clipped_intervals, watersheds, [WATERSHED_ID], "in_watershed"),
        partial(
            get_clipped_intervals,
            get_recent_cutblocks(tables, first_year),
            [],
            "in_harvest",
        ),
    )
    lengths = watershed_intervals.join(
        harvest_intervals, WATERCOURSE_ID, "left"
    ).select(
        WATERSHED_ID,
        st.interval_length("in_watershed").alias("whole"),
        st.interval_overlap_length("in_watershed", "in_harvest").alias("logged"),
    )
    total_length = zero_if_null(F.sum("whole"))
    logged_length = F.least(zero_if_null(F.sum("logged")), total_length)
    return (
        union_all([lengths, watersheds.select(WATERSHED_ID)])
        .groupBy(WATERSHED_ID)
        .agg(
            round_to_hundredths(total_length).alias("watercourse_m"),
            round_to_hundredths(logged_length).alias("logged_m"),
        )
    )


def downstream_of_harvest(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_HARVEST_YEAR
) -> DataFrame:
    """Return watercourses intersecting or downstream of recent harvest, and how far downstream."""
    tables = ParquetTables(spark, data_dir)
    watercourses = get_watercourse_lines(tables)
    pairs = counted_join(
        watercourses, layer.select(get_recent_cutblocks(tables, first_year))
    )
    return trace_downstream(
        watercourses, WATERCOURSE_ID, pairs.select(WATERCOURSE_ID).distinct()
    )
