"""Jobs that maintain the current version of each cutblock and compare snapshots over time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap.functions import st
from terralap.layer import GEOMETRY
from terralap.operators.groups import latest
from terralap.plans.selections import (
    CUTBLOCK_ID,
    FIRST_HARVEST_YEAR,
    filter_harvested_since,
)
from terralap.sources.tables import WKT_COLUMN, ParquetTables, to_layer
from terralap.sources.workspace import Workspace

CURRENT_CUTBLOCKS = "current_cutblocks"
# The highest version by VERSION_ORDER is current. The raw WKT is kept only as a tiebreaker.
_SOURCE_WKT = "_delivered_wkt"
VERSION_ORDER = ("updated_at", "harvest_year", _SOURCE_WKT, "data_source")

MID_2024 = datetime(2024, 7, 1, tzinfo=timezone.utc)


def to_versioned_layer(cutblocks: DataFrame) -> DataFrame:
    """Convert rows of the cutblocks table to a layer with all ``VERSION_ORDER`` columns."""
    return to_layer(cutblocks.withColumn(_SOURCE_WKT, F.col(WKT_COLUMN)))


def merge_versions(
    versions: DataFrame, workspace: Workspace, batch_id: int | None = None
) -> DataFrame:
    """Upsert new and revised cutblocks into ``current_cutblocks``, and return that layer.

    A late-arriving older version never overwrites a newer one.
    """
    return workspace.upsert(
        CURRENT_CUTBLOCKS, versions, [CUTBLOCK_ID], VERSION_ORDER, batch_id
    )


def get_recent_harvest_snapshot(cutblocks: DataFrame, first_year: int) -> DataFrame:
    """Take the latest record for each cutblock, then filter to harvests since ``first_year``."""
    versions = cutblocks.withColumnRenamed(WKT_COLUMN, _SOURCE_WKT)
    current = latest(versions, [CUTBLOCK_ID], VERSION_ORDER)
    return filter_harvested_since(current, first_year).withColumnRenamed(
        _SOURCE_WKT, WKT_COLUMN
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cutblocks added, removed or changed between two snapshots with unique IDs.

    Geometries are compared by their vertices, so WKT formatting is ignored and all geometries
    without vertices are equal. WKT is parsed only when the strings differ.
    """
    before, after = (
        snapshot.selectExpr(
            CUTBLOCK_ID, f"harvest_year AS {name}_year", f"{WKT_COLUMN} AS {name}_wkt"
        ).withColumn(f"in_{name}", F.lit(True))
        for name, snapshot in (("old", old), ("new", new))
    )
    same_wkt = F.equal_null("old_wkt", "new_wkt")
    same_geometry = same_wkt | F.equal_null(
        _canonical_geometry("old_wkt"), _canonical_geometry("new_wkt")
    )
    change_kind = F.expr(
        "CASE WHEN in_old AND in_new THEN 'changed' WHEN in_new THEN 'added' END"
    )
    return (
        before.join(after, CUTBLOCK_ID, "full")
        .select(
            CUTBLOCK_ID,
            F.coalesce(change_kind, F.lit("removed")).alias("change_kind"),
            "old_year",
            "new_year",
            F.when(F.expr("in_old AND in_new"), ~same_geometry).alias("shape_changed"),
        )
        .where(
            "change_kind <> 'changed' OR old_year IS DISTINCT FROM new_year OR shape_changed"
        )
    )


def diff_cutblock_extracts(
    spark: SparkSession,
    data_dir: str,
    since: datetime = MID_2024,
    first_year: int = FIRST_HARVEST_YEAR,
) -> DataFrame:
    """Diff the recent harvest extract against its state at ``since``. Row counts miss changes."""
    cutblocks = ParquetTables(spark, data_dir).table("cutblocks")
    baseline = cutblocks.where(
        F.isnull("updated_at") | (F.col("updated_at") < F.lit(since))
    )
    return diff_snapshots(
        *[get_recent_harvest_snapshot(df, first_year) for df in (baseline, cutblocks)]
    )


def _canonical_geometry(wkt_column: str) -> Column:
    return st.canonicalize(st.inspect_wkt(wkt_column)[GEOMETRY])
