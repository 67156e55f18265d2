"""Repairs invalid polygons that overlays would otherwise exclude. No other job repairs them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.layer import BBOX, GEOMETRY, PROBLEM
from terralap.operators.dissolve import union_measures
from terralap.operators.groups import union_all
from terralap.session import kept, run_concurrently
from terralap.sources.tables import LAYER_TABLES, ParquetTables
from terralap.sources.workspace import Workspace

REPAIRS = "repairs"
STILL_UNUSABLE = "still_unusable"
ORIGINAL = "_original"
POLYGON_TABLES = tuple(
    name for name in LAYER_TABLES if name not in ("roads", "watercourses")
)

log = logging.getLogger(__name__)


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Return a 2D polygon layer with each invalid geometry repaired by ``st.repair``.

    The ``_original`` column holds the input geometry for repaired rows and is null otherwise. A
    geometry with no area becomes empty and therefore remains unusable.
    """
    is_invalid = F.col(PROBLEM) == "invalid"
    repaired = F.col("_land")
    repair_expr = F.when(is_invalid, st.inspect_wkb(st.repair(GEOMETRY)))
    geometry_2d = F.coalesce(repaired.geometry, st.force2d(GEOMETRY))
    return (
        polygons.withColumn("_land", layer.evaluate_once(repair_expr))
        .withColumn(ORIGINAL, F.when(is_invalid, F.col(GEOMETRY)))
        .withColumns(
            {
                BBOX: F.when(is_invalid, repaired.bbox).otherwise(F.col(BBOX)),
                PROBLEM: F.when(is_invalid, repaired.problem).otherwise(F.col(PROBLEM)),
                GEOMETRY: layer.as_geometry(geometry_2d, layer.srid_of(polygons)),
            }
        )
        .drop("_land")
    )


def repair_layers(layers: Mapping[str, DataFrame], workspace: Workspace) -> DataFrame:
    """Repair polygon layers, write each in full under its name, and return the ``repairs`` table.

    ``repairs`` has one row per repaired geometry: ``table_name``, ``feature_id`` (the source row's
    first column), the ``original`` geometry and its ``fault``, and the new geometry with its
    measurements. It is written first so that no original is ever lost. ``still_unusable`` lists the
    geometries that could not be repaired.
    """
    if conflicting_names := {REPAIRS, STILL_UNUSABLE} & layers.keys():
        raise ValueError(
            f"No layer can be called {min(conflicting_names)}, which is the name of a report"
        )
    spark = workspace.spark
    repair_tasks = [
        partial(kept, repair_polygons(layer.rename_geometry(df)))
        for df in layers.values()
    ]
    repaired_layers = dict(zip(layers, run_concurrently(spark, *repair_tasks)))
    features_df = union_all(
        [_select_repair_columns(name, df) for name, df in repaired_layers.items()]
    )

    audit_columns = F.col(ORIGINAL).alias("original"), st.inspect_wkb(
        ORIGINAL
    ).detail.alias("fault")
    changed_df = features_df.where(F.isnotnull(ORIGINAL))
    repairs_df = changed_df.select(
        "table_name", "feature_id", *audit_columns, *union_measures()
    )
    repairs_df = workspace.replace(REPAIRS, repairs_df)
    unrepairable_df = features_df.where(F.isnotnull(PROBLEM)).select(
        "table_name", "feature_id", PROBLEM
    )
    unusable_df, *_ = run_concurrently(
        spark,
        partial(
            workspace.replace,
            STILL_UNUSABLE,
            unrepairable_df.withColumnRenamed(PROBLEM, "problem"),
        ),
        *[
            partial(workspace.replace, name, df.drop(ORIGINAL))
            for name, df in repaired_layers.items()
        ],
    )
    if count := unusable_df.count():
        log.warning(
            "%d shapes stay unusable; see %s/%s",
            count,
            workspace.folder,
            STILL_UNUSABLE,
        )
    return repairs_df


def repair_polygon_layers(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = POLYGON_TABLES,
    workspace: str | None = None,
) -> DataFrame:
    """Write the polygon tables with invalid geometries repaired, and return one row per repair."""
    tables = ParquetTables(spark, data_dir)
    layers = {name: tables.layer(name) for name in table_names}
    return repair_layers(layers, Workspace(spark, workspace)).drop("original", "fault")


def _select_repair_columns(table_name: str, df: DataFrame) -> DataFrame:
    feature_id = layer.named(df.columns[0]).alias("feature_id")
    return df.select(
        F.lit(table_name).alias("table_name"), feature_id, ORIGINAL, PROBLEM, GEOMETRY
    )
