"""Jobs that ingest tables into a workspace as layers, then profile and query them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.layer import BBOX, GEOMETRY, PROBLEM
from terralap.operators.aoi import search_window
from terralap.operators.groups import union_all
from terralap.plans.overlaps import AUTHORITY_COLUMNS, CUTBLOCK_COLUMNS, HABITAT_COLUMNS
from terralap.plans.selections import (
    FIRST_HARVEST_YEAR,
    ROAD_ID,
    WATERSHED_ID,
    get_pending_authorities,
    get_recent_cutblocks,
    get_watercourse_lines,
)
from terralap.session import run_concurrently
from terralap.sources.tables import ParquetTables, Tables
from terralap.sources.workspace import Workspace

log = logging.getLogger(__name__)


class LoadedBatch(NamedTuple):
    """A batch load result: one log row per table, and each table's non-geometry attributes."""

    log: DataFrame
    attributes: dict[str, DataFrame]


def load_batch(
    extracts: Mapping[str, DataFrame], workspace: Workspace, force: bool = False
) -> LoadedBatch:
    """Write each extract as a named layer. Rerunning an interrupted load skips completed tables."""
    actions = workspace.refresh_all(extracts, force)
    stored_layers = {name: workspace.read(name) for name in extracts}
    log_entries = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(actions[name]).alias("action"),
            F.count("*").alias("row_count"),
            F.lit(len(layer.visible_columns(df))).cast("bigint").alias("column_count"),
            F.count_if(F.isnull(GEOMETRY)).alias("null_geometry_count"),
        )
        for name, df in stored_layers.items()
    ]
    attributes = {name: layer.attributes(df) for name, df in stored_layers.items()}
    return LoadedBatch(union_all(log_entries), attributes)


def build_full_map_extracts(
    tables: Tables, first_year: int = FIRST_HARVEST_YEAR
) -> dict[str, DataFrame]:
    """Return the habitat study's five extracts for the full map extent, keyed by table name."""
    return {
        "wha": layer.select(tables.layer("habitat_areas"), *HABITAT_COLUMNS),
        "watersheds": layer.select(tables.layer("watersheds"), WATERSHED_ID),
        "harvested_ctb": layer.select(
            get_recent_cutblocks(tables, first_year), *CUTBLOCK_COLUMNS
        ),
        "approved_ctb": layer.select(
            get_pending_authorities(tables), *AUTHORITY_COLUMNS
        ),
        "streams": get_watercourse_lines(tables),
    }


def ingest(features: DataFrame, name: str, workspace: Workspace) -> DataFrame:
    """Create or replace a layer, recording rows with unreadable geometry in ``<name>_unreadable``.

    Returns the stored attributes, bounding box coordinates and geometry.
    """
    stored = workspace.replace(name, features)
    unreadable = layer.attributes(stored.where(F.col(PROBLEM) == "unreadable"))
    if count := workspace.replace(f"{name}_unreadable", unreadable).count():
        log.warning(
            "%d shapes of %s are unreadable, and were stored as null", count, name
        )
    return stored.select(*map(layer.named, unreadable.columns), f"{BBOX}.*", GEOMETRY)


def ingest_wkt_layer(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the cutblocks as a layer, parsing their WKT geometries."""
    cutblocks = ParquetTables(spark, data_dir).layer("cutblocks")
    return ingest(cutblocks, "cutblocks", Workspace(spark, workspace))


def ingest_wkb_layer(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the roads as a 2D layer, parsing WKB with mixed byte orders and dimensions."""
    roads = ParquetTables(spark, data_dir).layer("roads")
    return ingest(roads, "roads", Workspace(spark, workspace))


def profile_layers(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = (
        "watersheds",
        "cutblocks",
        "woodlots",
        "tenures",
        "roads",
    ),
    workspace: str | None = None,
) -> DataFrame:
    """Write tables as layers and return the type and null count of each workspace column."""
    tables = ParquetTables(spark, data_dir)
    store = Workspace(spark, workspace)
    run_concurrently(
        spark,
        *[partial(store.replace, name, tables.layer(name)) for name in table_names],
    )
    return store.profile()


def spatial_layout_search(
    spark: SparkSession,
    data_dir: str,
    window: Sequence[float] = (404_000.0, 352_000.0, 414_000.0, 358_000.0),
    workspace: str | None = None,
) -> DataFrame:
    """Write the roads with spatial clustering and return those that intersect ``window``.

    ``window`` is a bounding box given as (xmin, ymin, xmax, ymax).
    """
    roads = ParquetTables(spark, data_dir).layer("roads")
    stored = Workspace(spark, workspace).replace("roads", roads, searchable=True)
    return search_window(stored, tuple(window)).select(ROAD_ID, "map_tile", GEOMETRY)
