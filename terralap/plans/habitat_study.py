"""Habitat study: harvest and road disturbance in and around a set of habitat areas.

The study watersheds are those that intersect a habitat area with one of the study's tags. They act
as the spatial filter for all other extracts, which keep whole features without clipping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.operators.dissolve import FEATURE_COUNT, dissolve, union_measures
from terralap.operators.groups import union_all
from terralap.operators.join import counted_join, spatial_semi_join
from terralap.plans import overlaps
from terralap.plans.quality import report_unusable
from terralap.plans.selections import (
    FIRST_HARVEST_YEAR,
    ROAD_ID,
    STUDY_TAGS,
    WATERCOURSE_ID,
    WATERSHED_ID,
    get_pending_authorities,
    get_recent_cutblocks,
    get_habitat_by_tags,
    get_watercourse_lines,
    get_watershed_zones,
)
from terralap.session import kept, run_concurrently
from terralap.sources.file_tables import FileTables
from terralap.sources.tables import ParquetTables, Tables, to_layer
from terralap.sources.workspace import Workspace

# Maps each analysis name to its function, stored feature layer and stored zone layer.
ANALYSES = {
    "ctb_harvested_wha": (overlaps.harvested_in_habitat, "harvested_ctb", "wha"),
    "ctb_harvested_wshd": (
        overlaps.harvested_in_watersheds,
        "harvested_ctb",
        "watersheds",
    ),
    "ctb_approved_wha": (overlaps.pending_in_habitat, "approved_ctb", "wha"),
    "ctb_approved_wshd": (overlaps.pending_in_watersheds, "approved_ctb", "watersheds"),
    "road_density_wha": (overlaps.roads_in_habitat, "roads", "wha"),
    "road_density_wshd": (overlaps.roads_in_watersheds, "roads", "watersheds"),
}
_STACKED_COLUMNS = (
    "analysis",
    *overlaps.CUTBLOCK_COLUMNS,
    *overlaps.AUTHORITY_COLUMNS,
    ROAD_ID,
    *overlaps.HABITAT_COLUMNS,
    WATERSHED_ID,
    "ctb_area_ha",
    "wha_area_ha",
    "wsh_area_ha",
    "intrsct_area_ha",
    "wsh_area_sqkm",
    "rds_length_km",
)


def run_habitat_study(
    tables: Tables,
    workspace: Workspace,
    tags: Sequence[str] = STUDY_TAGS,
    first_year: int = FIRST_HARVEST_YEAR,
    force: bool = False,
) -> dict[str, DataFrame]:
    """Write the roads and five extracts, and return the six analysis results keyed by name.

    An existing layer is reused if its row count and column names still match, so an interrupted run
    can resume. ``force`` overwrites all layers. Features excluded for unusable geometries are
    recorded in the ``unusable_shapes`` table. Each input is read and parsed once.
    """
    source_layers = {
        "habitat_areas": get_habitat_by_tags(tables, tags),
        "watersheds": tables.layer("watersheds"),
        "cutblocks": layer.select(
            get_recent_cutblocks(tables, first_year), *overlaps.CUTBLOCK_COLUMNS
        ),
        "harvest_authorities": get_pending_authorities(tables),
        "watercourses": get_watercourse_lines(tables),
    }
    parsed = run_concurrently(
        workspace.spark, *[partial(kept, df) for df in source_layers.values()]
    )
    inputs = dict(zip(source_layers, parsed))

    def refresh_layer(
        name: str, df: DataFrame, count_source: DataFrame | None = None
    ) -> DataFrame:
        workspace.refresh(name, df, force, count_source)
        return workspace.read(name)

    def refresh_zones() -> None:
        habitat = refresh_layer(
            "wha", layer.select(inputs["habitat_areas"], *overlaps.HABITAT_COLUMNS)
        )
        zones = layer.select(layer.filter_usable(inputs["watersheds"]), WATERSHED_ID)
        refresh_layer("watersheds", spatial_semi_join(zones, habitat, key=WATERSHED_ID))

    def refresh_masked_layer(name: str, df: DataFrame, key: str | None = None) -> None:
        refresh_layer(
            name, spatial_semi_join(df, workspace.read("watersheds"), key=key)
        )

    def run_analysis(name: str) -> DataFrame:
        analysis_fn, feature_table, zone_table = ANALYSES[name]
        return analysis_fn(workspace.read(feature_table), workspace.read(zone_table))

    authorities = layer.select(
        inputs["harvest_authorities"], *overlaps.AUTHORITY_COLUMNS
    )
    refresh_roads = partial(
        refresh_layer,
        "roads",
        tables.layer("roads"),
        count_source=tables.table("roads"),
    )
    _, roads = run_concurrently(workspace.spark, refresh_zones, refresh_roads)
    run_concurrently(
        workspace.spark,
        partial(report_unusable, workspace, inputs | {"roads": roads}),
        partial(refresh_masked_layer, "harvested_ctb", inputs["cutblocks"]),
        partial(refresh_masked_layer, "approved_ctb", authorities),
        partial(
            refresh_masked_layer, "streams", inputs["watercourses"], WATERCOURSE_ID
        ),
    )
    results = run_concurrently(
        workspace.spark, *[partial(run_analysis, name) for name in ANALYSES]
    )
    return dict(zip(ANALYSES, results))


def find_intersecting_watersheds(tables: Tables, habitat: DataFrame) -> DataFrame:
    """Return a layer of the watersheds that intersect any of the given habitat areas."""
    return spatial_semi_join(get_watershed_zones(tables), habitat, key=WATERSHED_ID)


def habitat_disturbance_study(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    first_year: int = FIRST_HARVEST_YEAR,
    workspace: str | None = None,
    force: bool = False,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the full habitat study and union the results of its six analyses.

    ``files`` optionally overrides input layers with GIS files, such as {"roads": "roads.shp"}.
    """
    tables = FileTables(spark, files or {}, ParquetTables(spark, data_dir))
    results = run_habitat_study(
        tables, Workspace(spark, workspace), tags, first_year, force
    )
    labelled = [df.withColumn("analysis", F.lit(name)) for name, df in results.items()]
    return union_all(labelled).select(*_STACKED_COLUMNS)


def watersheds_touching_habitat(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = STUDY_TAGS
) -> DataFrame:
    """Return the distinct IDs of the study watersheds."""
    tables = ParquetTables(spark, data_dir)
    pairs = counted_join(
        get_watershed_zones(tables), layer.select(get_habitat_by_tags(tables, tags))
    )
    return pairs.select(WATERSHED_ID).distinct()


def extract_habitat_areas(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the study's habitat areas to ``wha``, including those with unusable geometries."""
    habitat = get_habitat_by_tags(ParquetTables(spark, data_dir), tags)
    extract = layer.select(habitat, *overlaps.HABITAT_COLUMNS)
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("wha", extract)
    )


def extract_watersheds(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the study watersheds to ``watersheds``. The semi join supports any number of IDs."""
    watershed_ids = watersheds_touching_habitat(spark, data_dir, tags)
    watersheds = (
        ParquetTables(spark, data_dir)
        .table("watersheds")
        .join(watershed_ids, WATERSHED_ID, "left_semi")
    )
    extract = layer.select(to_layer(watersheds), WATERSHED_ID)
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("watersheds", extract)
    )


def extract_harvested_cutblocks(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    first_year: int = FIRST_HARVEST_YEAR,
    workspace: str | None = None,
) -> DataFrame:
    """Write the recent cutblocks that intersect the study watersheds to ``harvested_ctb``."""
    tables = ParquetTables(spark, data_dir)
    cutblocks = layer.select(
        get_recent_cutblocks(tables, first_year), *overlaps.CUTBLOCK_COLUMNS
    )
    extract = spatial_semi_join(cutblocks, _build_study_mask(tables, tags))
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("harvested_ctb", extract)
    )


def extract_pending_authorities(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the pending authorities that intersect the study watersheds to ``approved_ctb``."""
    tables = ParquetTables(spark, data_dir)
    authorities = layer.select(
        get_pending_authorities(tables), *overlaps.AUTHORITY_COLUMNS
    )
    extract = spatial_semi_join(authorities, _build_study_mask(tables, tags))
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("approved_ctb", extract)
    )


def extract_watercourses(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = STUDY_TAGS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the watercourses that intersect the study watersheds to ``streams`` as 2D lines."""
    tables = ParquetTables(spark, data_dir)
    mask = _build_study_mask(tables, tags)
    extract = spatial_semi_join(get_watercourse_lines(tables), mask, key=WATERCOURSE_ID)
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace("streams", extract)
    )


def dissolve_study_mask(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = STUDY_TAGS
) -> DataFrame:
    """Dissolve the study watersheds into a single study area geometry."""
    mask = dissolve(_build_study_mask(ParquetTables(spark, data_dir), tags))
    return mask.select(F.col(FEATURE_COUNT).alias("watershed_count"), *union_measures())


def _build_study_mask(tables: Tables, tags: Sequence[str]) -> DataFrame:
    return kept(find_intersecting_watersheds(tables, get_habitat_by_tags(tables, tags)))
