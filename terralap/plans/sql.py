"""Runs user-supplied SQL over named layers, with the ``st_*`` functions and a bound AOI parameter.

A ``JOIN ... ON ST_Intersects(...)`` or ``ST_DWithin(...)`` between any layers or subqueries runs as
a grid join (see ``operators.sql_joins``). So do these predicates in a ``WHERE`` clause: in a comma
join, within ``EXISTS``, or against the union of a subquery (see ``operators.sql_filters``). As a
shorthand, any two layers are also available as spatially joined views, whose names are quoted in
backticks::

    SELECT roads.road_surface, ST_Length(ST_Intersection(roads.geometry, zones.geometry))
    FROM `roads JOIN zones`

A view has one struct per layer. ```a LEFT JOIN b``` keeps the unmatched rows of ``a``, with a null
``b``. ```a JOIN b WITHIN 500``` matches geometries up to 500 m apart, and in the self-join
```a JOIN a``` the second struct is named ``other``.

For any other form of join, a query can build the grid explicitly with a chosen cell size::

    FROM (SELECT *, explode(ST_Cells(geometry, 4096)) AS cell FROM roads) r
    JOIN (SELECT *, explode(ST_Cells(geometry, 4096)) AS cell FROM zones) z
      ON ST_Owns_Pair(r.cell, z.cell)
    WHERE ST_Intersects(r.geometry, z.geometry)
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions.registry import register
from terralap.layer import GEOMETRY
from terralap.operators.aoi import Aoi
from terralap.operators.groups import union_all
from terralap.operators.join import RIGHT_GEOMETRY, spatial_join, spatial_left_join
from terralap.operators.sql_filters import with_filters_as_joins
from terralap.operators.sql_joins import (
    Scope,
    code_of,
    compares_all_pairs,
    query_on_grid,
)
from terralap.plans.selections import (
    STUDY_TAGS,
    get_area_of_interest,
    get_habitat_by_tags,
)
from terralap.sources.tables import LAYER_TABLES, SRID, ParquetTables
from terralap.sources.workspace import Workspace

_JOIN_VIEW_PATTERN = re.compile(
    r"`((\w+) +(?:(LEFT|INNER) +)?JOIN +(\w+)(?: +WITHIN +(\d+(?:\.\d+)?))?)`",
    re.IGNORECASE,
)
_CREATE_TABLE_PATTERN = re.compile(
    r"(?:\s|--.*\n)*CREATE\s+(OR\s+REPLACE\s+)?TABLE\s+`?(\w+)`?\s+AS\b", re.IGNORECASE
)
# Matches the ::geometry casts used in other SQL dialects, which would be no-ops here.
_GEOMETRY_CAST_PATTERN = re.compile(r"::\s*geometry\b(?!\s*\()", re.IGNORECASE)

log = logging.getLogger(__name__)

ROAD_KM_BY_SURFACE = """
    SELECT road_surface AS group_value,
           count(*) AS feature_count,
           sum(ST_Length(geometry)) / 1000 AS measure
    FROM roads
    WHERE geometry IS NOT NULL
    GROUP BY road_surface
"""

# To avoid skew, tiling spreads a large district across tasks and salting spreads a dense tile.
WOODLOT_HA_BY_DISTRICT = """
    WITH salted AS (
        SELECT admin_district_code, tile.x, tile.y,
               count_if(position = 0) AS woodlots,
               ST_Union_Agg(tile.piece) AS land
        FROM woodlots
        LATERAL VIEW posexplode(ST_Tiles(geometry, 16384)) AS position, tile
        GROUP BY admin_district_code, tile.x, tile.y, pmod(hash(tile.piece), 64)
    ), merged AS (
        SELECT admin_district_code,
               sum(woodlots) AS woodlots,
               ST_Area(ST_Union_Agg(land)) AS area_m2
        FROM salted
        GROUP BY admin_district_code, x, y
    )
    SELECT admin_district_code AS group_value,
           sum(woodlots) AS feature_count,
           sum(area_m2) / 10000 AS measure
    FROM merged
    GROUP BY admin_district_code
"""

TENURE_HA_NEAR_AOI = """
    SELECT tenure_status AS group_value,
           count(*) AS feature_count,
           sum(ST_Area(geometry)) / 10000 AS measure
    FROM tenures
    WHERE ST_DWithin(geometry, :wkb_aoi, 500)
    GROUP BY tenure_status
"""

HARVEST_IN_HABITAT = """
    WITH harvested AS (SELECT * FROM cutblocks WHERE harvest_year >= 2016)
    SELECT DISTINCT b.veg_consolidated_cut_block_id, b.harvest_year, h.wha_tag, h.feature_notes,
           round(ST_Area(b.geometry) / 10000 * 100) / 100 AS ctb_area_ha,
           round(ST_Area(h.geometry) / 10000 * 100) / 100 AS wha_area_ha,
           round(ST_Intersection_Area(b.geometry, h.geometry) / 10000 * 100) / 100
               AS intrsct_area_ha
    FROM harvested b JOIN habitat_areas h ON ST_Intersects(b.geometry, h.geometry)
"""

DEFERRAL_PER_WOODLOT = """
    WITH licensed AS (
        SELECT map_label, geometry FROM woodlots
        WHERE feature_class_skey IN (865, 866) AND life_cycle_status_code <> 'RETIRED'
    )
    SELECT w.map_label,
           round(ST_Area(w.geometry) / 10000 * 100) / 100 AS wdlt_area_ha,
           sum(round(ST_Intersection_Area(w.geometry, d.geometry) / 10000 * 100)) / 100
               AS ofd_area_ha
    FROM licensed w LEFT JOIN deferral_areas d ON ST_Intersects(w.geometry, d.geometry)
    GROUP BY ALL
"""

# Sum areas in whole hundredths of a hectare so that the result does not depend on row order.
PENDING_HABITAT_PER_WATERSHED = """
    WITH pending AS (
        SELECT objectid AS authority_id, map_label, geometry
        FROM harvest_authorities WHERE life_cycle_status_code = 'PENDING'
    ), habitat AS (
        SELECT objectid AS habitat_id, wha_tag, geometry
        FROM habitat_areas WHERE wha_tag IS NOT NULL
    ), at_risk AS (
        SELECT authority_id, habitat_id, map_label, wha_tag, ST_Clip(h.geometry, p.geometry) AS land
        FROM pending p JOIN habitat h ON ST_Intersects(p.geometry, h.geometry)
    ), common AS (
        SELECT r.* EXCEPT (land), w.watershed_feature_id, ST_Clip(w.geometry, r.land) AS land
        FROM at_risk r JOIN watersheds w ON ST_Intersects(r.land, w.geometry)
    ), measured AS (
        SELECT *, round(ST_Area(land) / 10000 * 100) AS shared FROM common
    ), deferrals AS (
        SELECT m.* EXCEPT (land),
               nullif(round(ST_Intersection_Area(m.land, d.geometry) / 10000 * 100), 0) AS deferred
        FROM (SELECT * FROM measured WHERE shared > 0) m
        LEFT JOIN deferral_areas d ON ST_Intersects(m.land, d.geometry)
    )
    SELECT authority_id, habitat_id, watershed_feature_id, map_label, wha_tag,
           shared / 100 AS shared_ha,
           count(deferred) AS deferral_count,
           sum(deferred) / 100 AS deferred_ha
    FROM deferrals
    GROUP BY ALL
"""

UNROADED_HARVEST = """
    WITH study AS (
        SELECT geometry FROM watersheds w
        WHERE EXISTS (SELECT 1 FROM study_habitat h WHERE ST_Intersects(w.geometry, h.geometry))
    ), pending AS (
        SELECT objectid AS authority_id, map_label, geometry
        FROM harvest_authorities WHERE life_cycle_status_code = 'PENDING'
    ), unroaded AS (
        SELECT * FROM pending p
        WHERE ST_Intersects(p.geometry, (SELECT ST_Union_Agg(geometry) FROM study))
          AND NOT EXISTS (SELECT 1 FROM roads r WHERE ST_DWithin(p.geometry, r.geometry, 500))
    )
    SELECT authority_id, map_label, watershed_feature_id,
           round(ST_Intersection_Area(u.geometry, w.geometry) / 10000 * 100) / 100 AS shared_ha
    FROM unroaded u, watersheds w
    WHERE ST_Intersects(u.geometry, w.geometry)
"""

RETENTION_AT_RISK = (
    """CREATE TABLE retention AS
       SELECT * EXCEPT (shape_wkb), ST_FromWKB(shape_wkb) AS geometry
       FROM project_layers WHERE layer_name = 'habitat_retention'""",
    """CREATE TABLE pending AS
       SELECT * EXCEPT (shape_wkt), ST_FromWKT(shape_wkt) AS geometry
       FROM harvest_authorities WHERE life_cycle_status_code = 'PENDING'""",
    """CREATE TABLE retention_at_risk AS
       WITH shared AS (
           SELECT pending.map_label,
                  ST_Collect(ST_Polygons(ST_Intersection(pending.geometry, retention.geometry)))
                      AS land
           FROM `pending JOIN retention`
       ), merged AS (
           SELECT map_label, count(*) AS pair_count, ST_Union_Agg(land) AS geometry
           FROM shared GROUP BY map_label
       )
       SELECT map_label, pair_count, ST_Area(geometry) AS area_m2, geometry FROM merged""",
)

OVERLAYS = {"ctb_harvested_wha": HARVEST_IN_HABITAT, "wdlts_ofd": DEFERRAL_PER_WOODLOT}
SUMMARIES = {
    "road_km": ROAD_KM_BY_SURFACE,
    "woodlot_ha": WOODLOT_HA_BY_DISTRICT,
    "near_aoi": TENURE_HA_NEAR_AOI,
}


def run_sql_batch(
    spark: SparkSession,
    queries: Mapping[str, str],
    layers: Mapping[str, DataFrame],
    aoi: Aoi | None = None,
    distinct: bool = False,
) -> dict[str, DataFrame]:
    """Return a DataFrame for each named query, in order, optionally deduplicated.

    Queries can reference each layer by name, with unusable geometries replaced by null, and the
    joined views of any two layers. They may use the ``:wkb_aoi`` and ``:srid`` parameters. Existing
    session views are left unchanged. A warning is logged for each query that would still compare
    all pairs of rows.
    """
    parameters = {"wkb_aoi": aoi.usable_shape, "srid": aoi.srid} if aoi else {}
    results = {
        name: _query(spark, name, sql, layers, parameters)
        for name, sql in queries.items()
    }
    return {name: df.distinct() if distinct else df for name, df in results.items()}


def run_sql_script(
    statements: Sequence[str],
    workspace: Workspace,
    inputs: Mapping[str, DataFrame] | None = None,
    srid: int = layer.UNKNOWN_SRID,
) -> DataFrame:
    """Run statements in order over ``inputs`` and the workspace tables; return the last result.

    ``CREATE [OR REPLACE] TABLE name AS query`` stores a result for later statements and runs. If it
    has a binary ``geometry`` column, it becomes a 2D layer with the EPSG code ``srid``.
    """
    if not statements:
        raise ValueError("There is no statement to run")
    for statement in statements:
        referenced_tables = [
            name for name in workspace.tables() if name.lower() in statement.lower()
        ]
        layers = {
            **(inputs or {}),
            **{name: workspace.read(name) for name in referenced_tables},
        }
        if create_match := _CREATE_TABLE_PATTERN.match(statement):
            or_replace, name = create_match.groups()
            if not or_replace:
                workspace.require_absent(name)
            df = _query(
                workspace.spark, name, statement[create_match.end() :], layers, {}
            )
            if (GEOMETRY, "binary") in [
                (column.lower(), dtype) for column, dtype in df.dtypes
            ]:
                df = layer.from_wkb(df, GEOMETRY, srid)
            result = layer.drop_helper_columns(workspace.replace(name, df))
        else:
            result = _query(workspace.spark, "The query", statement, layers, {})
    return result


def query_workspace(
    spark: SparkSession, workspace: str, sql: Sequence[str], data_dir: str | None = None
) -> DataFrame:
    """Run SQL statements over a workspace and, if provided, the layers in ``data_dir``."""
    tables = ParquetTables(spark, data_dir)
    inputs = {name: tables.layer(name) for name in LAYER_TABLES if data_dir}
    return run_sql_script(sql, Workspace(spark, workspace), inputs)


def sql_overlay_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two SQL overlay analyses: harvest in habitat and deferral area per woodlot."""
    tables = ParquetTables(spark, data_dir)
    table_names = "cutblocks", "habitat_areas", "woodlots", "deferral_areas"
    return _union_query_results(
        run_sql_batch(
            spark, OVERLAYS, {name: tables.layer(name) for name in table_names}
        )
    )


def sql_multi_layer_overlay(
    spark: SparkSession, data_dir: str, sql: str = PENDING_HABITAT_PER_WATERSHED
) -> DataFrame:
    """Run SQL over any layers; by default, report pending harvest in habitat and its deferred area."""
    tables = ParquetTables(spark, data_dir)
    layers = {name: tables.layer(name) for name in LAYER_TABLES if name in sql.lower()}
    return run_sql_batch(spark, {"The query": sql}, layers)["The query"]


def sql_unroaded_harvest(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = STUDY_TAGS
) -> DataFrame:
    """Return pending harvest needing new roads in the study watersheds, per intersecting watershed.

    An authority is included in full if it intersects a watershed that has habitat with one of the
    ``tags``, and no road lies within 500 m. Unusable geometries are excluded.
    """
    tables = ParquetTables(spark, data_dir)
    layers = {
        name: tables.layer(name)
        for name in ("watersheds", "harvest_authorities", "roads")
    }
    layers["study_habitat"] = get_habitat_by_tags(tables, tags)
    return run_sql_batch(spark, {"The query": UNROADED_HARVEST}, layers)["The query"]


def sql_build_layers(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build three layers with SQL and return the last: retention habitat per pending permit."""
    tables = ParquetTables(spark, data_dir)
    inputs = {
        name: tables.table(name) for name in ("project_layers", "harvest_authorities")
    }
    return run_sql_script(RETENTION_AT_RISK, Workspace(spark, workspace), inputs, SRID)


def spatial_sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three SQL summaries: road length, woodlot area and tenures near the AOI."""
    tables = ParquetTables(spark, data_dir)
    layers = {name: tables.layer(name) for name in ("roads", "woodlots", "tenures")}
    return _union_query_results(
        run_sql_batch(spark, SUMMARIES, layers, get_area_of_interest(tables))
    )


def _union_query_results(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(F.lit(name).alias("query_name"), "*")
            for name, df in results.items()
        ]
    )


def _query(
    spark: SparkSession,
    query_name: str,
    sql: str,
    layers: Mapping[str, DataFrame],
    parameters: dict,
) -> DataFrame:
    layers_by_lower_name = {layer_name.lower(): df for layer_name, df in layers.items()}
    for cast_match in reversed(list(_GEOMETRY_CAST_PATTERN.finditer(code_of(sql)))):
        sql = sql[: cast_match.start()] + sql[cast_match.end() :]
    with closing(Scope(register(spark), parameters)) as scope:
        for layer_name, df in layers_by_lower_name.items():
            scope.add_table(df, layer_name)
        for view_name, left, join_type, right, distance_m in set(
            _JOIN_VIEW_PATTERN.findall(sql.lower())
        ):
            if unknown_layers := {left, right} - layers_by_lower_name.keys():
                raise ValueError(
                    f"There is no layer {min(unknown_layers)!r} for `{view_name}`"
                )
            join_inputs = layers_by_lower_name[left], layers_by_lower_name[right]
            joined_df = _build_join_view(
                *join_inputs,
                keep_left=join_type == "left",
                within=float(distance_m or 0),
            )
            scope.add(
                joined_df.toDF(left, "other" if left == right else right), view_name
            )
        result = query_on_grid(
            scope, with_filters_as_joins(scope, sql.rstrip().rstrip(";"))
        )
    if compares_all_pairs(result):
        log.warning(
            "%s compares all pairs of rows; use JOIN ... ON ST_Intersects(a, b)",
            query_name,
        )
    return result


def _build_join_view(
    left: DataFrame, right: DataFrame, keep_left: bool, within: float
) -> DataFrame:
    """Spatially join two layers and nest each side's columns in a struct."""
    join_inputs, structs = [], []
    geometries = layer.if_usable(F.col(GEOMETRY)), F.col(RIGHT_GEOMETRY)
    for df, prefix, geometry in zip((left, right), ("left_", "partner_"), geometries):
        attribute_names = layer.attributes(df).columns
        prefixed_columns = [
            layer.named(name).alias(prefix + name) for name in attribute_names
        ]
        join_inputs.append(layer.select(layer.rename_geometry(df), *prefixed_columns))
        unprefixed_columns = [
            layer.named(prefix + name).alias(name) for name in attribute_names
        ]
        structs.append(
            F.struct(*unprefixed_columns, geometry.alias(layer.geometry_column(df)))
        )
    if not keep_left:
        return spatial_join(*join_inputs, within).select(*structs)
    left_struct, right_struct = structs
    return spatial_left_join(*join_inputs, within).select(
        left_struct, F.when(geometries[1].isNotNull(), right_struct)
    )
