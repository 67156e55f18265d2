"""Run the woodlot study as a batch over project folders, each with its own GIS files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions.units import hectares, to_hundredths
from terralap.operators.groups import salted_join, union_all
from terralap.operators.join import (
    PAIR_COUNT,
    RIGHT_GEOMETRY,
    counted_join,
    spatial_join,
)
from terralap.plans.overlaps import intersection_area
from terralap.plans.selections import (
    AOI_LAYER,
    DEFERRAL_DISTANCE,
    DRAFT_HABITAT,
    HABITAT_RETENTION,
    WOODLOT_DISTANCE,
)
from terralap.plans.woodlot_report import (
    DEFERRAL_AREA,
    RETENTION_AREA,
    WOODLOT_AREA,
    measured_woodlots,
)
from terralap.session import checkpoint, new_temp_path, run_concurrently
from terralap.sources.report import write_report
from terralap.sources.tables import ParquetTables, Tables
from terralap.sources.vector_files import (
    ANY_GEODATABASE,
    RECORD_NUMBER,
    SOURCE,
    VectorPath,
    VectorScan,
    list_files,
    report_undecodable,
)
from terralap.sources.workspace import Workspace

UNUSABLE_AOIS = "unusable_aois"

_STUDY = "_study"

log = logging.getLogger(__name__)


def project_folder_reports(
    spark: SparkSession,
    folders: Sequence[str],
    data_dir: str,
    aoi: str = f"*.gdb/{AOI_LAYER}",
    draft_habitat: str = f"*.gdb/{DRAFT_HABITAT}",
    retention: str = f"*.gdb/{HABITAT_RETENTION}",
    woodlot_distance: float = WOODLOT_DISTANCE,
    deferral_distance: float = DEFERRAL_DISTANCE,
    workspace: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Report deferral and retention hectares in the woodlots near each project's AOI.

    By default, every geodatabase under ``folders`` with readable AOI and retention layers is
    treated as a study. With paths such as ``inputs/aoi.shp`` or ``data.gdb/aoi``, each folder
    containing those paths is a study instead. A study's AOI is the first feature in its AOI layer.
    Studies without a usable AOI are recorded in ``unusable_aois``.
    """
    patterns = {
        AOI_LAYER: aoi,
        DRAFT_HABITAT: draft_habitat,
        HABITAT_RETENTION: retention,
    }
    paths = {name: VectorPath.parse(path) for name, path in patterns.items()}
    store = Workspace(spark, workspace)
    scan = VectorScan.of(
        list_files(spark, *folders), {path.layer_name for path in paths.values()}
    )

    def build_study_key(name: str, source_column: str) -> Column:
        if all(path.stem == ANY_GEODATABASE for path in paths.values()):
            return F.col(source_column).alias(_STUDY)
        depth = paths[name].stem.count("/") + 1
        return F.regexp_replace(source_column, f"(/[^/]+){{{depth}}}$", "").alias(
            _STUDY
        )

    def find_studies_with_layer(name: str) -> DataFrame:
        return scan.where(paths[name].matches()).sound_sources.select(
            build_study_key(name, "source")
        )

    studies = checkpoint(
        find_studies_with_layer(AOI_LAYER).intersect(
            find_studies_with_layer(HABITAT_RETENTION)
        )
    )

    def load_layer(name: str) -> DataFrame:
        features = (
            scan.where(paths[name].matches())
            .to_layer()
            .select(build_study_key(name, SOURCE), "*")
        )
        return store.replace(name, features.join(studies, _STUDY, "left_semi"))

    _, *stored_layers = run_concurrently(
        spark,
        partial(scan.report_damage, store),
        *[partial(load_layer, name) for name in patterns],
    )
    layers = dict(zip(patterns, stored_layers))
    report_undecodable(store, layers)
    aois = _select_first_features(layers[AOI_LAYER])
    studies_without_aoi = studies.join(aois, _STUDY, "left_anti").toDF("source")
    if count := store.replace(UNUSABLE_AOIS, studies_without_aoi).count():
        log.warning(
            "%d studies have no usable AOI; see %s/%s",
            count,
            store.folder,
            UNUSABLE_AOIS,
        )

    tables = ParquetTables(spark, data_dir)
    distances = (woodlot_distance, deferral_distance)
    overlaps = checkpoint(
        _compute_overlaps(tables, aois, layers[HABITAT_RETENTION], *distances)
    )
    area_columns = WOODLOT_AREA, DEFERRAL_AREA, RETENTION_AREA
    area_sums = [
        (F.sum(to_hundredths(F.col(column))) / 100).alias(column)
        for column in area_columns
    ]
    sheets = {
        "woodlots": overlaps,
        "totals": overlaps.groupBy("source").agg(*area_sums),
    }
    write_report(
        sheets, report_folder or new_temp_path(spark, "reports"), "project_reports"
    )
    return overlaps


def _select_first_features(features: DataFrame) -> DataFrame:
    min_record_numbers = features.groupBy(_STUDY).agg(
        F.min(RECORD_NUMBER).alias(RECORD_NUMBER)
    )
    first_features = salted_join(
        layer.filter_usable(features),
        min_record_numbers,
        [_STUDY, RECORD_NUMBER],
        "left_semi",
    )
    return checkpoint(layer.select(first_features, _STUDY))


def _compute_overlaps(
    tables: Tables,
    aois: DataFrame,
    retention: DataFrame,
    woodlot_distance: float,
    deferral_distance: float,
) -> DataFrame:
    """Compute overlaps for all studies in a single join, with the study as a join key."""
    group_keys = [_STUDY, "map_label", WOODLOT_AREA]
    constraint_types = (DEFERRAL_AREA, RETENTION_AREA)

    def join_to_nearby_aois(features: DataFrame, distance: float) -> DataFrame:
        return checkpoint(spatial_join(features, aois, distance).drop(RIGHT_GEOMETRY))

    woodlots, deferrals = run_concurrently(
        aois.sparkSession,
        partial(
            join_to_nearby_aois,
            layer.select(measured_woodlots(tables), *group_keys[1:]),
            woodlot_distance,
        ),
        partial(
            join_to_nearby_aois,
            layer.select(tables.layer("deferral_areas")),
            deferral_distance,
        ),
    )
    constraints = [
        layer.select(df, F.col(_STUDY).alias("owner"), F.lit(kind).alias("kind"))
        for kind, df in zip(constraint_types, (deferrals, retention))
    ]
    pairs = counted_join(woodlots, union_all(constraints)).where(f"{_STUDY} = owner")
    overlap_hundredths = to_hundredths(hectares(intersection_area())) * F.col(
        PAIR_COUNT
    )
    return (
        union_all(
            [
                pairs.select(*group_keys, "kind", overlap_hundredths.alias("shared")),
                woodlots.select(*group_keys),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            *[
                F.expr(f"sum(if(kind = '{kind}', shared, NULL)) / 100 AS {kind}")
                for kind in constraint_types
            ]
        )
        .withColumnRenamed(_STUDY, "source")
    )
