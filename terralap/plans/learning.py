"""Machine learning jobs: watershed clustering and road class imputation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import zero_if_null
from terralap.layer import BBOX, GEOMETRY
from terralap.operators.coverage import zonal_area
from terralap.operators.groups import union_all
from terralap.operators.models import with_clusters, with_predictions
from terralap.plans.selections import (
    FIRST_HARVEST_YEAR,
    ROAD_CLASS,
    ROAD_ID,
    WATERSHED_ID,
    get_recent_cutblocks,
    get_watershed_zones,
)
from terralap.session import checkpoint
from terralap.sources.tables import ParquetTables
from terralap.sources.workspace import Workspace

log = logging.getLogger(__name__)


def cluster_watersheds_by_disturbance(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_HARVEST_YEAR,
    groups: int = 4,
) -> DataFrame:
    """Cluster watersheds by the fractions of their area covered by recent harvest and by roads."""
    tables = ParquetTables(spark, data_dir)
    watersheds = get_watershed_zones(tables)
    disturbances = {
        "harvest_share": get_recent_cutblocks(tables, first_year),
        "road_share": tables.layer("road_buffers"),
    }
    cover_layers = [
        layer.select(df, F.lit(name).alias("pressure"))
        for name, df in disturbances.items()
    ]
    areas = [
        watersheds.select(WATERSHED_ID, layer.area().alias("area_m2")),
        zonal_area(watersheds, WATERSHED_ID, union_all(cover_layers), ["pressure"]),
    ]

    def covered_fraction(name: str) -> Column:
        covered_m2 = F.sum(F.when(F.col("pressure") == name, F.col("covered_m2")))
        return F.round(
            zero_if_null(F.try_divide(covered_m2, F.max("area_m2"))), 6
        ).alias(name)

    fractions = (
        union_all(areas).groupBy(WATERSHED_ID).agg(*map(covered_fraction, disturbances))
    )
    return with_clusters(checkpoint(fractions), list(disturbances), groups)


def infer_road_class(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Predict every road's class from its geometry and attributes to impute missing values.

    Labelled roads whose ID is divisible by five are held out as the test set. Test accuracy is
    logged and written to the ``road_class_accuracy`` table.
    """
    split = (
        F.when(F.isnull(ROAD_CLASS), "unlabelled")
        .when(F.col(ROAD_ID) % 5 == 0, "test")
        .otherwise("train")
    )
    shape_features = _shape_feature_columns()
    categorical_columns = ["road_surface", "data_source"]
    roads = checkpoint(
        layer.filter_usable(ParquetTables(spark, data_dir).layer("roads"))
        .withColumns(
            {"role": split, "known_class": F.col(ROAD_CLASS), **shape_features}
        )
        .select(ROAD_ID, "role", "known_class", *shape_features, *categorical_columns)
    )
    train = roads.where("role = 'train'")
    predictions = with_predictions(
        roads, train, "known_class", list(shape_features), categorical_columns
    ).select(
        ROAD_ID, "role", "known_class", F.col("predicted").alias("predicted_class")
    )
    metrics = predictions.where("role = 'test'").selectExpr(
        "avg(int(predicted_class = known_class)) AS accuracy", "count(*) AS test_rows"
    )
    stored_metrics = Workspace(spark, workspace).replace("road_class_accuracy", metrics)
    log.info("The accuracy is %s on %d held-out roads", *stored_metrics.first())
    return predictions


def _shape_feature_columns() -> dict[str, Column]:
    """Build log-binned line features, so similar roads collapse into one weighted example."""
    length = st.length(GEOMETRY)
    vertex_count = st.vertex_count(GEOMETRY)
    bbox = F.col(BBOX)
    features = {
        "length": length,
        "vertex_spacing": length / vertex_count,
        "bend": F.degrees(st.total_turning_angle(GEOMETRY)) / vertex_count,
        "detour": 100 * length / F.hypot(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin)
        - 100,
    }
    return {
        name: F.floor(2 * F.log2(1 + F.abs(value))) for name, value in features.items()
    }
