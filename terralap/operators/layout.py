"""Spatial clustering of layers, so that Parquet statistics act as a spatial index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.functions import st
from terralap.layer import BBOX
from terralap.operators import cells

# Row groups and pages are the units of data skipping, so keep both small.
PARQUET_PRUNING_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.row.count.limit": "1000",
}

# Geometries with a coarser native level are more than about 8 km across.
_MAX_REGULAR_LEVEL = 6


def place() -> Column:
    """Return the Z-order value of the centre of the row's bounding box."""
    bbox = F.col(BBOX)
    return st.z_order((bbox.xmin + bbox.xmax) / 2, (bbox.ymin + bbox.ymax) / 2)


def cluster_spatially(features: DataFrame) -> DataFrame:
    """Range-partition and sort a layer by Z-order, so that nearby features are stored together.

    Very large geometries are stored separately, since each would widen its row group's bounds. The
    input partition ID breaks ties, so that duplicate geometries can span multiple files.
    """
    sort_keys = {
        "_size_class": F.expr(
            f"greatest({cells.native_level(BBOX)}, {_MAX_REGULAR_LEVEL})"
        ),
        "_place": place(),
        "_origin": F.spark_partition_id(),
    }
    clustered = (
        features.withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return clustered.drop(*sort_keys)
