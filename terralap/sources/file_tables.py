"""Lets jobs read selected layers directly from Shapefiles and geodatabases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terralap import layer
from terralap.layer import GEOMETRY
from terralap.operators.groups import union_all
from terralap.sources.tables import SCHEMAS, SRID, WKB_COLUMN, Tables
from terralap.sources.vector_files import RECORD_NUMBER, read_vector

_PROJECT_LAYERS = "project_layers"


class FileTables(Tables):
    """Reads the layers in ``paths`` from files and all other tables from ``fallback``.

    Each key of ``paths`` names a table, such as ``roads``, or a project layer, such as ``aoi``.
    Fields are matched by name. Missing fields are null, and a missing id field defaults to the
    record number.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], fallback: Tables):
        self._others = fallback
        self._layers = {name: read_vector(spark, path) for name, path in paths.items()}
        layer.common_srid(SRID, *map(layer.srid_of, self._layers.values()))

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared schema."""
        if name in self._layers:
            return _conform_to_table_schema(self._layers[name], name)
        project_layer_names = [key for key in self._layers if key not in SCHEMAS]
        if name != _PROJECT_LAYERS or not project_layer_names:
            return self._others.table(name)
        layer_dfs = [
            self._layers[key].withColumns(
                {"layer_name": F.lit(key), "srid": F.lit(SRID)}
            )
            for key in project_layer_names
        ]
        fallback_df = self._others.table(name).where(
            ~F.col("layer_name").isin(project_layer_names)
        )
        return union_all(
            [fallback_df, *[_conform_to_table_schema(df, name) for df in layer_dfs]]
        )


def _conform_to_table_schema(features: DataFrame, table_name: str) -> DataFrame:
    *attributes, _ = StructType.fromDDL(SCHEMAS[table_name])
    exprs = {attributes[0].name: F.col(RECORD_NUMBER)}
    exprs |= {column: layer.named(column) for column in features.columns}
    return features.select(
        *[
            exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in attributes
        ],
        F.col(GEOMETRY).alias(WKB_COLUMN),
    )
