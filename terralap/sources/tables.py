"""Schemas and readers for the forestry and land source tables used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terralap import layer
from terralap.functions.registry import register

# All tables use this projected CRS (BC Albers), with coordinates in metres.
SRID = 3005

WKT_COLUMN = "shape_wkt"
WKB_COLUMN = "shape_wkb"

SCHEMAS = {
    "watersheds": "watershed_feature_id bigint, watershed_name string, shape_wkt string",
    "habitat_areas": "objectid bigint, wha_tag string, feature_notes string, shape_wkt string",
    "cutblocks": """veg_consolidated_cut_block_id bigint, harvest_year int, data_source string,
        updated_at timestamp, shape_wkt string""",
    "harvest_authorities": """objectid bigint, map_label string, life_cycle_status_code string,
        admin_district_code string, status_at timestamp, shape_wkt string""",
    "woodlots": """objectid bigint, forest_file_id string, map_block_id string, ml_type_code string,
        map_label string, life_cycle_status_code string, client_number string, client_name string,
        admin_district_code string, feature_class_skey int, shape_wkt string""",
    "deferral_areas": "current_priority_deferral_id bigint, shape_wkt string",
    "tenures": """objectid bigint, crown_lands_file string, tenure_status string,
        tenure_area_in_hectares decimal(18,4), tenure_subpurpose string, tenure_stage string,
        responsible_business_unit string, shape_wkt string""",
    "watercourses": "linear_feature_id bigint, stream_name string, shape_wkt string",
    "project_layers": """objectid bigint, layer_name string, feature_name string, srid int,
        shape_wkb binary""",
    "roads": """integrated_roads_id bigint, map_tile string, integrated_road_class_num int,
        road_surface string, data_source string, shape_wkb binary""",
    "road_buffers": """objectid bigint, integrated_road_class_descr string,
        integrated_road_class_num int, cef_full_buffer_width_metres double,
        cef_half_buffer_width_metres double, map_tile string, shape_wkb binary""",
    "vector_files": "file_path string, modified_at timestamp, file_bytes binary",
}
LAYER_TABLES = tuple(name for name in SCHEMAS if name != "vector_files")


class Tables(ABC):
    """Abstract catalog of source tables, looked up by name."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the raw table without parsing its geometries."""

    def layer(self, name: str) -> DataFrame:
        """Return a table as a 2D layer. Attribute filters are still pushed down to the scan."""
        return to_layer(self.table(name))


@dataclass(frozen=True)
class ParquetTables(Tables):
    """Catalog backed by a folder with one ``<name>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = register(self.spark).read.schema(SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, batch_bytes: int = 8 << 30) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
        reader = register(self.spark).readStream.schema(SCHEMAS[name])
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            f"{self.folder}/{{{name}}}.parquet"
        )


def to_layer(df: DataFrame) -> DataFrame:
    """Convert a source table to a 2D layer by parsing its WKT or WKB geometry column."""
    if WKT_COLUMN in df.columns:
        return layer.from_wkt(df, WKT_COLUMN, SRID)
    return layer.from_wkb(df, WKB_COLUMN, SRID)
