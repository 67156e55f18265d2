"""Business rules shared across jobs, such as the filters for recent, pending or current records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.operators.aoi import Aoi
from terralap.sources.tables import Tables, to_layer

# The habitat areas under study.
STUDY_TAGS = (
    "4-281",
    "4-282",
    "4-283",
    "4-284",
    "4-285",
    "4-286",
    "4-287",
    "4-288",
    "4-306",
    "4-307",
    "4-312",
)
FIRST_HARVEST_YEAR = 2016
# Status codes of harvest authorities that have been approved at some point.
ISSUED_STATES = ("ACTIVE", "RETIRED")
# Feature classes that distinguish woodlots from other managed licences.
WOODLOT_CLASSES = (865, 866)
# Search distances around an area of interest for woodlots and deferral areas, in metres.
WOODLOT_DISTANCE = 500.0
DEFERRAL_DISTANCE = 5000.0

# Layer names in the project_layers table.
AOI_LAYER = "aoi"
DRAFT_HABITAT = "draft_habitat"
HABITAT_RETENTION = "habitat_retention"

WATERSHED_ID = "watershed_feature_id"
CUTBLOCK_ID = "veg_consolidated_cut_block_id"
ROAD_ID = "integrated_roads_id"
ROAD_CLASS = "integrated_road_class_num"
WATERCOURSE_ID = "linear_feature_id"
DEFERRAL_ID = "current_priority_deferral_id"


def get_watershed_zones(tables: Tables) -> DataFrame:
    """Return usable watersheds, with their id as the only attribute."""
    return layer.select(layer.filter_usable(tables.layer("watersheds")), WATERSHED_ID)


def get_watercourse_lines(tables: Tables) -> DataFrame:
    """Return all watercourses, with their id as the only attribute."""
    return layer.select(tables.layer("watercourses"), WATERCOURSE_ID)


def get_habitat_by_tags(tables: Tables, tags: Sequence[str]) -> DataFrame:
    """Return habitat areas whose tag exactly matches any of ``tags``."""
    return tables.layer("habitat_areas").where(F.col("wha_tag").isin(*tags))


def get_recent_cutblocks(tables: Tables, first_year: int) -> DataFrame:
    """Return all versions of the cutblocks harvested in ``first_year`` or later."""
    return filter_harvested_since(tables.layer("cutblocks"), first_year)


def filter_harvested_since(cutblocks: DataFrame, first_year: int) -> DataFrame:
    """Filter to cutblocks harvested in ``first_year`` or later. Null years are excluded."""
    return cutblocks.where(F.col("harvest_year") >= first_year)


def get_pending_authorities(tables: Tables) -> DataFrame:
    """Return harvest authorities awaiting approval."""
    return pending(tables.layer("harvest_authorities"))


def pending(authorities: DataFrame) -> DataFrame:
    """Filter to authorities whose status is exactly PENDING."""
    return authorities.where(F.col("life_cycle_status_code") == "PENDING")


def get_issued_authorities(tables: Tables) -> DataFrame:
    """Return harvest authorities that are active or retired."""
    authorities = tables.layer("harvest_authorities")
    return authorities.where(F.col("life_cycle_status_code").isin(*ISSUED_STATES))


def current_woodlots(tables: Tables) -> DataFrame:
    """Return licences in ``WOODLOT_CLASSES`` whose status is neither null nor exactly RETIRED."""
    return tables.layer("woodlots").where(
        F.col("feature_class_skey").isin(*WOODLOT_CLASSES)
        & (F.col("life_cycle_status_code") != "RETIRED")
    )


def get_project_layer(tables: Tables, layer_name: str) -> DataFrame:
    """Return the named layer from the ``project_layers`` table."""
    return tables.layer("project_layers").where(F.col("layer_name") == layer_name)


def get_first_project_feature(tables: Tables, layer_name: str) -> DataFrame:
    """Return the feature with the lowest id in a project layer. Only its geometry is parsed."""
    features_df = tables.table("project_layers").where(
        F.col("layer_name") == layer_name
    )
    return to_layer(features_df.orderBy("objectid").limit(1))


def get_area_of_interest(tables: Tables, layer_name: str = AOI_LAYER) -> Aoi:
    """Return the first feature of a project layer as an AOI."""
    return Aoi.first_of(get_first_project_feature(tables, layer_name), "objectid")
