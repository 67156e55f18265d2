"""Land tenures: loading applications, checking them for conflicts, and auditing stated areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions.units import hectares
from terralap.layer import PROBLEM
from terralap.operators.join import spatial_join
from terralap.plans.overlaps import intersection_area
from terralap.plans.quality import union_table_features
from terralap.session import checkpoint, new_temp_path
from terralap.sources.report import write_report
from terralap.sources.tables import ParquetTables, Tables
from terralap.sources.workspace import Workspace

STATED_AREA = "tenure_area_in_hectares"
# Default filter values for the moorage job.
MOORAGE_SUBPURPOSE = "PRIVATE MOORAGE"
APPLICATION_STAGE = "APPLICATION"
MOORAGE_BUSINESS_UNIT = "VI - LAND MGMNT - VANCOUVER ISLAND SERVICE REGION"
# The tables whose features may conflict with an application.
LAND_INTERESTS = (
    "habitat_areas",
    "woodlots",
    "deferral_areas",
    "harvest_authorities",
    "tenures",
)


def select_tenures(
    tables: Tables, subpurpose: str, stage: str, business_unit: str
) -> DataFrame:
    """Return the tenures matching these codes exactly, with stated area rounded to two decimals."""
    tenures = tables.layer("tenures").where(
        (F.col("tenure_subpurpose") == subpurpose)
        & (F.col("tenure_stage") == stage)
        & (F.col("responsible_business_unit") == business_unit)
    )
    area = F.round(STATED_AREA, 2).cast("decimal(18,2)").alias("area_ha")
    return layer.select(tenures, "crown_lands_file", "tenure_status", area)


def load_moorage_applications(
    spark: SparkSession,
    data_dir: str,
    subpurpose: str = MOORAGE_SUBPURPOSE,
    stage: str = APPLICATION_STAGE,
    business_unit: str = MOORAGE_BUSINESS_UNIT,
    table_name: str = "moorage_applications",
    workspace: str | None = None,
) -> DataFrame:
    """Store one business unit's private moorage applications as a layer, and read them back."""
    extract = select_tenures(
        ParquetTables(spark, data_dir), subpurpose, stage, business_unit
    )
    return layer.drop_helper_columns(
        Workspace(spark, workspace).replace(table_name, extract)
    )


def tenure_conflict_report(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Report every land interest that each tenure application intersects.

    An application with no conflicts is 'clear', or 'unchecked' if its own geometry is unusable.
    """
    tables = ParquetTables(spark, data_dir)
    applications = layer.select(
        tables.layer("tenures").where(F.col("tenure_stage") == APPLICATION_STAGE),
        F.col("objectid").alias("application_id"),
    )
    conflicts = checkpoint(
        spatial_join(union_table_features(tables, LAND_INTERESTS), applications)
        .where("table_name <> 'tenures' OR feature_id <> application_id")
        .select(
            "application_id",
            "table_name",
            "feature_id",
            F.lit("conflict").alias("outcome"),
            intersection_area().alias("overlap_m2"),
        )
    )
    conflicting_ids = conflicts.select("application_id").distinct()
    unmatched = applications.join(
        conflicting_ids, "application_id", "left_anti"
    ).select(
        "application_id",
        F.expr(f"if({PROBLEM} IS NULL, 'clear', 'unchecked') AS outcome"),
    )
    report = conflicts.unionByName(unmatched, allowMissingColumns=True)
    folder = report_folder or new_temp_path(spark, "reports")
    write_report({"conflicts": report}, folder, "tenure_conflicts")
    return report


def tenure_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stated areas with measured geometry areas, per business unit and subpurpose."""
    is_comparable = F.isnull(PROBLEM) & F.isnotnull(STATED_AREA)
    tenures = ParquetTables(spark, data_dir).layer("tenures")
    return (
        tenures.withColumn("stated", F.when(is_comparable, F.col(STATED_AREA)))
        .withColumn("measured", F.when(is_comparable, hectares(layer.area())))
        .groupBy("responsible_business_unit", "tenure_subpurpose")
        .agg(
            F.count("*").alias("tenure_count"),
            F.count("stated").alias("compared_count"),
            F.sum("stated").alias("stated_ha"),
            F.sum("measured").alias("measured_ha"),
            F.sum(F.abs(F.col("measured") - F.col("stated"))).alias(
                "abs_difference_ha"
            ),
        )
    )
