"""CSV reports and WKT exports for end users and downstream tools."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from terralap import layer
from terralap.functions import st
from terralap.operators.groups import union_all
from terralap.session import run_concurrently
from terralap.sources.folders import encode_folder_name, glob

IS_TOTAL = "is_total"
WKT_GEOMETRY = "wkt_geom"

# Spreadsheet-compatible CSV options that preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def with_totals_row(sheet_df: DataFrame) -> DataFrame:
    """Append a row with 'Total' in the first column and the sum of the last column, if numeric.

    Adds an ``is_total`` column that flags this row. Doubles are summed as decimals so that the
    total does not depend on row order.
    """
    first_field = sheet_df.schema[0]
    last_field = sheet_df.schema[-1]
    totals = {first_field.name: F.lit("Total"), IS_TOTAL: F.lit(True)}
    value_col = layer.named(last_field.name)
    if isinstance(last_field.dataType, DoubleType):
        totals.setdefault(
            last_field.name, F.sum(value_col.cast("decimal(38,10)")).cast("double")
        )
    elif isinstance(last_field.dataType, NumericType):
        totals.setdefault(last_field.name, F.sum(value_col))
    detail_df = sheet_df.withColumns(
        {
            first_field.name: layer.named(first_field.name).cast("string"),
            IS_TOTAL: F.lit(False),
        }
    )
    return union_all(
        [
            detail_df,
            sheet_df.agg(*[total.alias(name) for name, total in totals.items()]),
        ]
    )


def write_report(
    sheets: Mapping[str, DataFrame],
    folder: str,
    name: str,
    report_date: date | None = None,
) -> str:
    """Write each sheet as CSV to ``<folder>/<YYYYMMDD>_<name>/<sheet>`` and return the report path.

    Existing reports are not overwritten. If the path is taken, a numeric suffix is appended.
    """
    spark = next(iter(sheets.values())).sparkSession
    base_path = (
        f"{folder}/{report_date or date.today():%Y%m%d}_{encode_folder_name(name)}"
    )
    candidate_paths = itertools.chain(
        [base_path], (f"{base_path}_{number}" for number in itertools.count(2))
    )
    report_path = next(path for path in candidate_paths if not glob(spark, path))

    def write_sheet(sheet_name: str) -> None:
        writer = sheets[sheet_name].drop(IS_TOTAL).write.options(**CSV_OPTIONS)
        writer.csv(f"{report_path}/{encode_folder_name(sheet_name)}")

    run_concurrently(
        spark, *[partial(write_sheet, sheet_name) for sheet_name in sheets]
    )
    return report_path


def to_wkt(features: DataFrame) -> DataFrame:
    """Replace a layer's geometry column, whatever its name, with a trailing lossless WKT column."""
    geometry_col = layer.geometry_column(features)
    return (
        layer.drop_helper_columns(features)
        .withColumn(WKT_GEOMETRY, st.astext(layer.named(geometry_col)))
        .drop(geometry_col)
    )


def export_wkt(
    features: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a layer with WKT geometries to a new folder, then read it back and return it."""
    wkt_df = to_wkt(features)
    options = CSV_OPTIONS if file_format == "csv" else {}
    wkt_df.write.save(folder, file_format, **options)
    return features.sparkSession.read.load(
        folder, file_format, wkt_df.schema, **options
    )
