"""Unit conversions and rounding shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

M2_PER_HECTARE = 10_000.0
M2_PER_SQKM = 1_000_000.0
M_PER_KM = 1_000.0


def hectares(square_metres: Column) -> Column:
    """Convert square metres to hectares."""
    return square_metres / M2_PER_HECTARE


def to_square_km(square_metres: Column) -> Column:
    """Convert square metres to square kilometres."""
    return square_metres / M2_PER_SQKM


def to_kilometres(metres: Column) -> Column:
    """Convert metres to kilometres."""
    return metres / M_PER_KM


def to_hundredths(measure: Column) -> Column:
    """Convert to integer hundredths so sums are order-independent. Ties round away from zero."""
    return F.round(measure * 100).cast("bigint")


def round_to_hundredths(measure: Column) -> Column:
    """Round a double to two decimal places by scaling it first.

    Spark's two-argument ``round`` uses the shortest decimal representation instead, so it rounds
    the double just below 0.145 to 0.15, whereas the reports expect 0.14.
    """
    return F.round(measure * 100) / 100


def to_rounded_hectares(square_metres: Column) -> Column:
    """Convert square metres to hectares, rounded to two decimal places."""
    return round_to_hundredths(hectares(square_metres))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))
