"""Approximate area coverage using point sampling instead of geometry unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.functions.units import zero_if_null
from terralap.layer import GEOMETRY
from terralap.operators.coverage import zonal_area
from terralap.operators.groups import union_all
from terralap.operators.join import RIGHT_GEOMETRY, counted_join
from terralap.session import checkpoint

# At this sample size, even random sampling has a margin of error of 0.01 at 90% confidence.
_MIN_SAMPLES = 7000


def estimate_covered_fraction(
    zones: DataFrame, key: str, covers: DataFrame
) -> DataFrame:
    """Estimate the fraction (``share``) of each usable zone covered by ``covers``.

    ``key`` must be unique. Each covering geometry yields a bitmap of the zone's fixed sample points
    that it contains, and the bitmaps are ORed together before the shuffle. Zones too narrow to
    contain enough sample points fall back to an exact area calculation.
    """
    sample_count = F.bitmap_count(st.coverage_bitmap(GEOMETRY, GEOMETRY)).alias(
        "samples"
    )
    zones_with_counts = checkpoint(
        layer.select(layer.filter_usable(zones), key, sample_count)
    )
    sampled_zones, narrow_zones = (
        zones_with_counts.where(f"samples {op} {_MIN_SAMPLES}") for op in (">=", "<")
    )
    covered_bitmap = F.bitmap_or_agg(st.coverage_bitmap(GEOMETRY, RIGHT_GEOMETRY))
    pairs = counted_join(layer.select(sampled_zones, key), layer.select(covers))
    measurements = [
        sampled_zones.select(key, F.col("samples").alias("whole")),
        pairs.groupBy(key).agg(F.bitmap_count(covered_bitmap).alias("hidden")),
    ]
    if not narrow_zones.isEmpty():
        measurements.append(narrow_zones.select(key, layer.area().alias("whole")))
        measurements.append(
            zonal_area(narrow_zones, key, covers).withColumnRenamed(
                "covered_m2", "hidden"
            )
        )
    covered_fraction = F.least(
        zero_if_null(F.max("hidden")) / F.max("whole"), F.lit(1.0)
    )
    return (
        union_all(measurements)
        .groupBy(key)
        .agg(F.round(covered_fraction, 6).alias("share"))
    )
