"""WKT definitions of coordinate reference systems (CRS) for ``.prj`` files read by desktop GIS.

Supports BC Albers and the NAD83 and WGS 84 UTM zones. No reprojection is performed.
"""

from __future__ import annotations

# Geographic CRS -> (datum, ellipsoid name, semi-major axis, inverse flattening).
_DATUMS = {
    "NAD83": ("North_American_Datum_1983", "GRS 1980", 6378137, 298.257222101),
    "WGS 84": ("WGS_1984", "WGS 84", 6378137, 298.257223563),
}
# UTM series as (EPSG codes starting at zone 1, geographic CRS, hemisphere).
_UTM_SERIES = (
    (range(26901, 26924), "NAD83", "N"),
    (range(32601, 32661), "WGS 84", "N"),
    (range(32701, 32761), "WGS 84", "S"),
)
# EPSG code and projection parameters for BC Albers.
_BC_ALBERS = 3005
_BC_ALBERS_PARAMETERS = {
    "latitude_of_center": 45,
    "longitude_of_center": -126,
    "standard_parallel_1": 50,
    "standard_parallel_2": 58.5,
    "false_easting": 1_000_000,
    "false_northing": 0,
}


def get_projection_wkt(srid: int) -> str | None:
    """Return the CRS WKT for an SRID, ending in its EPSG code, or None if it is unsupported."""
    if srid == _BC_ALBERS:
        return _format_projection_wkt(
            srid, "NAD83", "BC Albers", "Albers_Conic_Equal_Area", _BC_ALBERS_PARAMETERS
        )
    for epsg_codes, geographic_crs, hemisphere in _UTM_SERIES:
        if srid in epsg_codes:
            zone = epsg_codes.index(srid) + 1
            parameters = {
                "latitude_of_origin": 0,
                "central_meridian": 6 * zone - 183,
                "scale_factor": 0.9996,
                "false_easting": 500_000,
                "false_northing": 0 if hemisphere == "N" else 10_000_000,
            }
            name = f"UTM zone {zone}{hemisphere}"
            return _format_projection_wkt(
                srid, geographic_crs, name, "Transverse_Mercator", parameters
            )
    return None


def _format_projection_wkt(
    srid: int, geographic_crs: str, name: str, method: str, parameters: dict[str, float]
) -> str:
    datum, ellipsoid, semi_major_axis, inverse_flattening = _DATUMS[geographic_crs]
    parameters_wkt = ",".join(
        f'PARAMETER["{key}",{value}]' for key, value in parameters.items()
    )
    return (
        f'PROJCS["{geographic_crs} / {name}",GEOGCS["{geographic_crs}",'
        f'DATUM["{datum}",SPHEROID["{ellipsoid}",{semi_major_axis},{inverse_flattening}]],'
        'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],'
        f'PROJECTION["{method}"],{parameters_wkt},UNIT["metre",1],AUTHORITY["EPSG","{srid}"]]'
    )
