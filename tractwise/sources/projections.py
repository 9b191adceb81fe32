"""Parse a shapefile's coordinate reference system (CRS) parameters from the WKT in its .prj file.

``operators.unprojection`` uses them to convert coordinates to longitude and latitude.
"""

import math
import re

from tractwise.sources.archives import UnusableFileError

CRS_TYPE = (
    "struct<family: string, radius: double, flattening: double, false_easting: double,"
    " false_northing: double, meridian: double, origin: double, first: double, second: double>"
)
"""``radius`` is in coordinate units and includes the scale factor. The central ``meridian`` is in
degrees east of Greenwich; the ``origin`` latitude and both standard parallels are in radians."""

# Patterns for the projection names used in .prj files. The first match takes precedence.
_PROJECTION_FAMILY_PATTERNS = {
    "equirectangular": "plate_carree|equirectangular|equidistant_cylindrical",
    "transverse_mercator": "transverse_mercator|gauss_kruger",
    "mercator": "mercator(_[12]sp|_auxiliary_sphere)?|.*pseudo_mercator",
    "polyconic": "(american_)?polyconic",
    "conformal_conic": "lambert_conformal_conic(_[12]sp)?",
    "equal_area_conic": "albers.*",
}
_SPHERICAL_MERCATOR_PATTERN = "mercator_auxiliary_sphere|.*pseudo_mercator"
_NUMBER_PATTERN = "([-+0-9.e]+)"


def parse_crs(wkt: str) -> dict[str, str | float]:
    """Parse WKT into ``CRS_TYPE`` fields. Missing parameters default to 0, scale and unit to 1.

    Raises ``UnusableFileError`` if the WKT is truncated, is not a geographic or projected CRS, or
    uses an unsupported projection or angular unit.
    """
    text = re.sub(r"\s+", "", wkt.lower())
    geographic_wkt, _, projection_wkt = text.partition('projection["')
    in_degrees = (
        abs(math.degrees(_extract_number("unit", geographic_wkt, math.radians(1))) - 1)
        < 1e-3
    )
    has_balanced_brackets = text.count("[") == text.count("]") > 0
    if not (
        has_balanced_brackets and in_degrees and text.startswith(("geogcs", "projcs"))
    ):
        raise UnusableFileError("projected")
    prime_meridian = _extract_number("primem", text, 0.0)
    if text.startswith("geogcs"):
        return {"family": "geographic", "meridian": prime_meridian}

    projection_name = projection_wkt.partition('"')[0]
    families = [
        family
        for family, pattern in _PROJECTION_FAMILY_PATTERNS.items()
        if re.fullmatch(pattern, projection_name)
    ]
    spheroid_match = re.search(
        rf'spheroid\["[^"]*",{_NUMBER_PATTERN},{_NUMBER_PATTERN}', text
    )
    unit_m = _extract_number("unit", projection_wkt, 1.0)
    if not (families and spheroid_match and unit_m):
        raise UnusableFileError("projected")
    radius_m, inverse_flattening = map(float, spheroid_match.groups())
    is_sphere = not inverse_flattening or re.fullmatch(
        _SPHERICAL_MERCATOR_PATTERN, projection_name
    )
    params = {
        key: float(value)
        for key, value in re.findall(rf'parameter\["([^"]*)",{_NUMBER_PATTERN}', text)
    }
    central_meridian = params.get(
        "central_meridian", params.get("longitude_of_center", 0.0)
    )
    origin_latitude = params.get(
        "latitude_of_origin", params.get("latitude_of_center", 0.0)
    )
    default_parallel = origin_latitude if projection_name.endswith("_1sp") else 0.0
    return {
        "family": families[0],
        "radius": radius_m * params.get("scale_factor", 1.0) / unit_m,
        "flattening": 0.0 if is_sphere else 1 / inverse_flattening,
        "false_easting": params.get("false_easting", 0.0),
        "false_northing": params.get("false_northing", 0.0),
        "meridian": prime_meridian + central_meridian,
        "origin": math.radians(origin_latitude),
        "first": math.radians(params.get("standard_parallel_1", default_parallel)),
        "second": math.radians(params.get("standard_parallel_2", default_parallel)),
    }


def _extract_number(keyword: str, text: str, default: float) -> float:
    match = re.search(rf'{keyword}\["[^"]*",{_NUMBER_PATTERN}', text)
    return float(match[1]) if match else default
