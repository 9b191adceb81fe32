"""Expressions for point and polygon geometries in longitude/latitude coordinates.

A point is ``struct<type, coordinates: [longitude, latitude]>``. A shape is the same struct with
coordinates nested as polygon, ring (outer ring first, then holes), vertex.
"""

from tractwise.functions.sql import Sql, record

EARTH_RADIUS_M = 6_378_100
COORDINATES_TYPE = "array<array<array<array<double>>>>"
SHAPE_TYPE = f"struct<type: string, coordinates: {COORDINATES_TYPE}>"
POINT_TYPE = "struct<type: string, coordinates: array<double>>"
BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")


def is_valid_point(longitude: Sql = "longitude", latitude: Sql = "latitude") -> Sql:
    """Check that coordinates are in range, rejecting NaN and geocoder -999 sentinels. Never null."""
    return f"coalesce(abs({longitude}) <= 180 AND abs({latitude}) <= 90, false)"


def in_bbox(longitude: Sql = "longitude", latitude: Sql = "latitude") -> Sql:
    """Check whether a point is in the row's bounding box (``BBOX_COLUMNS``), edges included."""
    return (
        f"({longitude} >= min_lon AND {longitude} <= max_lon"
        f" AND {latitude} >= min_lat AND {latitude} <= max_lat)"
    )


def point(longitude: Sql, latitude: Sql) -> Sql:
    """Build a GeoJSON point whose coordinates may be null."""
    return f"cast(struct('Point', array({longitude}, {latitude})) AS {POINT_TYPE})"


def point_or_null(longitude: Sql, latitude: Sql) -> Sql:
    """Build a GeoJSON point, or return null if either coordinate is null."""
    return f"IF({longitude} IS NULL OR {latitude} IS NULL, NULL, {point(longitude, latitude)})"


def point_coordinates(point_struct: Sql) -> tuple[Sql, Sql]:
    """Extract a point's longitude and latitude; each is null if the array is too short."""
    return f"get({point_struct}.coordinates, 0)", f"get({point_struct}.coordinates, 1)"


def valid_point_coordinates(point_struct: Sql) -> dict[str, Sql]:
    """Extract ``longitude`` and ``latitude`` columns from a point; both null if it is invalid."""
    longitude, latitude = point_coordinates(point_struct)
    is_valid = is_valid_point(longitude, latitude)
    return {
        "longitude": f"IF({is_valid}, {longitude}, NULL)",
        "latitude": f"IF({is_valid}, {latitude}, NULL)",
    }


def flatten_vertices(shape: Sql) -> Sql:
    """Flatten a shape's vertices into one array; null if any polygon or ring is null."""
    return f"flatten(flatten({shape}.coordinates))"


def is_valid_shape(shape: Sql) -> Sql:
    """Check that a shape is non-empty, with only valid vertices and no null elements. Never null."""
    is_valid_vertex = is_valid_point("get(vertex, 0)", "get(vertex, 1)")
    is_complete_vertex = (
        "(size(vertex) = 2 OR size(array_compact(vertex)) = size(vertex))"
    )
    vertices = flatten_vertices(shape)
    return (
        f"coalesce(size({vertices}) > 0 AND forall({vertices}, vertex -> {is_valid_vertex} AND {is_complete_vertex}),"
        " false)"
    )


def multi_polygon(coordinates: Sql) -> Sql:
    """Build a shape struct that is a valid GeoJSON MultiPolygon; null if ``coordinates`` is null."""
    shape = f"cast(struct('MultiPolygon', {coordinates}) AS {SHAPE_TYPE})"
    return f"IF({coordinates} IS NULL, NULL, {shape})"


def geojson_type(shape: Sql) -> Sql:
    """Infer Polygon or MultiPolygon from a shape's polygon count, ignoring its stored type."""
    num_polygons = f"array_size({shape}.coordinates)"
    return f"CASE WHEN {num_polygons} = 1 THEN 'Polygon' WHEN {num_polygons} > 1 THEN 'MultiPolygon' END"


def geojson(shape: Sql) -> Sql:
    """Serialise a shape as a GeoJSON Polygon if it has one polygon, otherwise as a MultiPolygon."""
    polygon_struct = record(
        {"type": "'Polygon'", "coordinates": f"{shape}.coordinates[0]"}
    )
    multi_polygon_struct = multi_polygon(f"{shape}.coordinates")
    return f"IF(size({shape}.coordinates) = 1, to_json({polygon_struct}), to_json({multi_polygon_struct}))"


def great_circle_m(lon_a: Sql, lat_a: Sql, lon_b: Sql, lat_b: Sql) -> Sql:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_M} * asin(least(1, sqrt({haversine}))))"


def z_order(longitude: Sql, latitude: Sql) -> Sql:
    """Interleave coordinate bits into a bigint Z-order (Morton) key that clusters nearby points."""

    def spread_bits(degrees: Sql) -> Sql:
        # Parsing binary digits as base 4 inserts a zero bit between each pair of adjacent bits.
        return f"bigint(conv(bin(bigint(({degrees} + 180) * 65536)), 4, 10))"

    return f"({spread_bits(longitude)} * 2 + {spread_bits(latitude)})"
