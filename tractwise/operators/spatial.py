"""Spatial joins between points and polygons, using equi-joins and aggregates that stay in the JVM.

Points must have valid ``longitude`` and ``latitude`` columns. Areas must come from ``with_extent``
and have a unique ``row_no``; their other columns are passed through to the result.

Geometry is evaluated once per location (a distinct coordinate pair), however many points share it.
A grid index matches each location to the areas whose bounding box contains it. Only those areas are
exploded into edges, and a location is joined only to the edges in its latitude band, so an outline
with thousands of vertices is never copied or scanned per point. Areas are read more than once,
mostly without their geometry, so they should be materialized with ``staged``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.geo import (
    BBOX_COLUMNS,
    EARTH_RADIUS_M,
    great_circle_m,
    in_bbox,
    is_valid_shape,
    flatten_vertices,
)
from tractwise.functions.sql import Sql, array, literal
from tractwise.operators.lineage import broadcast_if_small, checkpoint
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
)

COORDINATE_COLUMNS = ("longitude", "latitude")
PLANE_M_PER_DEGREE = 111_320
SPHERE_M_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Cell sizes in degrees, from a city block to a rural county. Each box is indexed in the finest grid
# where it spans at most _CELLS_ACROSS cells, so cells hold few boxes in both urban and rural areas.
_GRID_SIZES = (2.0**-9, 2.0**-6, 2.0**-3, 1.0)
_CELLS_ACROSS = 4
_CELL_KEY = ["_column", "_row", "_grid"]
_SPOTS_PER_KEY = 10_000

_EXTENT_COLUMNS = ("geometria", "vertices", *BBOX_COLUMNS)

# Positive if the point is to the left of the edge from (x1, y1) to (x2, y2), zero if collinear.
_ORIENTATION_SQL = "((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1))"
_IS_ON_EDGE = (
    f"{_ORIENTATION_SQL} = 0 AND longitude >= least(x1, x2) AND longitude <= greatest(x1, x2)"
    " AND latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)"
)
_CROSSES_EASTWARD_RAY = (
    f"(y1 > latitude) != (y2 > latitude) AND ({_ORIENTATION_SQL} > 0) = (y2 > y1)"
)


def with_extent(shapes: DataFrame) -> DataFrame:
    """Set invalid ``geometria`` values to null, then add the ``vertices`` count and bounding box."""
    valid_geometry = f"IF({is_valid_shape('geometria')}, geometria, NULL)"
    return with_bounding_box(
        project(shapes, "* EXCEPT (geometria)", geometria=valid_geometry)
    )


def with_bounding_box(shapes: DataFrame) -> DataFrame:
    """Add the ``vertices`` count and bounding box of ``geometria`` without validating it."""
    vertices = flatten_vertices("geometria")
    with_coordinates = project(
        shapes,
        "*",
        _lons=f"transform({vertices}, vertex -> vertex[0])",
        _lats=f"transform({vertices}, vertex -> vertex[1])",
    )
    return project(
        with_coordinates,
        "* EXCEPT (_lons, _lats)",
        vertices="coalesce(array_size(_lons), 0)",
        min_lon="array_min(_lons)",
        min_lat="array_min(_lats)",
        max_lon="array_max(_lons)",
        max_lat="array_max(_lats)",
    )


def join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every bounding box that contains it, including on the boundary."""
    indexed_boxes = _with_grid_size(boxes)
    degree_cells = _explode_to_grid_cells(
        project(indexed_boxes, *BBOX_COLUMNS, _own_grid="_grid", _grid="1D")
    )
    # Safe to broadcast: at most one small row for each of the globe's roughly 65,000 degree cells.
    grids_by_cell = F.broadcast(
        aggregate(degree_cells, ["_column", "_row"], _grids="collect_set(_own_grid)")
    )
    point_cells = project(
        points, "*", _column="floor(longitude)", _row="floor(latitude)"
    )
    probes = project(
        project(
            point_cells.join(grids_by_cell, ["_column", "_row"]),
            *points.columns,
            _grid="explode(_grids)",
        ),
        "*",
        _column="floor(longitude / _grid)",
        _row="floor(latitude / _grid)",
    )
    # Each box belongs to one grid and each point to one cell per grid, so there are no duplicates.
    return (
        probes.join(disable_broadcast(_explode_to_grid_cells(indexed_boxes)), _CELL_KEY)
        .filter(in_bbox())
        .drop(*_CELL_KEY)
    )


def find_overlapping_boxes(boxes: DataFrame, layer: str, key: str) -> DataFrame:
    """Return the overlapping box pairs per layer as structs ``a`` and ``b``, lower ``key`` first.

    To avoid duplicates, a pair is matched only in the larger box's grid, in the cell containing
    the south-west corner of their intersection.
    """
    indexed_boxes = _with_grid_size(
        project(boxes, layer, *BBOX_COLUMNS, box="struct(*)")
    )
    same_or_coarser_grids = (
        f"explode(filter({array(map(literal, _GRID_SIZES))}, grid -> grid >= _grid))"
    )
    boxes_per_grid = project(
        indexed_boxes,
        "* EXCEPT (_grid)",
        _own_grid="_grid",
        _grid=same_or_coarser_grids,
    )
    small_boxes = project(
        _explode_to_grid_cells(boxes_per_grid),
        layer,
        *_CELL_KEY,
        "_own_grid",
        small="box",
    )
    large_boxes = project(
        _explode_to_grid_cells(indexed_boxes), layer, *_CELL_KEY, large="box"
    )
    west, south = (
        f"greatest(small.{bound}, large.{bound})" for bound in ("min_lon", "min_lat")
    )
    in_key_order = f"small.{key} < large.{key}"
    pairs = small_boxes.join(
        disable_broadcast(large_boxes), [layer, *_CELL_KEY]
    ).filter(
        f"(_own_grid < _grid OR {in_key_order})"
        f" AND {west} < least(small.max_lon, large.max_lon) AND floor({west} / _grid) = _column"
        f" AND {south} < least(small.max_lat, large.max_lat) AND floor({south} / _grid) = _row"
    )
    return project(
        pairs,
        layer,
        a=f"IF({in_key_order}, small, large)",
        b=f"IF({in_key_order}, large, small)",
    )


def explode_edges(shapes: DataFrame, *kept: str) -> DataFrame:
    """Return one row per edge ``x1, y1, x2, y2`` with the ``kept`` columns, closing open rings."""
    rings = shapes.selectExpr(*kept, "explode(flatten(geometria.coordinates)) AS ring")
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    endpoints = rings.selectExpr(
        *kept, f"inline(arrays_zip(ring, {next_vertices})) AS (a, b)"
    )
    return project(endpoints, *kept, x1="a[0]", y1="a[1]", x2="b[0]", y2="b[1]")


def join_points_to_areas(
    points: DataFrame, areas: DataFrame, include_edges: bool = False
) -> DataFrame:
    """Join each point to every area that contains it, adding the area's attribute columns."""
    return skew_safe_join(
        points,
        spots_in_areas(points, areas, include_edges),
        COORDINATE_COLUMNS,
        "inner",
    )


def spots_in_areas(
    points: DataFrame, areas: DataFrame, include_edges: bool = False
) -> DataFrame:
    """Return one row per distinct point location and area that contains it.

    Uses ray casting with the even-odd rule over all rings, which handles holes, exclaves and
    self-intersecting rings. A location exactly on an edge matches only if ``include_edges`` is set.
    """
    edges = _join_points_to_edges(points, areas, reach_degrees=0.0)
    # A location has one band and salt per area, so grouping by them reuses the join's partitioning.
    pair_keys = [
        "_band",
        "_salt",
        *COORDINATE_COLUMNS,
        *get_area_attribute_columns(areas),
    ]
    return find_contained_pairs(edges, pair_keys, include_edges).drop("_band", "_salt")


def find_contained_pairs(
    edges: DataFrame, pair_keys: Sequence[str], include_edges: bool
) -> DataFrame:
    """Given location-edge rows, return ``pair_keys`` for each location inside its ``_area``."""
    edges_at_latitude = edges.filter(
        "latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)"
    )
    ray_cast_results = aggregate(
        edges_at_latitude,
        ["_area", *pair_keys],
        _odd=f"count_if({_CROSSES_EASTWARD_RAY}) % 2 = 1",
        _on_edge=f"bool_or({_IS_ON_EDGE})",
    )
    is_inside = "_odd OR _on_edge" if include_edges else "_odd AND NOT _on_edge"
    return ray_cast_results.filter(is_inside).selectExpr(*pair_keys)


def find_points_near_areas(
    points: DataFrame, areas: DataFrame, max_distance_m: float, on_sphere: bool
) -> DataFrame:
    """Return location-area pairs within ``max_distance_m``, with ``inside`` and ``distance_m``.

    The distance is 0 inside the area, and otherwise the distance to the nearest point on any edge.
    That point is found in an equirectangular projection at the location's latitude. The distance
    is measured in the same projection, or along the great circle if ``on_sphere`` is set. The
    search wraps around the antimeridian.
    """
    pair_keys = [*COORDINATE_COLUMNS, *get_area_attribute_columns(areas)]
    edges = _join_points_to_edges(
        points, areas, reach_degrees=max_distance_m / SPHERE_M_PER_DEGREE
    )
    cos_lat_squared = "pow(cos(radians(latitude)), 2)"
    edge_fraction = (
        f"try_divide((longitude - x1) * (x2 - x1) * {cos_lat_squared} + (latitude - y1) * (y2 - y1),"
        f" pow(x2 - x1, 2) * {cos_lat_squared} + pow(y2 - y1, 2))"
    )
    edges = project(
        edges, "*", _along=f"least(1, greatest(0, coalesce({edge_fraction}, 0)))"
    )
    delta_lon = "(x1 - longitude + _along * (x2 - x1))"
    delta_lat = "(y1 - latitude + _along * (y2 - y1))"
    if on_sphere:
        distance = great_circle_m(
            "0", "latitude", delta_lon, f"(latitude + {delta_lat})"
        )
    else:
        distance = f"{PLANE_M_PER_DEGREE} * sqrt(pow({delta_lon}, 2) * {cos_lat_squared} + pow({delta_lat}, 2))"
    crossing_count = f"count_if(_band = _own_band AND {_CROSSES_EASTWARD_RAY})"
    pair_distances = aggregate(
        edges,
        ["_area", *pair_keys],
        inside=f"{crossing_count} % 2 = 1 AND NOT bool_or({_IS_ON_EDGE})",
        _to_edge=f"min({distance})",
    )
    nearby_pairs = pair_distances.filter(
        f"inside OR _to_edge <= {literal(max_distance_m)}"
    )
    return project(
        nearby_pairs, *pair_keys, "inside", distance_m="IF(inside, 0D, _to_edge)"
    )


def get_area_attribute_columns(areas: DataFrame) -> list[str]:
    """Return the area columns that a spatial join passes through to its result."""
    return [name for name in areas.columns if name not in ("row_no", *_EXTENT_COLUMNS)]


def _with_grid_size(boxes: DataFrame) -> DataFrame:
    longest_side = "greatest(max_lon - min_lon, max_lat - min_lat)"
    when_clauses = " ".join(
        f"WHEN {longest_side} <= {literal(size * _CELLS_ACROSS)} THEN {literal(size)}"
        for size in _GRID_SIZES[:-1]
    )
    return project(
        boxes, "*", _grid=f"CASE {when_clauses} ELSE {literal(_GRID_SIZES[-1])} END"
    )


def _explode_to_grid_cells(boxes: DataFrame) -> DataFrame:
    return project(
        boxes,
        "*",
        _column="explode(sequence(floor(min_lon / _grid), floor(max_lon / _grid)))",
        _row="explode(sequence(floor(min_lat / _grid), floor(max_lat / _grid)))",
    )


def _band(latitude: Sql) -> Sql:
    """Return the index of the area's band containing ``latitude``, clamped to the valid range."""
    return (
        f"int(least(_bands - 1, greatest(0, ({latitude} - _south) / _height * _bands)))"
    )


def _join_points_to_edges(
    points: DataFrame, areas: DataFrame, reach_degrees: float
) -> DataFrame:
    """Join each location to the edges in the areas and latitude bands within ``reach_degrees``.

    Areas with more locations get narrower bands, and bands with many locations are salted to
    limit skew.
    """
    areas_with_geometry = project(
        areas.filter("vertices > 0"),
        "*",
        _area="row_no",
        _south="min_lat",
        _height="greatest(max_lat - min_lat, 1e-12)",
    )
    boxes = areas_with_geometry.drop("geometria", "row_no")
    boxes = (
        _buffer_boxes(boxes, reach_degrees)
        if reach_degrees
        else project(boxes, "*", _turn="0")
    )
    candidate_pairs = checkpoint(
        join_points_to_boxes(points.select(*COORDINATE_COLUMNS).distinct(), boxes).drop(
            *BBOX_COLUMNS
        )
    )
    num_bands = "ceil(least(max(vertices) / 4, sqrt(max(vertices) * count(*)) / 2))"
    bucket_counts = broadcast_if_small(
        aggregate(
            candidate_pairs,
            ["_area"],
            _bands=num_bands,
            _salts=f"ceil(count(*) / {num_bands} / {_SPOTS_PER_KEY})",
        )
    )
    radius = literal(reach_degrees)
    probes = project(
        candidate_pairs.join(bucket_counts, "_area"),
        "*",
        _salt="pmod(xxhash64(longitude, latitude), _salts)",
        _own_band=_band("latitude"),
        _band=f"explode(sequence({_band(f'latitude - {radius}')}, {_band(f'latitude + {radius}')}))",
    )
    edges = project(
        explode_edges(
            areas_with_geometry.join(bucket_counts, "_area"),
            "_area",
            "_south",
            "_height",
            "_bands",
            "_salts",
        ),
        *("_area", "x1", "y1", "x2", "y2"),
        _band=f"explode(sequence({_band('least(y1, y2)')}, {_band('greatest(y1, y2)')}))",
        _salt="explode(sequence(0, _salts - 1))",
    )
    joined = probes.join(disable_broadcast(edges), ["_area", "_band", "_salt"])
    return project(joined, "* EXCEPT (x1, x2)", x1="x1 + _turn", x2="x2 + _turn")


def _buffer_boxes(boxes: DataFrame, reach_degrees: float) -> DataFrame:
    """Expand bounding boxes by ``reach_degrees``.

    Any part past the antimeridian becomes a separate box, shifted by ``_turn`` degrees of longitude.
    """
    lat_buffer = literal(reach_degrees)
    max_abs_lat = f"least(90, greatest(abs(min_lat), abs(max_lat)) + {lat_buffer})"
    lon_buffer = f"least(180, {lat_buffer} / cos(radians({max_abs_lat})))"
    return project(
        project(boxes, "*", _turn="explode(array(-360, 0, 360))"),
        f"* EXCEPT ({', '.join(BBOX_COLUMNS)})",
        min_lon=f"greatest(-180, min_lon + _turn - {lon_buffer})",
        min_lat=f"greatest(-90, min_lat - {lat_buffer})",
        max_lon=f"least(180, max_lon + _turn + {lon_buffer})",
        max_lat=f"least(90, max_lat + {lat_buffer})",
    ).filter("min_lon <= max_lon")
