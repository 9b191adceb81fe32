"""Node outline edges so they intersect only at their endpoints, using a fixed number of joins.

Edges are first split at the vertices that lie on them. Segments that occur an even number of times
are dropped, since they enclose no area. This is sufficient for outlines without self-intersections.

Intersection points have to be rounded, and moving segments to a rounded point can introduce new
intersections. Snap rounding (Hobby, 1999) prevents this: every vertex and intersection marks a hot
pixel, and each edge is routed through the centres of all hot pixels it passes through. Pixels are
as small as double precision allows and use integer coordinates, whose products fit exactly in a
decimal.
"""

from pyspark.sql import DataFrame

from tractwise.functions.geo import flatten_vertices
from tractwise.functions.plane import Point, same_point
from tractwise.functions.sql import Sql, array, record
from tractwise.operators.lineage import stage_with_metrics
from tractwise.operators.outlines.contacts import (
    CELL_KEY,
    EDGE,
    END,
    OTHER_EDGE,
    OTHER_END,
    OTHER_START,
    OUTLINE_ID_COLUMN,
    START,
    bounding_boxes_intersect,
    extract_nonzero_edges,
    assign_edges_to_cells,
)
from tractwise.operators.relational import (
    aggregate,
    disable_broadcast,
    project,
    union_all,
)

_PIXEL_SIZE_BY_AXIS = {"x": "_grid.width", "y": "_grid.height"}


def compute_noded_edges(outlines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the noded boundary edges of inspected outlines, each starting at its lesser endpoint.

    In a self-intersecting outline, a vertex also splits edges that it nearly touches. A boundary
    retraced through different vertices then cancels out instead of intersecting itself repeatedly.
    """
    nodes = contacts.filter("stop IS NOT NULL").drop("crosses")
    segments = _split_edges_at_nodes(extract_nonzero_edges(outlines, "_crosses"), nodes)
    staged_segments, metrics = stage_with_metrics(
        segments, tangled="count_if(_crosses)"
    )
    if not metrics["tangled"]:
        return staged_segments
    return union_all(
        [
            staged_segments.filter("NOT _crosses"),
            _snap_round_edges(staged_segments.filter("_crosses")),
        ]
    )


def find_snapped_vertices(outlines: DataFrame) -> DataFrame:
    """Return the vertices moved by snapping, with ``move`` as ``[new x, new y, old x, old y]``."""
    vertices = project(
        outlines.filter("_crosses"),
        OUTLINE_ID_COLUMN,
        "_grid",
        vertex=f"explode({flatten_vertices('geometria')})",
    )
    points = project(vertices, OUTLINE_ID_COLUMN, "_grid", x="vertex[0]", y="vertex[1]")
    centre = (_snap_to_pixel_centre("x"), _snap_to_pixel_centre("y"))
    moved = points.filter(f"NOT {same_point(centre, ('x', 'y'))}")
    return project(moved, OUTLINE_ID_COLUMN, move=array([*centre, "x", "y"]))


def _split_edges_at_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split edges at their nodes and keep the segments that occur an odd number of times."""
    edges_with_nodes = aggregate(
        union_all([edges, nodes]),
        [OUTLINE_ID_COLUMN, *EDGE],
        times="count(_crosses)",
        _crosses="max(_crosses)",
        _grid="first(_grid, true)",
        stops="collect_set(stop)",
    )
    directed_x = "stop.x * sign(x2 - x1)"
    directed_y = "stop.y * sign(y2 - y1)"
    sort_key = (
        "IF(abs(x2 - x1) >= abs(y2 - y1),"
        f" array({directed_x}, {directed_y}), array({directed_y}, {directed_x}))"
    )
    sorted_nodes = (
        "sort_array(transform(filter(stops, stop -> stop.exact OR _crosses),"
        f" stop -> {record({'progress': sort_key, 'spot': 'array(stop.x, stop.y)'})})).spot"
    )
    outline_columns = (OUTLINE_ID_COLUMN, "_grid", "_crosses")
    paths = project(
        edges_with_nodes.filter("times % 2 = 1"),
        *outline_columns,
        *EDGE,
        via=sorted_nodes,
    )
    endpoints = "concat(array(array(x1, y1)), via), concat(via, array(array(x2, y2)))"
    segments = paths.selectExpr(
        *outline_columns, f"inline(arrays_zip({endpoints})) AS (a, b)"
    ).filter("a != b")
    undirected = project(
        segments,
        *outline_columns,
        x1="least(a, b)[0]",
        y1="least(a, b)[1]",
        x2="greatest(a, b)[0]",
        y2="greatest(a, b)[1]",
    )
    segment_counts = aggregate(undirected, [*outline_columns, *EDGE], times="count(*)")
    return segment_counts.filter("times % 2 = 1").drop("times")


def _snap_round_edges(edges: DataFrame) -> DataFrame:
    """Snap-round edges by splitting them at the centres of the hot pixels they pass through.

    Both joins use the cell key, since a cell contains every edge passing through any of its pixels.
    """
    pixel_coords = {name: _to_pixels(name) for name in EDGE}
    cell_edges = project(
        assign_edges_to_cells(edges), *CELL_KEY, "_grid", **pixel_coords
    )
    candidates = cell_edges.join(
        disable_broadcast(_find_hot_pixels(cell_edges.drop("_grid"))), CELL_KEY
    ).filter(
        "x >= least(x1, x2) AND x <= greatest(x1, x2)"
        " AND y >= least(y1, y2) AND y <= greatest(y1, y2)"
    )
    # Pixels are half-open: they include the west and south sides, and only the south-west corner.
    intersecting = project(
        candidates, "*", aside=f"2 * {_exact_orientation(START, END, ('x', 'y'))}"
    ).filter(
        "abs(aside) < abs(x2 - x1) + abs(y2 - y1) OR aside = (x2 - x1) - (y2 - y1)"
    )
    nodes = project(
        intersecting,
        OUTLINE_ID_COLUMN,
        **{name: _to_degrees(name) for name in EDGE},
        stop=record({"x": _to_degrees("x"), "y": _to_degrees("y"), "exact": "true"}),
    )
    snapped_coords = {name: _snap_to_pixel_centre(name) for name in EDGE}
    return _split_edges_at_nodes(
        project(edges, OUTLINE_ID_COLUMN, "_grid", "_crosses", **snapped_coords), nodes
    )


def _find_hot_pixels(cell_edges: DataFrame) -> DataFrame:
    """Return the pixels ``x, y`` of the edge endpoints and intersections for each cell.

    If floating-point error makes an intersection's pixel ambiguous, all candidates are included.
    """
    other_edges = cell_edges.toDF(*CELL_KEY, *OTHER_EDGE)
    pairs = cell_edges.join(disable_broadcast(other_edges), CELL_KEY).filter(
        f"{bounding_boxes_intersect()} AND {array(EDGE)} < {array(OTHER_EDGE)}"
    )
    orientations = project(
        pairs,
        *CELL_KEY,
        *EDGE,
        at_start=f"double({_exact_orientation(OTHER_START, OTHER_END, START)})",
        at_end=f"double({_exact_orientation(OTHER_START, OTHER_END, END)})",
        at_other_start=f"double({_exact_orientation(START, END, OTHER_START)})",
        at_other_end=f"double({_exact_orientation(START, END, OTHER_END)})",
    )

    def explode_candidates(axis: str) -> Sql:
        offset = f"at_start / (at_start - at_end) * ({axis}2 - {axis}1)"
        bounds = (
            f"{axis}1 + floor({offset} * (1 {sign} 1e-15) + 0.5D)" for sign in "-+"
        )
        return f"explode(sequence({', '.join(bounds)}))"

    crossing_pairs = orientations.filter(
        "at_start * at_end < 0 AND at_other_start * at_other_end < 0"
    )
    crossing_pixels = project(
        crossing_pairs, *CELL_KEY, x=explode_candidates("x"), y=explode_candidates("y")
    )
    return crossing_pixels.union(
        cell_edges.selectExpr(*CELL_KEY, "stack(2, x1, y1, x2, y2)")
    ).distinct()


def _exact_orientation(a: Point, b: Point, c: Point) -> Sql:
    """Build the orientation determinant of three pixels, using exact decimal arithmetic."""

    def offset(point: Point, axis: int) -> Sql:
        return f"cast({point[axis]} - {a[axis]} AS decimal(17, 0))"

    return f"({offset(b, 0)} * {offset(c, 1)} - {offset(b, 1)} * {offset(c, 0)})"


def _to_pixels(column: str) -> Sql:
    return f"bigint(rint({column} / {_PIXEL_SIZE_BY_AXIS[column[0]]}))"


def _to_degrees(column: str) -> Sql:
    return f"{column} * {_PIXEL_SIZE_BY_AXIS[column[0]]}"


def _snap_to_pixel_centre(column: str) -> Sql:
    return f"{_to_pixels(column)} * {_PIXEL_SIZE_BY_AXIS[column[0]]}"
