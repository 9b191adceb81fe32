"""Find where the edges of an outline cross or touch, using a self-join on grid cells.

Each outline has its own ``_grid``. The ``cell`` size is a few times the mean edge length, so a
typical edge falls in one or two cells and is compared with only a few others, and a large outline
is spread across many tasks. The pixel ``width`` and ``height`` are the unit in the last place
(ULP) of the outline's largest x and y coordinates.
"""

from pyspark.sql import DataFrame

from tractwise.functions.geo import flatten_vertices
from tractwise.functions.plane import Point, same_point, side, turn
from tractwise.functions.sql import Sql, all_of, array, literal, record
from tractwise.operators.relational import disable_broadcast, project
from tractwise.operators.spatial import explode_edges

OUTLINE_ID_COLUMN = "_outline"
CELL_KEY = [OUTLINE_ID_COLUMN, "_column", "_row"]
START, END = ("x1", "y1"), ("x2", "y2")
OTHER_START = ("x3", "y3")
OTHER_END = ("x4", "y4")
EDGE = (*START, *END)
OTHER_EDGE = (*OTHER_START, *OTHER_END)

_EDGES_PER_CELL = 4
# Minimum cell size in degrees, and the fraction by which cells overlap (at least 64 pixels).
_MIN_CELL_SIZE = 2.0**-32
_MARGIN = literal(2.0**-7)
# Maximum distance, in pixels, that rounding error can move a vertex off the edge it lies on.
_PIXEL_ALIGNED_THRESHOLD = 8


def build_grid_spec(geometry: Sql, mean_edge_length: Sql) -> Sql:
    """Build the ``_grid`` struct for a geometry with the given mean edge length."""

    def compute_ulp(axis: int) -> Sql:
        max_abs_coordinate = f"array_max(transform({flatten_vertices(geometry)}, vertex -> abs(vertex[{axis}])))"
        return (
            f"pow(2, floor(log2(greatest({max_abs_coordinate}, 1e-100)) + 1e-9) - 52)"
        )

    cell_size = (
        f"greatest({_EDGES_PER_CELL} * {mean_edge_length}, {literal(_MIN_CELL_SIZE)})"
    )
    return record(
        {"cell": cell_size, "width": compute_ulp(0), "height": compute_ulp(1)}
    )


def extract_nonzero_edges(outlines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return edges of non-zero length with their outline ID, ``_grid`` and ``extra_columns``."""
    return explode_edges(
        outlines_df, OUTLINE_ID_COLUMN, "_grid", *extra_columns
    ).filter(f"NOT {same_point(START, END)}")


def assign_edges_to_cells(edges_df: DataFrame) -> DataFrame:
    """Explode each edge into one row per cell that it intersects, including the cell margin.

    Other cells in the edge's bounding box are skipped.
    """

    def explode_cell_range(start: Sql, end: Sql) -> Sql:
        first_cell = f"floor(least({start}, {end}) / _grid.cell - {_MARGIN})"
        return f"explode(sequence({first_cell}, floor(greatest({start}, {end}) / _grid.cell + {_MARGIN})))"

    def interpolate_y(grid_column: Sql, fraction_if_vertical: int) -> Sql:
        fraction = f"coalesce(try_divide(({grid_column}) * _grid.cell - x1, x2 - x1), {fraction_if_vertical})"
        return f"y1 + (y2 - y1) * least(1, greatest(0, {fraction}))"

    column_spans_df = project(
        project(edges_df, "*", _column=explode_cell_range("x1", "x2")),
        "*",
        _west=interpolate_y(f"_column - {_MARGIN}", 0),
        _east=interpolate_y(f"_column + 1 + {_MARGIN}", 1),
    )
    return project(
        column_spans_df,
        *edges_df.columns,
        "_column",
        _row=explode_cell_range("_west", "_east"),
    )


def bounding_boxes_intersect() -> Sql:
    """Return a predicate for whether the ``EDGE`` and ``OTHER_EDGE`` bounding boxes intersect."""
    return all_of(
        f"least({axis}1, {axis}2) <= greatest({axis}3, {axis}4)"
        f" AND least({axis}3, {axis}4) <= greatest({axis}1, {axis}2)"
        for axis in "xy"
    )


def find_edge_contacts(outlines_df: DataFrame) -> DataFrame:
    """Find edges whose interior is crossed or nearly touched by another edge of the same outline.

    ``crosses`` is true if the two intersect at a single point that is an endpoint of neither.
    ``stop`` is the other edge's start vertex if it lies on this edge, either exactly (``exact``)
    or within rounding error. Contacts found in several cells are not deduplicated.
    """
    tolerance = f"{_PIXEL_ALIGNED_THRESHOLD} * greatest(_grid.width, _grid.height)"
    edges_df = project(
        assign_edges_to_cells(extract_nonzero_edges(outlines_df)),
        *CELL_KEY,
        *EDGE,
        slack=f"{tolerance} * (abs(x2 - x1) + abs(y2 - y1))",
    )
    other_edges_df = edges_df.toDF(*CELL_KEY, *OTHER_EDGE, "other_slack")
    edge = (START, END)
    other_edge = (OTHER_START, OTHER_END)
    may_cross = all_of(
        [
            bounding_boxes_intersect(),
            *(
                f"NOT {same_point(endpoint, other_endpoint)}"
                for endpoint in edge
                for other_endpoint in other_edge
            ),
            _may_straddle(edge, other_edge, "slack"),
            _may_straddle(other_edge, edge, "other_slack"),
        ]
    )
    is_vertex_on_edge = all_of(
        [
            "(x3 - x1) * (x2 - x1) + (y3 - y1) * (y2 - y1) > 0",
            "(x3 - x2) * (x1 - x2) + (y3 - y2) * (y1 - y2) > 0",
            f"abs({side(*edge, OTHER_START)}) <= slack",
        ]
    )
    # Floating-point checks filter out nearly all pairs in the join; the rest get an exact test.
    candidates_df = edges_df.join(disable_broadcast(other_edges_df), CELL_KEY).filter(
        f"{may_cross} OR {is_vertex_on_edge}"
    )
    triangles = array(
        array([*line[0], *line[1], *point])
        for line, points in ((edge, other_edge), (other_edge, edge))
        for point in points
    )
    corners = [(f"corners[{offset}]", f"corners[{offset + 1}]") for offset in (0, 2, 4)]
    contact_vertex = record({"x": "x3", "y": "y3", "exact": "turns[0] = 0"})
    return project(
        project(
            candidates_df,
            "*",
            turns=f"transform({triangles}, corners -> {turn(*corners)})",
        ),
        OUTLINE_ID_COLUMN,
        *EDGE,
        crosses="turns[0] * turns[1] < 0 AND turns[2] * turns[3] < 0",
        stop=f"IF({is_vertex_on_edge}, {contact_vertex}, NULL)",
    )


def _may_straddle(
    line: tuple[Point, Point], points: tuple[Point, Point], tolerance: Sql
) -> Sql:
    """Return a predicate that is false only if both points are clearly on one side of the line."""
    sides = ", ".join(side(*line, point) for point in points)
    return f"least({sides}) <= {tolerance} AND greatest({sides}) >= -{tolerance}"
