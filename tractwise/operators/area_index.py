"""A reusable grid-based spatial index for point-in-polygon lookups.

Each area is covered by a grid with its own cell size: the more vertices, the finer the grid. A cell
is either fully inside the area or ``on_border``; exterior cells are omitted. Points in interior
cells are matched with a single equi-join. Only points in border cells are tested against edges, and
only those in the same grid row. Results match ``spatial.spots_in_areas``, which is cheaper for a
one-off join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
)
from tractwise.operators.spatial import (
    COORDINATE_COLUMNS,
    get_area_attribute_columns,
    find_contained_pairs,
    explode_edges,
)

# Each grid row is stored as a bitmask, so its cells must fit in a long.
_MAX_CELLS_ACROSS = 58
_MIN_CELL_SIZE = 2.0**-20
# Tolerance in degrees, well above the floating-point error of any point on an edge.
_MARGIN = 1e-9

_GRID_ROW_KEY = ["_area", "_row"]


@dataclass(frozen=True)
class AreaIndex:
    """The tables that make up the spatial index."""

    edges: DataFrame
    """The edges of each area, repeated for every grid row they intersect."""
    cells: DataFrame
    """The cells that cover each area, with the area's attributes."""
    grids: DataFrame
    """The cell sizes used in each one-degree tile."""

    @classmethod
    def build(
        cls, areas: DataFrame, materialize: Callable[[str, DataFrame], DataFrame]
    ) -> "AreaIndex":
        """Index materialized areas from ``with_extent``. ``materialize`` saves a table by name."""
        span = "greatest(max_lon - min_lon, max_lat - min_lat)"
        cells_across = f"least(greatest(2 * sqrt(vertices), 12), {_MAX_CELLS_ACROSS})"
        cell_size = (
            f"pow(4, ceil(log(4, greatest({span} / {cells_across}, {_MIN_CELL_SIZE}))))"
        )
        gridded_areas = project(
            areas.filter("vertices > 0"), "*", _area="row_no", _grid=cell_size
        )
        row_range = (
            "sequence(floor(least(y1, y2) / _grid), floor(greatest(y1, y2) / _grid))"
        )
        edges = explode_edges(gridded_areas, "_area", "_grid", "min_lon")
        edges = materialize("edges", project(edges, "*", _row=f"explode({row_range})"))
        attributes = gridded_areas.select("_area", *get_area_attribute_columns(areas))
        cells = materialize("cells", _build_cell_cover(edges).join(attributes, "_area"))
        degree_tiles = project(
            cells,
            "_grid",
            _east=_explode_degree_cells("_column"),
            _north=_explode_degree_cells("_row"),
        )
        grids = aggregate(
            degree_tiles, ["_east", "_north"], _grids="collect_set(_grid)"
        )
        return cls(edges, cells, materialize("grids", grids))

    def cells_at(self, points: DataFrame) -> DataFrame:
        """Return one row per distinct location and covering cell. Points must be valid."""
        locations = project(
            points.select(*COORDINATE_COLUMNS).distinct(),
            "*",
            _east="floor(longitude)",
            _north="floor(latitude)",
        )
        # Safe to broadcast: at most one small row for each of about 65,000 one-degree tiles.
        locations_with_grids = locations.join(
            F.broadcast(self.grids), ["_east", "_north"]
        )
        probes = project(
            project(locations_with_grids, *COORDINATE_COLUMNS, _grid="explode(_grids)"),
            "*",
            _column="floor(longitude / _grid)",
            _row="floor(latitude / _grid)",
        )
        return skew_safe_join(
            probes, disable_broadcast(self.cells), ["_grid", "_column", "_row"], "inner"
        )

    def spots_in_areas(
        self, points: DataFrame, include_edges: bool = False
    ) -> DataFrame:
        """Return one row per distinct location and containing area. Points must be valid."""
        candidates = self.cells_at(points)
        output_columns = [
            name
            for name in candidates.columns
            if name[0] != "_" and name != "on_border"
        ]
        edges = disable_broadcast(
            self.edges.select(*_GRID_ROW_KEY, "x1", "y1", "x2", "y2")
        )
        border_matches = find_contained_pairs(
            candidates.filter("on_border").join(edges, _GRID_ROW_KEY),
            output_columns,
            include_edges,
        )
        return (
            candidates.filter("NOT on_border")
            .select(*output_columns)
            .union(border_matches)
        )


def _build_cell_cover(edges: DataFrame) -> DataFrame:
    """Return the border and interior cells of each area, using the even-odd rule.

    A cell that no edge touches is interior if an odd number of edges cross its row east of it.
    """

    def longitude_at(latitude: Sql, horizontal_fallback: Sql) -> Sql:
        fraction = f"least(greatest(try_divide({latitude} - y1, y2 - y1), 0), 1)"
        return f"IF(y1 = y2, {horizontal_fallback}, x1 + (x2 - x1) * {fraction})"

    def bitmask_before(column: Sql) -> Sql:
        return f"(shiftleft(1L, int({column} - _west)) - 1)"

    end_longitudes = f"{longitude_at('_row * _grid', 'x1')}, {longitude_at('(_row + 1) * _grid', 'x2')}"
    clipped_edges = project(
        edges,
        *_GRID_ROW_KEY,
        "_grid",
        _west="floor(min_lon / _grid) - 1",
        first=f"floor((least({end_longitudes}) - {_MARGIN}) / _grid)",
        last=f"floor((greatest({end_longitudes}) + {_MARGIN}) / _grid)",
        crosses="(y1 > _row * _grid) != (y2 > _row * _grid)",
    )
    row_masks = aggregate(
        clipped_edges,
        [*_GRID_ROW_KEY, "_grid", "_west"],
        touched=f"bit_or({bitmask_before('last + 1')} ^ {bitmask_before('first')})",
        inside=f"bit_xor(IF(crosses, {bitmask_before('first')}, 0L))",
        columns="sequence(min(first), max(last))",
    )
    cells = project(row_masks, "*", _column="explode(columns)")
    covering_cells = cells.filter("getbit(touched | inside, int(_column - _west)) = 1")
    on_border = "getbit(touched, int(_column - _west)) = 1"
    return project(
        covering_cells, *_GRID_ROW_KEY, "_grid", "_column", on_border=on_border
    )


def _explode_degree_cells(cell_index: Sql) -> Sql:
    return f"explode(sequence(floor({cell_index} * _grid), ceil(({cell_index} + 1) * _grid) - 1))"
