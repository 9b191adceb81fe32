"""Exact nearest-neighbour join on the sphere, with no distance limit.

Sites are indexed in a hierarchical 3D grid of cubic cells, which needs no special handling of the
poles or the antimeridian. The search for each point starts from the cells guaranteed to contain its
nearest site, prunes cells by distance bounds, and expands dense cells into their children. The
point is compared only with the sites in the remaining cells, so a point near a dense area is never
joined to all of that area's sites.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.geo import EARTH_RADIUS_M, great_circle_m
from tractwise.functions.sql import Sql, array, struct_of_columns
from tractwise.operators.lineage import (
    checkpoint,
    checkpoint_all,
    checkpoint_with_metrics,
)
from tractwise.operators.relational import aggregate, skew_safe_join, project, union_all

# Cells are 8 m wide at level 0 and grow 4x per level; one top-level cell contains the globe.
_MIN_CELL_SIZE_M = 8
_MAX_LEVEL = 11
# From this level up, fewer than 50,000 cells intersect the Earth's surface and a single cell may
# contain every point, so these levels use a broadcast join.
_COARSE_LEVEL = 7
_CELL_WIDTH_SQL = f"shiftleft({_MIN_CELL_SIZE_M}L, 2 * level)"

_AXES = ("x", "y", "z")
_CELL_KEY = ("level", "cell_x", "cell_y", "cell_z")


def _euclidean_norm(component_template: str) -> Sql:
    return (
        "sqrt("
        + " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
        + ")"
    )


# Minimum and maximum Euclidean distance from a point to the bounding box of a cell's sites.
_MIN_DISTANCE_SQL = _euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
_MAX_DISTANCE_SQL = _euclidean_norm("greatest({0} - min_{0}, max_{0} - {0})")
_SITE_DISTANCE_SQL = _euclidean_norm("{0} - _site.{0}")


def find_nearest_site(
    points_df: DataFrame,
    point_key: str,
    sites_df: DataFrame,
    site_key: str,
    decimals: int = 1,
    sites_per_cell: int = 256,
) -> DataFrame:
    """Return the key of each point's nearest site and the great-circle ``distance_m`` to it.

    Both inputs must have valid ``longitude`` and ``latitude``. Distances are rounded to
    ``decimals`` before comparison, and ties are broken by the lowest site key. If there are no
    sites, both result columns are null. ``sites_per_cell`` trades the number of passes against
    the number of comparisons and does not affect the result.
    """
    unique_sites_df = aggregate(
        sites_df, ["longitude", "latitude"], **{site_key: f"min({site_key})"}
    )
    points_df = points_df.selectExpr(point_key, "longitude", "latitude")
    unique_sites_df, points_df = checkpoint_all(
        _add_cartesian_coordinates(unique_sites_df),
        _add_cartesian_coordinates(points_df),
    )
    candidates_df, levels = _find_candidate_cells(
        points_df, point_key, unique_sites_df, 10.0**-decimals, sites_per_cell
    )
    site_cells_df = project(
        _assign_cells(unique_sites_df, levels),
        *_CELL_KEY,
        site_key,
        _site=struct_of_columns(["longitude", "latitude", *_AXES]),
    )
    distance = great_circle_m(
        "longitude", "latitude", "_site.longitude", "_site.latitude"
    )
    nearest_df = aggregate(
        skew_safe_join(candidates_df, site_cells_df, _CELL_KEY, "inner").filter(
            f"{_SITE_DISTANCE_SQL} <= reach"
        ),
        [point_key],
        nearest=f"min(struct(round({distance}, {decimals}) AS distance_m, {site_key}))",
    )
    joined_df = points_df.join(nearest_df, point_key, "left")
    return joined_df.selectExpr(point_key, f"nearest.{site_key}", "nearest.distance_m")


def _find_candidate_cells(
    points_df: DataFrame,
    point_key: str,
    sites_df: DataFrame,
    tie_tolerance_m: float,
    sites_per_cell: int,
) -> tuple[DataFrame, list[int]]:
    """Return the leaf cells that cover each point's nearest sites, and the grid levels used."""
    point_columns = [point_key, "longitude", "latitude", *_AXES]
    bbox_exprs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    all_levels = list(range(_MAX_LEVEL + 1))
    grid_df = checkpoint(
        aggregate(
            _assign_cells(sites_df, all_levels),
            _CELL_KEY,
            sites="count(*)",
            **bbox_exprs,
        )
    )
    children_df = project(
        grid_df,
        child="struct(*)",
        level="level + 1",
        **{f"cell_{axis}": f"shiftright(cell_{axis}, 2)" for axis in _AXES},
    )

    coarse_grid_df = F.broadcast(grid_df.filter(f"level >= {_COARSE_LEVEL}"))
    containing_cells_df = union_all(
        [
            skew_safe_join(
                _assign_cells(points_df, all_levels[:_COARSE_LEVEL]),
                grid_df,
                _CELL_KEY,
                "inner",
            ),
            _assign_cells(points_df, all_levels[_COARSE_LEVEL:]).join(
                coarse_grid_df, list(_CELL_KEY)
            ),
        ]
    )
    search_radius_df = aggregate(
        containing_cells_df,
        point_columns,
        reach=f"min({_MAX_DISTANCE_SQL}) + {tie_tolerance_m}",
    )
    frontier_df = skew_safe_join(
        _find_cells_in_radius(search_radius_df), grid_df, _CELL_KEY, "inner"
    )
    leaf_dfs, levels = [], set()
    while True:
        bounds_df = project(
            frontier_df,
            *point_columns,
            *_CELL_KEY,
            crowded=f"sites > {sites_per_cell} AND level > 0",
            at_least=_MIN_DISTANCE_SQL,
            reach=f"min({_MAX_DISTANCE_SQL}) OVER (PARTITION BY {point_key}) + {tie_tolerance_m}",
        )
        candidates_df, metrics = checkpoint_with_metrics(
            bounds_df.filter("at_least <= reach"),
            crowded="count_if(crowded)",
            levels="collect_set(level)",
        )
        leaf_dfs.append(candidates_df.filter("NOT crowded"))
        levels.update(metrics["levels"])
        if not metrics["crowded"]:
            return union_all(leaf_dfs), sorted(levels) or [_MAX_LEVEL]
        expanded_df = skew_safe_join(
            candidates_df.filter("crowded"), children_df, _CELL_KEY, "inner"
        )
        frontier_df = expanded_df.selectExpr(*point_columns, "child.*")


def _add_cartesian_coordinates(points_df: DataFrame) -> DataFrame:
    """Add Cartesian coordinates in metres, offset to be non-negative."""
    longitude = "radians(longitude)"
    latitude = "radians(latitude)"
    return project(
        points_df,
        "*",
        x=f"{EARTH_RADIUS_M} * (1 + cos({latitude}) * cos({longitude}))",
        y=f"{EARTH_RADIUS_M} * (1 + cos({latitude}) * sin({longitude}))",
        z=f"{EARTH_RADIUS_M} * (1 + sin({latitude}))",
    )


def _cell_index(coordinate: Sql) -> Sql:
    return f"floor(({coordinate}) / {_CELL_WIDTH_SQL})"


def _assign_cells(points_df: DataFrame, levels: list[int]) -> DataFrame:
    per_level_df = project(points_df, "*", level=f"explode({array(map(str, levels))})")
    return project(
        per_level_df, "*", **{f"cell_{axis}": _cell_index(axis) for axis in _AXES}
    )


def _find_cells_in_radius(points_df: DataFrame) -> DataFrame:
    """Explode each point into the cells that cover its search radius, ``reach``.

    Cells are at least ``reach`` wide, so there are at most 27 per point.
    """
    level = f"int(least({_MAX_LEVEL}, greatest(0, ceil(log(4, reach / {_MIN_CELL_SIZE_M})))))"
    cell_ranges = {
        f"cell_{axis}": f"explode(sequence({_cell_index(f'{axis} - reach')}, {_cell_index(f'{axis} + reach')}))"
        for axis in _AXES
    }
    return project(project(points_df, "*", level=level), "*", **cell_ranges)
