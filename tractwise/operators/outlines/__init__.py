"""Validate, simplify, repair and measure the polygon outlines in a ``geometria`` column.

Outlines are exploded into edges. Joins on grid cells find where edges cross or touch
(``contacts``), then joins and aggregations split the edges and cancel overlapping ones
(``noding``). Two steps need a whole outline in a single row and run on NumPy: assembling the
remaining edges into rings (``tracing``) and simplifying rings (``simplify``).

Geometries must be well-formed or null, as returned by ``spatial.with_extent``. No key column is
required. Each operator eagerly writes its input to the shared checkpoint directory.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.geo import COORDINATES_TYPE, multi_polygon, flatten_vertices
from tractwise.functions.plane import side
from tractwise.functions.sql import Sql, any_of, array, identifier
from tractwise.operators.outlines.audit import (
    FAULT_COLUMNS,
    IS_FAULTY,
    InspectionResult,
    inspect_shapes,
)
from tractwise.operators.outlines.contacts import EDGE, OUTLINE_ID_COLUMN
from tractwise.operators.outlines.noding import (
    find_snapped_vertices,
    compute_noded_edges,
)
from tractwise.operators.outlines.simplify import simplify_batch
from tractwise.operators.outlines.tracing import trace_batch
from tractwise.operators.relational import (
    aggregate,
    disable_broadcast,
    project,
    union_all,
)

# Intermediate arrays are several times larger than the input, so process each batch in slices.
_OUTLINES_PER_SLICE = 500

_VERTICES_SQL = flatten_vertices("geometria")
# True unless the outline is one simple ring. A vertex hash collision only causes an extra rebuild.
_IS_COMPLEX_SQL = "geometria IS NOT NULL AND " + any_of(
    [
        f"{IS_FAULTY} OR _touches",
        "size(flatten(geometria.coordinates)) > 1",
        f"size(array_distinct(transform({_VERTICES_SQL}, vertex -> xxhash64(vertex[0], vertex[1]))))"
        f" < size({_VERTICES_SQL}) - 1",
    ]
)
_ORIENTED_COORDINATES_SQL = "coalesce(_redrawn, geometria.coordinates)"


def validate_outlines(shapes: DataFrame) -> DataFrame:
    """Add a column for each validity check, plus ``is_valid`` for outlines that pass them all.

    The checks detect missing geometries, unclosed rings, rings with fewer than three distinct
    vertices, consecutive duplicate vertices, and edges that cross away from their endpoints.
    """
    return project(
        inspect_shapes(shapes).outlines,
        *map(identifier, shapes.columns),
        no_geometry="geometria IS NULL",
        **{fault: f"_{fault}" for fault in FAULT_COLUMNS},
        is_valid=f"geometria IS NOT NULL AND NOT {IS_FAULTY}",
    )


def simplify_outlines(shapes: DataFrame, tolerance: float | str) -> DataFrame:
    """Drop vertices that lie within ``tolerance`` degrees of the edge that replaces them.

    ``tolerance`` is a number or a SQL expression. Valid outlines keep all their rings and stay
    valid. Invalid outlines are returned unchanged; use ``repaired`` to fix them.
    """
    simplified_df = _thinned(
        inspect_shapes(shapes).outlines, f"IF({IS_FAULTY}, NULL, double({tolerance}))"
    )
    return simplified_df.selectExpr(*_get_attribute_columns(shapes), "geometria")


def repaired(shapes: DataFrame, tolerance: float | str = 0.0) -> DataFrame:
    """Rebuild invalid outlines, preserving their interior, and add ``repair_status``.

    The status is ``absent``, ``valid``, ``repaired``, or ``failed`` for an outline that encloses
    no area and is left unchanged. If ``tolerance`` is set, the result is also simplified as in
    ``simplify_outlines``.
    """
    inspection = inspect_shapes(shapes)
    if inspection.any_faulty:
        rebuilt_df = _redrawn(inspection, IS_FAULTY)
    else:
        rebuilt_df = project(
            inspection.outlines, "*", _redrawn=f"cast(NULL AS {COORDINATES_TYPE})"
        )
    has_area = "array_size(_redrawn) > 0"
    repaired_df = project(
        rebuilt_df,
        *_get_attribute_columns(shapes),
        geometria=multi_polygon(f"IF({has_area}, _redrawn, geometria.coordinates)"),
        repair_status="CASE WHEN geometria IS NULL THEN 'absent' WHEN _redrawn IS NULL THEN 'valid'"
        f" WHEN {has_area} THEN 'repaired' ELSE 'failed' END",
    )
    if not tolerance:
        return repaired_df
    return _thinned(
        repaired_df, f"IF(repair_status = 'failed', NULL, double({tolerance}))"
    )


def with_area(shapes: DataFrame) -> DataFrame:
    """Add ``area_deg2``, the planar area of each outline's interior in square degrees."""
    return project(
        _redrawn(inspect_shapes(shapes), _IS_COMPLEX_SQL),
        *map(identifier, shapes.columns),
        area_deg2=f"abs({_signed_area(_ORIENTED_COORDINATES_SQL)})",
    )


def orient_outlines(shapes: DataFrame) -> DataFrame:
    """Give each outline a consistent winding order and add its signed area, ``signed_deg2``.

    The interior is to the left of every edge if the signed area is positive, else to the right.
    """
    return project(
        _redrawn(inspect_shapes(shapes), _IS_COMPLEX_SQL),
        *_get_attribute_columns(shapes),
        geometria=multi_polygon(_ORIENTED_COORDINATES_SQL),
        signed_deg2=_signed_area(_ORIENTED_COORDINATES_SQL),
    )


def _redrawn(inspection: InspectionResult, condition: Sql) -> DataFrame:
    """Add ``_redrawn``, the outline rebuilt as simple rings, for rows that match ``condition``.

    All other rows bypass the joins and get null.
    """
    outlines_df, contacts_df, _ = inspection
    selected_df = outlines_df.filter(condition)
    edges_df = project(
        compute_noded_edges(selected_df, contacts_df),
        OUTLINE_ID_COLUMN,
        edge=array(EDGE),
    )
    grouped_df = aggregate(
        union_all([edges_df, find_snapped_vertices(selected_df)]),
        [OUTLINE_ID_COLUMN],
        edges="sort_array(collect_list(edge))",
        moves="sort_array(collect_list(move))",
    )
    rings = _apply_outline_udf(trace_batch, "edges", "moves").alias("_redrawn")
    traced_df = grouped_df.filter("size(edges) > 0").select(OUTLINE_ID_COLUMN, rings)
    rebuilt_df = selected_df.join(
        disable_broadcast(traced_df), OUTLINE_ID_COLUMN, "left"
    )
    rebuilt_df = rebuilt_df.withColumn(
        "_redrawn", F.expr("coalesce(_redrawn, array())")
    )
    return union_all([rebuilt_df, outlines_df.filter(f"NOT ({condition})")])


def _thinned(shapes: DataFrame, tolerance: Sql) -> DataFrame:
    rings = _apply_outline_udf(simplify_batch, "geometria.coordinates", tolerance)
    simplified_df = shapes.withColumn("_thinned", rings)
    return simplified_df.withColumn(
        "geometria", F.expr(multi_polygon("_thinned"))
    ).drop("_thinned")


def _signed_area(coordinates: Sql) -> Sql:
    """Sum the signed areas of the triangles formed by each edge and its ring's first vertex."""
    triangle_points = (
        (f"{vertex}[0]", f"{vertex}[1]")
        for vertex in ("ring[0]", "get(ring, at - 1)", "vertex")
    )
    ring_terms = (
        f"transform(ring, (vertex, at) -> coalesce({side(*triangle_points)}, 0D))"
    )
    doubled_areas = f"flatten(transform(flatten({coordinates}), ring -> {ring_terms}))"
    return f"aggregate({doubled_areas}, 0D, (total, part) -> total + part) / 2"


def _get_attribute_columns(shapes: DataFrame) -> list[Sql]:
    return [identifier(name) for name in shapes.columns if name != "geometria"]


def _apply_outline_udf(batch_func: Callable[..., pa.Array], *arguments: Sql) -> Column:
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), _OUTLINES_PER_SLICE)
        slices = (
            [column.slice(offset, _OUTLINES_PER_SLICE) for column in columns]
            for offset in offsets
        )
        return pa.concat_arrays(
            [batch_func(*sliced_columns) for sliced_columns in slices]
        )

    return F.arrow_udf(apply_in_slices, COORDINATES_TYPE)(*map(F.expr, arguments))
