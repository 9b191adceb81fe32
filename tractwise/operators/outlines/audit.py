"""Outline validity checks. Ring checks run per row; edge crossings are found with a self-join."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tractwise.functions.plane import Point, same_point
from tractwise.functions.sql import Sql
from tractwise.operators.lineage import stage_with_metrics, repartition_to_cores
from tractwise.operators.outlines.contacts import (
    OUTLINE_ID_COLUMN,
    find_edge_contacts,
    build_grid_spec,
)
from tractwise.operators.relational import aggregate, project

FAULT_COLUMNS = ("open_rings", "repeated_vertices", "flat_rings", "crosses")
_HAS_RING_FAULT = "_open_rings + _repeated_vertices + _flat_rings > 0"
IS_FAULTY = f"(_crosses OR {_HAS_RING_FAULT})"

# Broadcast the flags (an ID and two booleans per outline with contacts) up to this many contacts.
_BROADCAST_CONTACTS = 500_000

_RINGS_SQL = "flatten(geometria.coordinates)"


class InspectionResult(NamedTuple):
    """Two materialised tables, so that downstream steps can each read the subset they need."""

    outlines: DataFrame
    """The shapes with their ID, grid, ``_touches`` and the ``FAULT_COLUMNS`` prefixed by ``_``."""
    contacts: DataFrame
    """The edges that cross or touch another edge of the same outline."""
    any_faulty: bool


def inspect_shapes(shapes: DataFrame) -> InspectionResult:
    """Assign an ID to each shape and run the validity checks.

    When there are few contacts, their flags are broadcast so the join does not shuffle the shapes.
    """
    ring_faults_df = _with_ring_faults(repartition_to_cores(shapes))
    staged_df, ring_metrics = stage_with_metrics(
        ring_faults_df, faulty=f"count_if({_HAS_RING_FAULT})"
    )
    contacts_df, contact_metrics = stage_with_metrics(
        find_edge_contacts(staged_df), faulty="count_if(crosses)"
    )
    flags_df = aggregate(
        contacts_df,
        [OUTLINE_ID_COLUMN],
        _crosses="max(crosses)",
        _touches="max(stop.exact)",
    )
    flags_df = flags_df.hint(
        "broadcast" if contact_metrics["rows"] <= _BROADCAST_CONTACTS else "merge"
    )
    outlines_df = staged_df.join(flags_df, OUTLINE_ID_COLUMN, "left").fillna(
        False, ["_crosses", "_touches"]
    )
    return InspectionResult(
        outlines_df, contacts_df, ring_metrics["faulty"] + contact_metrics["faulty"] > 0
    )


def _with_ring_faults(shapes: DataFrame) -> DataFrame:
    edge_length = " + ".join(
        f"abs(vertex[{axis}] - get(ring, at - 1)[{axis}])" for axis in (0, 1)
    )
    edge_lengths = f"flatten(transform({_RINGS_SQL}, ring -> transform(ring, (vertex, at) -> {edge_length})))"
    total_length = "aggregate(_steps, 0D, (total, step) -> total + coalesce(step, 0D))"
    is_closed = same_point(_point("get(ring, 0)"), _point("try_element_at(ring, -1)"))
    is_duplicate = (
        f"exists(seen, other -> {same_point(_point('other'), _point('vertex'))})"
    )
    first_three_distinct = (
        "aggregate(ring, cast(array() AS array<array<double>>),"
        f" (seen, vertex) -> IF(size(seen) = 3 OR {is_duplicate}, seen, concat(seen, array(vertex))))"
    )
    return project(
        project(shapes, "*", _steps=edge_lengths),
        "* EXCEPT (_steps)",
        f"monotonically_increasing_id() AS {OUTLINE_ID_COLUMN}",
        _grid=build_grid_spec("geometria", f"try_divide({total_length}, size(_steps))"),
        _open_rings=_count(_RINGS_SQL, f"ring -> NOT {is_closed}"),
        _repeated_vertices=_count("_steps", "step -> step = 0"),
        _flat_rings=_count(_RINGS_SQL, f"ring -> size({first_three_distinct}) < 3"),
    )


def _point(vertex: Sql) -> Point:
    return f"{vertex}[0]", f"{vertex}[1]"


def _count(items: Sql, test: Sql) -> Sql:
    return f"coalesce(array_size(filter({items}, {test})), 0)"
