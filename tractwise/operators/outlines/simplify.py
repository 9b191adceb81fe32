"""Vectorized Douglas-Peucker simplification, refined until it leaves no outline invalid."""

import numpy as np
import pyarrow as pa

from tractwise.operators.outlines.batch import (
    Outlines,
    find_edge_intersections,
    find_run_bounds,
)


def simplify_batch(coordinates: pa.Array, tolerances: pa.Array) -> pa.Array:
    """Simplify each outline within its tolerance. A null tolerance keeps every vertex."""
    outlines = Outlines.of(coordinates)
    tolerance = tolerances.to_numpy(zero_copy_only=False)[outlines.outline]
    keep_mask = np.isnan(tolerance)
    keep_mask[np.concatenate(find_run_bounds(outlines.ring))] = True
    pending_outlines = np.unique(outlines.outline[~keep_mask])
    while len(pending_outlines):
        vertices = np.flatnonzero(np.isin(outlines.outline, pending_outlines))
        _keep_beyond_tolerance(
            outlines.xy, keep_mask, vertices[~keep_mask[vertices]], tolerance
        )
        to_restore = _find_vertices_to_restore(outlines, keep_mask, vertices)
        keep_mask[to_restore] = True
        pending_outlines = np.unique(outlines.outline[to_restore])
    return outlines.keeping(keep_mask)


def _keep_beyond_tolerance(
    xy: np.ndarray, keep_mask: np.ndarray, dropped: np.ndarray, tolerance: np.ndarray
) -> None:
    """Split simplified segments at their farthest vertex until all are within the tolerance.

    Updates ``keep_mask`` in place.
    """
    while len(dropped):
        segment, distance = _compute_deviations(xy, keep_mask, dropped)
        farthest = _argmax_per_group(segment, distance)
        farthest = farthest[
            distance[farthest] > tolerance[dropped[farthest]] * (1 - 1e-9)
        ]
        keep_mask[dropped[farthest]] = True
        dropped = dropped[np.isin(segment, segment[farthest]) & ~keep_mask[dropped]]


def _find_vertices_to_restore(
    outlines: Outlines, keep_mask: np.ndarray, vertices: np.ndarray
) -> np.ndarray:
    """Return the farthest dropped vertex of each degenerate ring and each invalid segment.

    A simplified segment is invalid if it has zero length or crosses another segment.
    """
    xy = outlines.xy
    starts = vertices[keep_mask[vertices]]
    dropped = vertices[~keep_mask[vertices]]
    segment, distance = _compute_deviations(xy, keep_mask, dropped)
    ring = outlines.ring[dropped]
    in_degenerate_ring = _is_degenerate_ring(outlines, starts)[ring]
    ends = outlines.edge_ends(starts)
    edge, other_edge, is_proper = find_edge_intersections(
        xy[starts], xy[ends], outlines.outline[starts]
    )
    zero_length = starts[(xy[starts] == xy[ends]).all(axis=1)]
    is_invalid = np.isin(
        segment,
        np.concatenate(
            [zero_length, starts[edge[is_proper]], starts[other_edge[is_proper]]]
        ),
    )
    return np.concatenate(
        [
            dropped[mask][_argmax_per_group(group[mask], distance[mask])]
            for mask, group in (
                (in_degenerate_ring, ring),
                (is_invalid & ~in_degenerate_ring, segment),
            )
        ]
    )


def _is_degenerate_ring(outlines: Outlines, vertices: np.ndarray) -> np.ndarray:
    """Flag each ring with fewer than three distinct points among the sorted ``vertices``."""
    for _ in range(2):
        first, last = find_run_bounds(outlines.ring[vertices])
        first_vertex = np.repeat(vertices[first], last - first + 1)
        vertices = vertices[
            (outlines.xy[vertices] != outlines.xy[first_vertex]).any(axis=1)
        ]
    return (
        np.bincount(outlines.ring[vertices], minlength=len(outlines.outline_of_ring))
        == 0
    )


def _compute_deviations(
    xy: np.ndarray, keep_mask: np.ndarray, dropped: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of, and distance to, the segment replacing each dropped vertex."""
    retained = np.flatnonzero(keep_mask)
    next_position = np.searchsorted(retained, dropped)
    start = retained[next_position - 1]
    edge = xy[retained[next_position]] - xy[start]
    offset = xy[dropped] - xy[start]
    squared_length = np.maximum((edge * edge).sum(axis=1), np.finfo(float).tiny)
    fraction = np.clip((offset * edge).sum(axis=1) / squared_length, 0, 1)
    return start, np.hypot(*(offset - fraction[:, None] * edge).T)


def _argmax_per_group(group: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum distance in each consecutive run of ``group``."""
    first, last = find_run_bounds(group)
    group_max = np.repeat(np.maximum.reduceat(distance, first), last - first + 1)
    max_indices = np.flatnonzero(distance == group_max)
    return max_indices[find_run_bounds(group[max_indices])[0]]
