"""Assemble the noded edges of an outline into rings and polygons."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa

from tractwise.operators.outlines.batch import (
    contains_point,
    find_edge_intersections,
    assign_holes_to_shells,
    to_arrow_coordinates,
    turn,
)

Point = tuple[float, float]
Edge = tuple[Point, Point]
Polygons = list[list[np.ndarray]]


def trace_batch(edges: pa.Array, moves: pa.Array) -> pa.Array:
    """Build polygons of simple rings for each outline: shells counterclockwise, holes clockwise."""
    return to_arrow_coordinates(
        [
            _restore_original_vertices(
                _build_polygons(_rows_to_edges(outline_edges)),
                dict(_rows_to_edges(outline_moves)),
            )
            for outline_edges, outline_moves in zip(
                edges.to_pylist(), moves.to_pylist()
            )
        ]
    )


def _rows_to_edges(rows: list[list[float]]) -> list[Edge]:
    return [((x1, y1), (x2, y2)) for x1, y1, x2, y2 in rows]


def _build_polygons(edges: list[Edge]) -> Polygons:
    shells, holes = [], []
    for ring in _trace_rings(edges):
        leftmost = ring.index(min(ring))
        is_counterclockwise = (
            turn(ring[:-1][leftmost - 1], ring[leftmost], ring[leftmost + 1])[0] > 0
        )
        (shells if is_counterclockwise else holes).append(np.array(ring))
    return assign_holes_to_shells(shells, holes)


def _restore_original_vertices(
    polygons: Polygons, originals: dict[Point, Point]
) -> Polygons:
    """Restore the original coordinates of snapped vertices, unless any edges would then cross."""
    if not originals:
        return polygons
    restored = [
        [
            np.array([originals.get((x, y), (x, y)) for x, y in ring.tolist()])
            for ring in rings
        ]
        for rings in polygons
    ]
    starts = np.vstack([ring[:-1] for rings in restored for ring in rings])
    ends = np.vstack([ring[1:] for rings in restored for ring in rings])
    *_, is_crossing = find_edge_intersections(starts, ends, np.zeros(len(starts), int))
    return polygons if is_crossing.any() else restored


def _pseudo_angle(origin: Point, point: Point) -> Fraction:
    """Return an exact sort key in (0, 4] for the counterclockwise angle from east."""
    dx, dy = (Fraction(end) - Fraction(start) for start, end in zip(origin, point))
    normalized_dx = dx / (abs(dx) + abs(dy))
    return 1 - normalized_dx if dy > 0 else 3 + normalized_dx


def _trace_rings(edges: list[Edge]) -> Iterator[list[Point]]:
    """Traverse edges with the interior on the left, yielding a ring whenever a vertex repeats."""
    starts, ends = np.array(edges).transpose(1, 0, 2)
    adjacency = defaultdict(list)
    for start, end in edges:
        adjacency[start].append(end)
        adjacency[end].append(start)
    for vertex, neighbours in adjacency.items():
        if len(neighbours) > 2:
            neighbours.sort(key=partial(_pseudo_angle, vertex))
    unvisited = set(edges)
    for start, end in edges:
        if (start, end) not in unvisited:
            continue
        # Interior and exterior sectors alternate around a vertex, starting just north of east.
        sector = sorted(adjacency[start], key=partial(_pseudo_angle, start)).index(end)
        if contains_point(starts, ends, np.array(start)) == (sector % 2 == 0):
            start, end = end, start
        path = {start: None}
        while (edge := (min(start, end), max(start, end))) in unvisited:
            unvisited.remove(edge)
            if end in path:
                ring = [end]
                while end in path:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[end] = None
            start, end = end, adjacency[end][adjacency[end].index(start) - 1]
