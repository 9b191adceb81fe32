"""Outline batches as flat NumPy arrays, with planar geometry for tracing and simplification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SWEEP_SLOPE = 0.618
_PAIRS_PER_CHUNK = 200_000


@dataclass(frozen=True)
class Outlines:
    """The flattened vertices of a coordinates column, each with its ring and outline index."""

    levels: tuple[pa.ListArray, ...]
    """The Arrow list arrays at each nesting level: outlines, polygons, rings and vertices."""
    xy: np.ndarray
    ring: np.ndarray
    outline: np.ndarray
    outline_of_ring: np.ndarray

    @classmethod
    def of(cls, coordinates: pa.ListArray) -> "Outlines":
        """Build a batch from an Arrow coordinates column. Null outlines have no rings."""
        polygons = coordinates.flatten()
        rings = polygons.flatten()
        vertices = rings.flatten()
        values = vertices.flatten().to_numpy()
        vertex_offsets = _lengths_to_offsets(_list_lengths(vertices))[:-1]
        ring_of_vertex = _parent_indices(rings)
        outline_of_ring = _parent_indices(coordinates)[_parent_indices(polygons)]
        return cls(
            (coordinates, polygons, rings, vertices),
            np.column_stack([values[vertex_offsets], values[vertex_offsets + 1]]),
            ring_of_vertex,
            outline_of_ring[ring_of_vertex],
            outline_of_ring,
        )

    def keeping(self, vertex_mask: np.ndarray) -> pa.ListArray:
        """Return the coordinates column with only the vertices selected by ``vertex_mask``."""
        outlines, polygons, rings, vertices = self.levels
        ring_lengths = np.bincount(self.ring[vertex_mask], minlength=len(rings))
        rings = pa.ListArray.from_arrays(
            _lengths_to_offsets(ring_lengths), vertices.filter(vertex_mask)
        )
        polygons = pa.ListArray.from_arrays(
            _lengths_to_offsets(_list_lengths(polygons)), rings
        )
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(_list_lengths(outlines)),
            polygons,
            mask=outlines.is_null(),
        )

    def edge_ends(self, starts: np.ndarray) -> np.ndarray:
        """Map each sorted vertex index in ``starts`` to the next, wrapping around in each ring."""
        ends = np.roll(starts, -1)
        first, last = find_run_bounds(self.ring[starts])
        ends[last] = starts[first]
        return ends


def find_run_bounds(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal labels, which must be non-negative."""
    return np.flatnonzero(np.diff(labels, prepend=-1)), np.flatnonzero(
        np.diff(labels, append=-1)
    )


def cross_product(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the 2D cross product: twice the signed triangle area, positive if counterclockwise."""
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the orientation per row: 1 if ``c`` is left of ``a`` -> ``b``, -1 if right, else 0.

    The result is exact: the rare cases where floating-point error could change the sign are
    recomputed with arbitrary-precision integers.
    """
    a, b, c = np.broadcast_arrays(*np.atleast_2d(a, b, c))
    u, v = b - a, c - a
    det_left = u[:, 0] * v[:, 1]
    det_right = u[:, 1] * v[:, 0]
    orientation = np.sign(det_left - det_right)
    ambiguous = np.flatnonzero(
        abs(det_left - det_right) < 1e-15 * abs(det_left + det_right)
    )
    ambiguous = ambiguous[(b[ambiguous] != c[ambiguous]).any(axis=1)]
    if len(ambiguous):
        fractions, exponents = np.frexp(
            np.stack([a[ambiguous], b[ambiguous], c[ambiguous]])
        )
        mantissas = np.ldexp(fractions, 53).astype(np.int64).astype(object)
        a, b, c = mantissas << (exponents - exponents.min()).astype(object)
        orientation[ambiguous] = np.sign(cross_product(b - a, c - a))
    return orientation


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a simple ring, positive if it is counterclockwise."""
    vectors = ring - ring[:1]
    return cross_product(vectors[:-1], vectors[1:]).sum() / 2


def contains_point(starts: np.ndarray, ends: np.ndarray, point: np.ndarray) -> bool:
    """Test whether the edges enclose ``point``, using ray casting with the even-odd rule.

    The ray points east and starts just north-east of ``point``, which resolves boundary cases.
    """
    straddles = (starts[:, 1] > point[1]) != (ends[:, 1] > point[1])
    starts, ends = starts[straddles], ends[straddles]
    return bool(
        np.count_nonzero(
            turn(starts, ends, point) == np.sign(ends[:, 1] - starts[:, 1])
        )
        % 2
    )


def find_edge_intersections(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index pairs of intersecting edges in each group, and whether each is proper.

    An intersection is proper if the shared point is not an endpoint of either edge.
    """

    def orientation_product(edge: np.ndarray, other: np.ndarray) -> np.ndarray:
        start, end = starts[edge], ends[edge]
        return turn(start, end, starts[other]) * turn(start, end, ends[other])

    intersections = []
    for i, j in iter_candidate_edge_pairs(starts, ends, group_ids):
        separation = np.maximum(orientation_product(i, j), orientation_product(j, i))
        intersections.append(
            (i[separation <= 0], j[separation <= 0], separation[separation <= 0] < 0)
        )
    first, second, is_proper = map(np.concatenate, zip(*intersections))
    return first, second, is_proper


def iter_candidate_edge_pairs(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of candidate pairs: edges in the same group whose bounding boxes intersect.

    A sweep line compares only edges that overlap along the sweep axis. The axis is slanted so that
    the edges of a border along a meridian or parallel do not all overlap at once.
    """
    projections = np.stack(
        [
            starts[:, 0] + _SWEEP_SLOPE * starts[:, 1],
            ends[:, 0] + _SWEEP_SLOPE * ends[:, 1],
        ]
    )
    order = np.lexsort((projections.min(axis=0), group_ids))
    # Append a sentinel group ID to terminate the sweep.
    sweep_min = np.append(projections.min(axis=0)[order], 0)
    group_ids = np.append(group_ids[order], -1)
    sweep_max = projections.max(axis=0)[order] + 1e-14 * abs(
        np.stack([starts, ends])
    ).max(initial=0)
    (west, south), (east, north) = (
        np.minimum(starts, ends)[order].T,
        np.maximum(starts, ends)[order].T,
    )
    chunk, pair_count = [np.empty((2, 0), int)], 0
    i, offset = np.arange(len(order)), 0
    while len(i):
        offset += 1
        i = i[
            (group_ids[i + offset] == group_ids[i])
            & (sweep_min[i + offset] <= sweep_max[i])
        ]
        j = i + offset
        overlaps = (west[i] <= east[j]) & (west[j] <= east[i])
        overlaps &= (south[i] <= north[j]) & (south[j] <= north[i])
        chunk.append(order[[i[overlaps], j[overlaps]]])
        pair_count += chunk[-1].shape[1]
        if pair_count > _PAIRS_PER_CHUNK:
            yield np.hstack(chunk)
            chunk, pair_count = chunk[:1], 0
    yield np.hstack(chunk)


def assign_holes_to_shells(
    shells: list[np.ndarray], holes: list[np.ndarray]
) -> list[list[np.ndarray]]:
    """Build polygons by assigning each hole to the smallest shell that contains it.

    A hole outside every shell becomes its own polygon.
    """
    polygons = [[shell] for shell in shells]
    polygons_by_area = (
        sorted(polygons, key=lambda rings: abs(signed_area(rings[0]))) if holes else []
    )
    for hole in holes:
        # A hole may touch its shell at a vertex, so test an edge midpoint instead.
        midpoint = (hole[0] + hole[np.argmax((hole != hole[0]).any(axis=1))]) / 2
        for rings in polygons_by_area:
            if contains_point(rings[0], np.roll(rings[0], -1, axis=0), midpoint):
                rings.append(hole)
                break
        else:
            polygons.append([hole])
    return polygons


def to_arrow_coordinates(outlines: list[list[list[np.ndarray]] | None]) -> pa.ListArray:
    """Convert outlines, given as polygons of ``(n, 2)`` rings, to an Arrow coordinates column."""
    polygons = [polygon for outline in outlines for polygon in outline or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    xy = np.concatenate([np.empty((0, 2)), *rings])
    column = pa.ListArray.from_arrays(
        _lengths_to_offsets(np.full(len(xy), 2)), xy.ravel()
    )
    for items in (rings, polygons):
        column = pa.ListArray.from_arrays(
            _lengths_to_offsets([len(item) for item in items]), column
        )
    null_mask = pa.array([outline is None for outline in outlines], pa.bool_())
    polygon_counts = [len(outline or ()) for outline in outlines]
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(polygon_counts), column, mask=null_mask
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))
