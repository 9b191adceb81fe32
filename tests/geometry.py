"""Slow but exact reference geometry and test shapes for validating the spatial operators."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from tractwise.functions.geo import EARTH_RADIUS_M, SHAPE_TYPE
from tractwise.operators.spatial import with_extent


def shape(*polygons: list) -> dict:
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


def box(west: float, south: float, east: float, north: float) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_wavy_ring(
    rng: random.Random, lon: float, lat: float, radius: float, num_vertices: int
) -> list:
    """Generate a closed, wavy ring with no self-intersections."""
    ring = []
    for step in range(num_vertices):
        angle = math.tau * step / num_vertices
        distance = radius * (0.8 + 0.15 * math.sin(5 * angle) + rng.uniform(0, 0.05))
        ring.append(
            [lon + distance * math.cos(angle), lat + distance * math.sin(angle)]
        )
    return ring + ring[:1]


def areas(spark: SparkSession, polygons_by_code: dict[str, list | None]) -> DataFrame:
    """Build a DataFrame of areas from a mapping of area code to MultiPolygon coordinates."""
    rows = [
        (row_no, code, None if polygons is None else shape(*polygons))
        for row_no, (code, polygons) in enumerate(polygons_by_code.items())
    ]
    return with_extent(
        make_df(spark, f"row_no bigint, code string, geometria {SHAPE_TYPE}", rows)
    )


def get_rings(polygons: list) -> list:
    return [
        [tuple(vertex) for vertex in ring] for polygon in polygons for ring in polygon
    ]


def get_edges(polygons: list, coord_type=Fraction) -> list:
    rings = [
        [tuple(map(coord_type, vertex)) for vertex in ring]
        for ring in get_rings(polygons)
    ]
    return [edge for ring in rings for edge in pairwise(ring + ring[:1])]


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def position(point, edges: list) -> str:
    """Classify a point as ``inside``, ``edge`` or ``outside`` by exact northward ray casting."""
    x, y = point = tuple(map(Fraction, point))
    crossings = 0
    for a, b in edges:
        if min(a, b) <= point <= max(a, b) and turn(a, b, point) == 0:
            return "edge"
        if (a[0] > x) != (b[0] > x):
            crossings += a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) > y
    return "inside" if crossings % 2 else "outside"


def find_edge_crossings(polygons: list) -> list:
    """Return the points where two edges intersect, excluding the endpoints of either edge."""
    crossings = []
    bboxes = [(*map(min, a, b), *map(max, a, b)) for a, b in get_edges(polygons, float)]
    for ((a, b), bbox1), ((c, d), bbox2) in combinations(
        zip(get_edges(polygons), bboxes), 2
    ):
        if (
            bbox1[0] > bbox2[2]
            or bbox1[1] > bbox2[3]
            or bbox2[0] > bbox1[2]
            or bbox2[1] > bbox1[3]
        ):
            continue
        if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
            t = turn(c, d, a) / (turn(c, d, a) - turn(c, d, b))
            crossings.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
    return crossings


def count_geometry_defects(polygons: list) -> dict:
    rings = get_rings(polygons)
    return {
        "open_rings": sum(ring[:1] != ring[-1:] for ring in rings),
        "repeated_vertices": sum(a == b for ring in rings for a, b in pairwise(ring)),
        "flat_rings": sum(len(set(ring)) < 3 for ring in rings),
        "crosses": bool(find_edge_crossings(polygons)),
    }


def enclosed_area(polygons: list) -> Fraction:
    """Compute the enclosed area under the even-odd rule, using vertical slab decomposition."""
    edges = get_edges(polygons)
    slab_bounds = sorted(
        {a[0] for a, _ in edges} | {x for x, _ in find_edge_crossings(polygons)}
    )
    area = Fraction(0)
    for left, right in pairwise(slab_bounds):
        x = (left + right) / 2
        heights = sorted(
            a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
            for a, b in edges
            if (a[0] > x) != (b[0] > x)
        )
        area += (right - left) * (sum(heights[1::2]) - sum(heights[0::2]))
    return area


def distance_to_edge(point, a, b) -> float:
    length_sq = math.dist(a, b) ** 2
    dot = (point[0] - a[0]) * (b[0] - a[0]) + (point[1] - a[1]) * (b[1] - a[1])
    t = min(1, max(0, dot / length_sq)) if length_sq else 0
    return math.dist(point, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def great_circle_distance(a, b) -> float:
    """Return the distance in metres between two points, using the angle between unit vectors."""
    u, v = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lon, lat in (map(math.radians, a), map(math.radians, b))
    )
    return (
        2 * EARTH_RADIUS_M * math.atan2(math.dist(u, v), math.dist(u, [-c for c in v]))
    )


def great_circle_distance_to_edge(point, a, b) -> float:
    """Find the minimum great-circle distance from a point to an edge by ternary search."""

    def distance_at(t: float) -> float:
        return great_circle_distance(
            point, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
        )

    low, high = 0.0, 1.0
    for _ in range(35):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if distance_at(low + third) < distance_at(high - third)
            else (
                low + third,
                high,
            )
        )
    return distance_at(low)


def assert_simplified(original: list, simplified: list, tolerance: float) -> None:
    """Assert that each simplified ring is a subsequence of the original ring's vertices.

    Every dropped vertex must be within ``tolerance`` of the edge that replaces it.
    """
    assert list(map(len, simplified)) == list(map(len, original))
    for ring, simplified_ring in zip(get_rings(original), get_rings(simplified)):
        assert (
            len(simplified_ring) >= 4
            and simplified_ring[0] == simplified_ring[-1] == ring[0]
        )
        reachable = {0}
        for a, b in pairwise(simplified_ring):
            next_reachable = set()
            for start in reachable:
                for index in range(start + 1, len(ring)):
                    if ring[index] == b:
                        next_reachable.add(index)
                    if distance_to_edge(ring[index], a, b) > tolerance:
                        break
            reachable = next_reachable
        assert len(ring) - 1 in reachable
