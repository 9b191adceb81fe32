"""Compute the intersection area of two polygons with a join and a sum over their edge pairs.

Orient each outline with its interior on the left, and give each edge a sign of +1 if it runs east
and -1 if it runs west. Along any meridian, the length inside both polygons is then
``-sum(sign_a * sign_b * gap) / 2`` over all pairs of one edge from each, where ``gap`` is the
vertical distance between the two edges. This length is integrated exactly over longitude.
"""

from pyspark.sql import DataFrame

from tractwise.functions.geo import BBOX_COLUMNS
from tractwise.functions.sql import Sql
from tractwise.operators.lineage import checkpoint, staged
from tractwise.operators.outlines import orient_outlines
from tractwise.operators.relational import aggregate, disable_broadcast, project
from tractwise.operators.spatial import explode_edges, find_overlapping_boxes

# In square degrees. Rounding error for areas that only touch stays below this threshold.
_OVERLAP_EPSILON = 1e-12


def find_overlapping_areas(areas: DataFrame, layer: str, key: str) -> DataFrame:
    """Return the overlapping pairs of areas per ``layer``, with ``shared_deg2`` and both sizes.

    ``areas`` must come from ``with_extent``. In each pair, ``<key>_a`` is the lower ``key``.
    """
    areas_with_geometry = areas.filter("geometria IS NOT NULL")
    shapes = staged(
        orient_outlines(
            areas_with_geometry.select(
                layer, key, "geometria", "vertices", *BBOX_COLUMNS
            )
        )
    )
    pair_keys = [layer, f"{key}_a", f"{key}_b"]
    candidate_pairs = checkpoint(
        project(
            find_overlapping_boxes(shapes.drop("geometria"), layer, key),
            layer,
            f"a.{key} AS {key}_a",
            f"b.{key} AS {key}_b",
            area_a_deg2="abs(a.signed_deg2)",
            area_b_deg2="abs(b.signed_deg2)",
            west="greatest(a.min_lon, b.min_lon)",
            width="least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon)",
            south="greatest(a.min_lat, b.min_lat)",
            strips="ceil(sqrt(a.vertices + b.vertices))",
        )
    )
    edges = disable_broadcast(
        explode_edges(shapes, layer, key, "signed_deg2").filter("x1 != x2")
    )
    edges_a, edges_b = (
        _clip_edges_to_strips(
            candidate_pairs.join(
                edges.withColumnRenamed(key, side_key), [layer, side_key]
            ),
            pair_keys,
        )
        for side_key in pair_keys[1:]
    )
    edge_pairs = edges_a.withColumnRenamed("edge", "a").join(
        disable_broadcast(edges_b.withColumnRenamed("edge", "b")), [*pair_keys, "strip"]
    )
    spans = project(
        edge_pairs.filter("strip = greatest(a.first_strip, b.first_strip)"),
        "*",
        west="greatest(a.west, b.west)",
        east="least(a.east, b.east)",
    )
    gaps = project(
        spans.filter("west < east"), "*", at_west=_gap("west"), at_east=_gap("east")
    )
    mean_gap = (
        "IF(at_west * at_east >= 0, abs(at_west + at_east),"
        " (at_west * at_west + at_east * at_east) / abs(at_west - at_east)) / 2"
    )
    integral = f"-sum(a.way * b.way * (east - west) * {mean_gap}) / 2"
    intersection_areas = aggregate(gaps, pair_keys, shared_deg2=integral)
    overlapping = intersection_areas.filter(f"shared_deg2 > {_OVERLAP_EPSILON}").join(
        candidate_pairs, pair_keys
    )
    return overlapping.select(*pair_keys, "shared_deg2", "area_a_deg2", "area_b_deg2")


def _clip_edges_to_strips(edges: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Return one row per edge and vertical strip within each pair's shared longitude range.

    Coordinates are relative to the south-west corner of the pair's bounding box intersection.
    """

    def strip_index(x: Sql) -> Sql:
        return f"int(least(strips - 1, greatest(0, {x} / width * strips)))"

    translated = project(
        edges, "*", low="least(x1, x2) - west", high="greatest(x1, x2) - west"
    )
    edge_struct = (
        "struct(low AS west, high AS east, IF(x1 < x2, y1, y2) - south AS height,"
        " (y2 - y1) / (x2 - x1) AS slope, sign(x2 - x1) * sign(signed_deg2) AS way,"
        f" {strip_index('low')} AS first_strip)"
    )
    return project(
        translated.filter("high > 0 AND low < width"),
        *pair_keys,
        edge=edge_struct,
        strip=f"explode(sequence({strip_index('low')}, {strip_index('high')}))",
    )


def _gap(x: Sql) -> Sql:
    return " - ".join(
        f"({edge}.height + {edge}.slope * ({x} - {edge}.west))" for edge in "ab"
    )
