"""Test connected zones and hop counts against a reference breadth-first search."""

import random

import pytest

from tests.geometry import areas, box, get_rings
from tests.support import make_df, collect_by_key
from tractwise.operators.adjacency import find_connected_zones, compute_hops_to_nearest


@pytest.fixture(scope="module")
def outlines() -> dict:
    """Build a sparse grid, a long chain, a triangle fan and an isolated area, with random area codes."""
    rng = random.Random(5)
    rings = [
        box(x, y, x + 1, y + 1)
        for x in range(12)
        for y in range(12)
        if rng.random() < 0.45
    ]
    rings += [box(x, -5, x + 1, -4) for x in range(-60, 60)]
    rings += [[[-0.0 if i % 2 else 0.0, 40], [i, 50], [i + 0.5, 50]] for i in range(90)]
    rings += [box(100, 0, 101, 1)]
    codes = rng.sample(range(1000), len(rings))
    return {f"{code:03}": [[ring]] for code, ring in zip(codes, rings)}


def reference_hop_counts(start: str, outlines: dict) -> dict[str, int]:
    vertices = {
        code: set(get_rings(polygons)[0]) for code, polygons in outlines.items()
    }
    hops, queue = {start: 0}, [start]
    for code in queue:
        for other in outlines:
            if other not in hops and vertices[code] & vertices[other]:
                hops[other] = hops[code] + 1
                queue.append(other)
    return hops


@pytest.mark.parametrize("links_per_block", [12, 500_000])
def test_zone_id_is_lowest_area_code(spark, outlines, links_per_block):
    expected = {}
    for code in sorted(outlines):
        if code not in expected:
            expected |= dict.fromkeys(reference_hop_counts(code, outlines), code)
    zones = collect_by_key(
        find_connected_zones(areas(spark, outlines), "code", links_per_block), "code"
    )
    assert {code: row["zone_id"] for code, row in zones.items()} == expected


@pytest.mark.parametrize("links_per_block", [40, 500_000])
def test_finds_nearest_source_and_breaks_ties_by_lowest_code(
    spark, outlines, links_per_block
):
    sources = [*list(outlines)[5:-1:31], list(outlines)[-1]]
    hops_by_source = {
        source: reference_hop_counts(source, outlines) for source in sources
    }
    sources_df = make_df(spark, "code string", [(code,) for code in sources * 2])
    actual = collect_by_key(
        compute_hops_to_nearest(
            areas(spark, outlines), sources_df, "code", links_per_block
        ),
        "code",
    )
    assert {code: (row["hops"], row["source"]) for code, row in actual.items()} == {
        code: min(
            ((hops[code], s) for s, hops in hops_by_source.items() if code in hops),
            default=(None, None),
        )
        for code in outlines
    }


def test_handles_areas_without_neighbours_or_sources(spark):
    isolated_df = areas(spark, {"a": [[box(0, 0, 1, 1)]]})
    assert find_connected_zones(isolated_df, "code").first().zone_id == "a"
    assert tuple(
        compute_hops_to_nearest(isolated_df, isolated_df.limit(0), "code").first()
    ) == ("a", None, None)
