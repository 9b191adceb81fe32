"""Test spatial joins against brute-force reference implementations."""

import math
import random
import re
from itertools import combinations

import pytest

from tests import geometry
from tests.geometry import great_circle_distance_to_edge, areas, make_wavy_ring, box
from tests.support import (
    MANY_SMALL_TASKS_CONF,
    make_df,
    collect_by_key,
    records,
    settings,
)
from tractwise.operators import spatial
from tractwise.operators.nearest import find_nearest_site
from tractwise.operators.overlaps import find_overlapping_areas
from tractwise.operators.spatial import (
    COORDINATE_COLUMNS,
    join_points_to_areas,
    spots_in_areas,
    find_points_near_areas,
)
from tractwise.plans.geography.layers import get_latest_outlines
from tractwise.sources.tables import Tables

EDGE_CASE_SHAPES = {
    "holed": [[box(0, 0, 4, 4), box(1, 1, 2, 2)]],
    "overlapping": [[box(3, 3, 6, 6)[::-1]]],
    "exclave": [[box(5, 0, 6, 1)], [box(-3, -3, -1, -1)]],
    "bow-tie": [[[[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]]],
    "open": [[[[-3, 0], [0, 0], [0, 3]]]],
    "flat": [[[[-2, 5], [2, 5], [-2, 5]]]],
    "diamond": [[[[2, -3], [4, -1], [4, -1], [2, 1], [0, -1], [2, -3]]]],
    "world": [[box(-180, -90, 180, 90)]],
}


def make_points_df(spark, coordinates: list, key: str = "id"):
    rows = [
        (index, float(lon), float(lat)) for index, (lon, lat) in enumerate(coordinates)
    ]
    return make_df(spark, f"{key} int, longitude double, latitude double", rows)


def positions(coordinates: list, outlines: dict) -> dict:
    edges = {code: geometry.get_edges(polygons) for code, polygons in outlines.items()}
    return {
        (index, code): geometry.position(point, edges[code])
        for index, point in enumerate(coordinates)
        for code in outlines
    }


@pytest.mark.parametrize("include_edges", [False, True])
def test_point_in_polygon_handles_edges_vertices_holes_and_invalid_rings(
    spark, include_edges
):
    grid_points = [(x / 2, y / 2) for x in range(-7, 14) for y in range(-7, 14)] + [
        (180, 90),
        (-0.0, 3),
    ]
    areas_df = areas(
        spark,
        {**EDGE_CASE_SHAPES, "absent": None, "off the globe": [[box(0, 0, 200, 5)]]},
    )
    actual = collect_by_key(
        join_points_to_areas(
            make_points_df(spark, grid_points), areas_df, include_edges
        ),
        "id",
        "code",
    )
    accepted = ("inside", "edge") if include_edges else ("inside",)
    assert set(actual) == {
        pair
        for pair, position in positions(grid_points, EDGE_CASE_SHAPES).items()
        if position in accepted
    }


@pytest.mark.parametrize("spots_per_key", [2, 10_000])
def test_point_in_polygon_handles_varied_sizes_and_vertex_counts(
    spark, monkeypatch, spots_per_key
):
    monkeypatch.setattr(spatial, "_SPOTS_PER_KEY", spots_per_key)
    rng = random.Random(2)
    sizes = [(1e-4, 8), (3e-3, 40), (0.05, 1_500), (0.6, 200), (3, 30), (20, 12)]
    outlines = {
        str(radius): [[make_wavy_ring(rng, -35, -7, radius, n)]] for radius, n in sizes
    }
    points = [
        (-35 + rng.uniform(-radius, radius), -7 + rng.uniform(-radius, radius))
        for radius, _ in sizes
        for _ in range(30)
    ] + [polygons[0][0][3] for polygons in outlines.values()]
    actual = collect_by_key(
        join_points_to_areas(make_points_df(spark, points), areas(spark, outlines)),
        "id",
        "code",
    )
    assert set(actual) == {
        pair
        for pair, position in positions(points, outlines).items()
        if position == "inside"
    }


def test_skewed_point_is_deduplicated_and_uses_skew_join(spark):
    areas_df = areas(spark, {str(x): [[box(x, 0, x + 1, 1)]] for x in range(100)})
    skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, id / 1500 + 1e-4) AS longitude", "0.25D AS latitude"
    )
    with settings(spark, MANY_SMALL_TASKS_CONF):
        # Spark detects skew from compressed sizes, so keep the id column, as the jobs do.
        checks = ("count_if(int(code) = floor(longitude))", "sum(id)")
        result_df = join_points_to_areas(skewed_df, areas_df).selectExpr(*checks)
        assert tuple(result_df.collect()[0]) == (150_000, sum(range(150_000)))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"skew=true\) \[(\w+)#", plan) == ["_key_hash"]
    assert spots_in_areas(skewed_df, areas_df).count() == 100_001
    assert not any(
        slow_operator in plan for slow_operator in ("NestedLoop", "Cartesian", "Python")
    )


@pytest.mark.parametrize("latitude", [-7.0, 68.0])
def test_spherical_distance_is_measured_to_nearest_point_on_edge(spark, latitude):
    rng = random.Random(3)
    outlines = {
        str(i): [
            [
                make_wavy_ring(
                    rng,
                    rng.uniform(0, 0.2),
                    latitude + rng.uniform(0, 0.2),
                    0.04,
                    rng.choice([3, 40]),
                )
            ]
        ]
        for i in range(8)
    }
    points = [(rng.uniform(0, 0.2), latitude + rng.uniform(0, 0.2)) for _ in range(12)]
    nearby_df = find_points_near_areas(
        make_points_df(spark, points), areas(spark, outlines), 5_000.0, on_sphere=True
    )
    actual = collect_by_key(
        make_points_df(spark, points).join(nearby_df, list(COORDINATE_COLUMNS)),
        "id",
        "code",
    )
    for (index, code), position in positions(points, outlines).items():
        edges = geometry.get_edges(outlines[code], float)
        expected = (
            0
            if position == "inside"
            else min(
                great_circle_distance_to_edge(points[index], *edge) for edge in edges
            )
        )
        if (index, code) in actual:
            assert actual[index, code]["distance_m"] == pytest.approx(
                expected, abs=0.05
            )
        assert ((index, code) in actual) == (expected <= 5_000)


@pytest.mark.parametrize("sites_per_cell", [3, 256])
def test_nearest_site_matches_brute_force_worldwide(spark, sites_per_cell):
    rng = random.Random(4)
    city_sites = [(rng.gauss(-35, 0.01), rng.gauss(-7, 0.01)) for _ in range(600)]
    sites = [
        *city_sites,
        *[city_sites[0]] * 300,
        (179.9, 10),
        (0, 89.9),
        (1e-7, 1),
        (-1e-7, 1),
        (0, -1),
    ]
    rng.shuffle(sites)
    points = [(rng.gauss(-35, 0.03), rng.gauss(-7, 0.03)) for _ in range(60)]
    points += [
        (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
        for _ in range(40)
    ]
    points += [city_sites[0], (-179.9, 10), (180, 89.9), (0, 0), (145, 7)]
    nearest_df = find_nearest_site(
        make_points_df(spark, points),
        "id",
        make_points_df(spark, sites, "site"),
        "site",
        1,
        sites_per_cell,
    )
    assert {
        index: (row["distance_m"], row["site"])
        for index, row in collect_by_key(nearest_df, "id").items()
    } == {
        index: min(
            (round(geometry.great_circle_distance(point, site), 1), n)
            for n, site in enumerate(sites)
        )
        for index, point in enumerate(points)
    }


def test_nearest_site_is_null_without_sites(spark):
    nearest_df = find_nearest_site(
        make_points_df(spark, [(0, 0)]), "id", make_points_df(spark, [], "site"), "site"
    )
    assert records(nearest_df) == [{"id": 0, "site": None, "distance_m": None}]


def test_get_latest_outlines_avoids_shuffle(spark, sample_data, capsys):
    get_latest_outlines(
        Tables(spark, str(sample_data / "sf0.01")).read("boundaries"), None
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_overlap_areas_match_exact_arithmetic(spark):
    rng = random.Random(5)
    outlines = {
        **{
            code: polygons
            for code, polygons in EDGE_CASE_SHAPES.items()
            if code != "world"
        },
        "filling the hole": [[box(1, 1, 2, 2)]],
        "twin": EDGE_CASE_SHAPES["holed"],
        "slanted neighbour": [[[[-3, 0], [-2, 1], [0, 3], [-3, 3]]]],
        **{
            str(radius): [[make_wavy_ring(rng, 3, 3, radius, 15)]]
            for radius in (1e-4, 0.003, 0.02, 0.2, 9)
        },
    }
    sizes = {
        code: geometry.enclosed_area(polygons) for code, polygons in outlines.items()
    }
    expected = {}
    for a, b in combinations(sorted(outlines), 2):
        # Under the even-odd rule, two combined outlines enclose their symmetric difference.
        if (
            overlap := (
                sizes[a] + sizes[b] - geometry.enclosed_area(outlines[a] + outlines[b])
            )
            / 2
        ):
            expected[a, b] = pytest.approx(
                [float(overlap), float(sizes[a]), float(sizes[b])]
            )
    areas_df = areas(
        spark, {**outlines, "absent": None, "apart": EDGE_CASE_SHAPES["holed"]}
    )
    overlaps_df = find_overlapping_areas(
        areas_df.selectExpr("*", "code = 'apart' AS layer"), "layer", "code"
    )
    assert {
        (row[1], row[2]): list(row[3:]) for row in overlaps_df.collect()
    } == expected
