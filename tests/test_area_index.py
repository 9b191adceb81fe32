"""Test the persisted spatial index against brute-force point-in-polygon checks."""

import random

from tests.geometry import areas, make_wavy_ring, box, shape
from tests.support import collect_by_key
from tests.test_spatial import EDGE_CASE_SHAPES, make_points_df, positions
from tractwise.operators.area_index import AreaIndex
from tractwise.operators.lineage import staged
from tractwise.plans.geography.layers import get_or_build_spatial_index
from tractwise.sources.tables import Tables


def build_area_index(spark, boundaries: dict) -> AreaIndex:
    return AreaIndex.build(areas(spark, boundaries), lambda name, df: staged(df))


def test_matches_brute_force_on_cell_borders_edges_and_vertices(spark):
    rng = random.Random(2)
    ring_sizes = [(1e-7, 8), (3e-3, 40), (0.05, 900), (20, 12)]
    boundaries = EDGE_CASE_SHAPES | {
        str(radius): [[make_wavy_ring(rng, -35, -7, radius, n)]]
        for radius, n in ring_sizes
    }
    points = [(x / 2, y / 2) for x in range(-7, 14) for y in range(-7, 14)] + [
        (180, 90),
        (-180, 0),
    ]
    points += [
        (-35 + rng.uniform(-radius, radius), -7 + rng.uniform(-radius, radius))
        for radius, _ in ring_sizes
        for _ in range(40)
    ]
    index = build_area_index(spark, {**boundaries, "absent": None})
    expected = positions(points, boundaries)
    points_df = make_points_df(spark, points)
    for include_edges, accepted in ((False, ["inside"]), (True, ["inside", "edge"])):
        actual = points_df.join(
            index.spots_in_areas(points_df, include_edges), ["longitude", "latitude"]
        )
        assert set(collect_by_key(actual, "id", "code")) == {
            key for key, position in expected.items() if position in accepted
        }


def test_interior_points_match_without_edge_data(spark):
    index = build_area_index(
        spark, {"round": [[make_wavy_ring(random.Random(3), -35, -7, 1, 900)]]}
    )
    interior_points_df = make_points_df(
        spark, [(-35 + n / 1_000, -7 - n / 1_000) for n in range(100)]
    )
    index_without_edges = AreaIndex(index.edges.limit(0), index.cells, index.grids)
    assert index_without_edges.spots_in_areas(interior_points_df).count() == 100


def test_persisted_index_is_reused_until_boundary_changes(spark, inputs, warehouse):
    def query_index() -> tuple[int, bool]:
        index = get_or_build_spatial_index(
            Tables(spark, inputs.path).read("boundaries"), ["setor"], warehouse
        )
        match_count = index.spots_in_areas(make_points_df(spark, [(1.5, 0.5)])).count()
        return match_count, warehouse.report.figures["gold/area_index/setor"]["reused"]

    tract = {"nivel": "setor", "cd_area": "1", "uf": "PB"}
    inputs.add("boundaries", [{**tract, "geometria": shape([box(0, 0, 1, 1)])}])
    assert [query_index(), query_index()] == [(0, False), (0, True)]
    inputs.add("boundaries", [{**tract, "geometria": shape([box(0, 0, 2, 1)])}])
    assert query_index() == (1, False)
