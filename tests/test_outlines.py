"""Test geometry validation, repair, area and simplification against exact arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import geometry
from tests.geometry import areas, assert_simplified, make_wavy_ring, box
from tests.support import make_df, collect_by_key
from tractwise.functions.plane import turn
from tractwise.operators.lineage import staged
from tractwise.operators.outlines import (
    audit,
    validate_outlines,
    repaired,
    simplify_outlines,
    with_area,
)
from tractwise.operators.outlines.contacts import (
    CELL_KEY,
    extract_nonzero_edges,
    assign_edges_to_cells,
)

BOW_TIE = [[[[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]]]
NESTED = [[box(0, 0, 9, 9)[:-1]], [box(1, 1, 8, 8), box(3, 3, 4, 4)], [box(2, 2, 7, 7)]]
RETRACED_TRIANGLE = [
    [
        [
            *(
                [-35.0923, -7.1846],
                [-35.0945, -7.189],
                [-35.0998, -7.1996],
                [-35.0972, -7.1944],
            ),
            *(
                [-35.095, -7.19],
                [-35.0982, -7.1964],
                [-35.0996, -7.1992],
                [-35.0908, -7.1816],
            ),
            *([-35.08, -7.2], [-35.0923, -7.1846]),
        ]
    ]
]

# A coarse lattice makes random rings touch, overlap and pass through each other's vertices.
LATTICE_COORDINATES = st.integers(0, 5).map(lambda step: -35 + step / 1024)
DECIMAL_COORDINATES = st.integers(0, 9_999).map(lambda step: round(-35 + step / 1e6, 6))
# Near zero, subtracting decimals incurs rounding error, and seemingly collinear points are not
# exactly collinear.
EQUATOR_COORDINATES = st.integers(-3, 3).map(lambda step: step / 10)


def draw_examples(strategy, count: int) -> list:
    """Collect deterministic Hypothesis examples so that one Spark job can process them all."""
    examples = []

    @settings(
        max_examples=count,
        deadline=None,
        derandomize=True,
        database=None,
        suppress_health_check=[HealthCheck.too_slow],
    )
    @given(strategy)
    def collect_example(example):
        examples.append(example)

    collect_example()
    return examples


def outline_strategy(coordinate):
    ring = st.lists(st.lists(coordinate, min_size=2, max_size=2), max_size=8)
    polygon = st.lists(
        ring | ring.map(lambda open_ring: open_ring + open_ring[:1]), max_size=2
    )
    multipolygon = st.lists(polygon, min_size=1, max_size=2)
    return multipolygon.filter(lambda polygons: any(geometry.get_rings(polygons)))


@st.composite
def retraced_borders(draw):
    """Generate a triangle with one side retraced back and forth through many vertices."""
    vertex_count = draw(st.integers(5, 200))
    origin = draw(
        st.sampled_from([(-35.1, -7.2), (-32.01, -0.01), (0.0, 0.0), (179.0, 63.99)])
    )
    step = draw(st.tuples(st.integers(1, 7), st.integers(-7, 7)))
    rng = draw(st.randoms(use_true_random=False))

    def make_vertex(position: int, y_offset: int = 0) -> list[float]:
        dx = position * step[0]
        dy = position * step[1] + y_offset
        return [round(origin[0] + dx / 1e4, 4), round(origin[1] + dy / 1e4, 4)]

    side = [
        make_vertex(n) for n in (40, *rng.sample(range(300), vertex_count - 4), 250)
    ]
    return [[[*side, make_vertex(99, 500), make_vertex(40)]]]


@st.composite
def tiny_tangles(draw):
    """Generate a triangle with self-intersections at ULP scale in one corner."""
    offset = st.lists(st.integers(-6, 6), min_size=2, max_size=2)
    offsets = draw(st.lists(offset, min_size=4, max_size=14))
    corner_vertices = [
        [-35 + x * math.ulp(35) * 9, -8 + y * math.ulp(7) * 9] for x, y in offsets
    ]
    return [[[*corner_vertices, [-34, -8], [-35, -7]]]]


@pytest.fixture(scope="module")
def drawn() -> dict[str, list]:
    examples_by_category = {
        "scribble-lattice": draw_examples(outline_strategy(LATTICE_COORDINATES), 200),
        "scribble-decimals": draw_examples(outline_strategy(DECIMAL_COORDINATES), 125),
        "scribble-equator": draw_examples(outline_strategy(EQUATOR_COORDINATES), 125),
        "retraced": draw_examples(retraced_borders(), 40),
        "tangle": draw_examples(tiny_tangles(), 150),
        "triangle": [RETRACED_TRIANGLE],
        "nested": [NESTED],
    }
    return {
        f"{category}-{index}": outline
        for category, outlines in examples_by_category.items()
        for index, outline in enumerate(outlines)
    }


@pytest.fixture(scope="module")
def layer(spark, drawn):
    return staged(areas(spark, drawn))


@pytest.fixture(scope="module")
def repairs(drawn, layer):
    """Return a function listing (before, after, status) repair results for a category prefix."""
    repaired_rows = collect_by_key(repaired(layer), "code")
    return lambda prefix: [
        (
            before,
            repaired_rows[code]["geometria"]["coordinates"],
            repaired_rows[code]["repair_status"],
        )
        for code, before in drawn.items()
        if code.startswith(prefix)
    ]


def is_valid(polygons: list) -> bool:
    return not any(geometry.count_geometry_defects(polygons).values())


def test_orientation_is_exact_for_nearly_collinear_points(spark):
    rng, triangles = random.Random(3), []
    for _ in range(2_000):
        ax, ay, bx, by = (rng.randint(-30, 30) / 10 for _ in range(4))
        t = rng.randint(-10, 20) / 10
        triangles.append((ax, ay, bx, by, ax + t * (bx - ax), ay + t * (by - ay)))
    vertex_columns = [(f"x{n}", f"y{n}") for n in range(3)]
    df = make_df(
        spark,
        ", ".join(f"{x} double, {y} double" for x, y in vertex_columns),
        triangles,
    )
    for *coords, orientation in df.selectExpr("*", turn(*vertex_columns)).collect():
        exact_coords = list(map(Fraction, coords))
        signed_area = geometry.turn(
            exact_coords[:2], exact_coords[2:4], exact_coords[4:]
        )
        assert orientation == (signed_area > 0) - (signed_area < 0)


def test_validation_matches_brute_force_edge_comparison(drawn, layer):
    actual = collect_by_key(
        validate_outlines(layer.filter("code LIKE 'scribble%' OR code LIKE 'tangle%'")),
        "code",
    )
    assert len(actual) == sum(code.startswith(("scribble", "tangle")) for code in drawn)
    for code, row in actual.items():
        expected = geometry.count_geometry_defects(drawn[code])
        assert {defect: row[defect] for defect in expected} == expected
        assert row["is_valid"] == (not any(expected.values()))


def test_repair_produces_valid_geometry_covering_same_region(repairs):
    for before, after, status in repairs("scribble"):
        area = geometry.enclosed_area(before)
        if is_valid(before):
            assert (status, after) == ("valid", before)
        elif not area:
            assert (status, after) == ("failed", before)
        else:
            assert status == "repaired" and is_valid(after), before
            # Under the even-odd rule, overlaying both geometries gives their symmetric difference.
            assert geometry.enclosed_area(before + after) <= area / 10**6


def test_area_matches_exact_enclosed_area(drawn, layer):
    for code, row in collect_by_key(
        with_area(layer.filter("code LIKE 'scribble%'")), "code"
    ).items():
        expected = float(geometry.enclosed_area(drawn[code]))
        assert row["area_deg2"] == pytest.approx(expected, rel=1e-6, abs=1e-15)


def test_repairs_triangle_with_retraced_diagonal_edge(repairs):
    ((_, after, status),) = repairs("triangle")
    assert status == "repaired" and is_valid(after)
    assert float(geometry.enclosed_area(after)) == pytest.approx(3.0e-5)


def test_repair_removes_retraced_edges_with_bounded_vertex_count(spark, repairs):
    outlines, expected_areas = {}, {}
    for index, (((ring,),), after, _) in enumerate(repairs("retraced")):
        assert sum(map(len, geometry.get_rings(after))) <= 2 * len(ring)
        triangle = [[ring[-3:]]]
        outlines |= {f"after-{index}": after, f"difference-{index}": after + triangle}
        expected_areas[index] = float(geometry.enclosed_area(triangle))
    actual = collect_by_key(
        with_area(validate_outlines(areas(spark, outlines))), "code"
    )
    for index, area in expected_areas.items():
        assert actual[f"after-{index}"]["is_valid"]
        assert actual[f"after-{index}"]["area_deg2"] == pytest.approx(area)
        assert actual[f"difference-{index}"]["area_deg2"] < 1e-12


def test_repairs_ulp_scale_self_intersections(repairs):
    for _, after, _ in repairs("tangle"):
        assert is_valid(after)
        assert float(geometry.enclosed_area(after)) == pytest.approx(0.5)


def douglas_peucker_size(ring: list, tolerance: float) -> int:
    distances = [
        geometry.distance_to_edge(vertex, ring[0], ring[-1]) for vertex in ring
    ]
    if max(distances) <= tolerance:
        return 2
    split_index = distances.index(max(distances))
    return (
        douglas_peucker_size(ring[: split_index + 1], tolerance)
        + douglas_peucker_size(ring[split_index:], tolerance)
        - 1
    )


def test_simplified_geometries_stay_valid_and_within_tolerance(drawn, layer):
    cases_df = layer.filter("code LIKE 'scribble%'").selectExpr(
        "*", "explode(array(0.0005D, 0.002D, 1D)) AS tolerance"
    )
    for row in simplify_outlines(cases_df, "tolerance").collect():
        before = drawn[row["code"]]
        after = row["geometria"]["coordinates"]
        if is_valid(before):
            assert is_valid(after)
            assert_simplified(before, after, row["tolerance"])
        else:
            assert after == before


def test_simplified_vertex_count_is_comparable_to_douglas_peucker(spark):
    rng = random.Random(6)
    outlines = {
        str(n): [[make_wavy_ring(rng, -35, -7, n / 20_000, n)]]
        for n in (5, 30, 200, 3_000)
    }
    actual = collect_by_key(simplify_outlines(areas(spark, outlines), 0.0005), "code")
    for code, before in outlines.items():
        after = actual[code]["geometria"]["coordinates"]
        assert_simplified(before, after, 0.0005)
        assert len(after[0][0]) <= 1.25 * max(
            4, douglas_peucker_size(before[0][0], 0.0005)
        )


def test_simplified_shell_does_not_intersect_hole(spark):
    shell = [[0, 0], [10, 0], [10, 10], [5, 10.4], [0, 10], [0, 0]]
    areas_df = areas(
        spark,
        {
            "plain": [[shell]],
            "holed": [[shell, box(4.9, 9.9, 5.1, 10.1)]],
            "none": None,
        },
    )
    actual = collect_by_key(validate_outlines(simplify_outlines(areas_df, 0.5)), "code")
    assert [
        len(actual[code]["geometria"]["coordinates"][0][0])
        for code in ("plain", "holed")
    ] == [5, 6]
    assert actual["holed"]["is_valid"] and actual["none"]["no_geometry"]


def test_repair_reports_status_and_is_idempotent(spark):
    outlines = {
        "absent": None,
        "valid": [[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)]],
        "failed": [[[[0, 0], [1, 1], [0, 0]]]],
        "repaired": BOW_TIE,
    }
    repaired_df = repaired(areas(spark, outlines))
    first_pass = collect_by_key(with_area(repaired_df), "code")
    assert all(row["repair_status"] == code for code, row in first_pass.items())
    assert [first_pass[code]["area_deg2"] for code in outlines] == [None, 15, 0, 8]
    assert all(
        first_pass[code]["geometria"]["coordinates"] == outlines[code]
        for code in ("valid", "failed")
    )
    assert list(map(len, first_pass["repaired"]["geometria"]["coordinates"])) == [1, 1]
    second_pass = collect_by_key(repaired(repaired_df.drop("repair_status")), "code")
    assert all(
        second_pass[code]["geometria"] == first_pass[code]["geometria"]
        for code in outlines
    )


def test_repair_assigns_holes_to_shells_and_separates_nested_polygons(repairs):
    ((_, polygons, _),) = repairs("nested")
    assert sorted([min(ring)[0] for ring in polygon] for polygon in polygons) == [
        [0, 1],
        [2, 3],
    ]


def test_detects_crossings_in_large_geometry_using_small_grid_cells_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(audit, "_BROADCAST_CONTACTS", 0)
    angles = [math.tau * step / 20_000 for step in range(20_000)]
    circle = [[-35 + math.cos(angle), -7 + math.sin(angle)] for angle in angles]
    spike = [[-37, -9], [-33, -5], [-33, -5.1], [-37, -9]]
    outlines = {
        "round": [[circle + circle[:1]]],
        "pierced": [[circle + circle[:1]], [spike]],
    }
    inspected_df = audit.inspect_shapes(areas(spark, outlines)).outlines
    assert dict(inspected_df.select("code", "_crosses").collect()) == {
        "round": False,
        "pierced": True,
    }
    cell_counts_df = (
        assign_edges_to_cells(
            extract_nonzero_edges(inspected_df.filter("code = 'pierced'"))
        )
        .groupBy(*CELL_KEY)
        .count()
    )
    max_edges_per_cell, total_assignments = cell_counts_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    # The spike triples the mean edge length, so 22 circle edges fit along a cell's diagonal.
    assert max_edges_per_cell <= 25 and total_assignments < 30_000
