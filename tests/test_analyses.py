"""Test the analyses that have no SQL equivalent against pandas on the sample tables."""

import json
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import geometry
from tests.support import connect_duckdb, collect_by_key
from tests.textbook import kruskal_wallis, student_p_value
from tractwise import crosscheck
from tractwise.plans.analysis import cross_domain, distributions, estimates
from tractwise.plans.geography import layers, proximity
from tractwise.plans.socioeconomic.indicators import (
    ILLITERACY,
    MAIN_INDICATORS,
    MAIN_RATES,
)


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.1")


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    return (
        connect_duckdb(folder)
        .sql(crosscheck.build_statement(name))
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def profiles(folder) -> pd.DataFrame:
    return (
        run_reference_sql(folder, "area_profiles")
        .set_index(["nivel", "cd_area"])
        .sort_index()
    )


@pytest.fixture(scope="module")
def municipalities(folder) -> pd.DataFrame:
    return run_reference_sql(folder, "cross_domain_table")


@pytest.fixture(scope="module")
def small_layers(sample_data) -> tuple[str, dict]:
    """Return the path of a smaller sample dataset and the coordinates of its current boundaries."""
    small_folder = str(sample_data / "sf0.01")
    rows = (
        connect_duckdb(small_folder)
        .sql(crosscheck.build_statement("current_boundaries"))
        .to_arrow_table()
        .to_pylist()
    )
    return small_folder, {
        (row["nivel"], row["cd_area"]): row["polygons"] for row in rows
    }


def assert_correlation(row: dict, df: pd.DataFrame, col_a: str, col_b: str) -> None:
    complete_pairs = df[[col_a, col_b]].dropna()
    r = complete_pairs[col_a].corr(complete_pairs[col_b])
    p = student_p_value(r, len(complete_pairs))
    significance = "*" * sum(p < alpha for alpha in (0.05, 0.01, 0.001)) or "n.s."
    assert (row["n"], row["r"], row["p_value"], row["significance"]) == (
        len(complete_pairs),
        pytest.approx(r),
        round(p, 3),
        significance,
    )


def test_indicator_correlations(spark, folder, profiles):
    actual = collect_by_key(
        distributions.indicator_correlations(spark, folder),
        "nivel",
        "indicator_a",
        "indicator_b",
    )
    assert len(actual) == 90
    for level in ("municipio", "setor"):
        for a, b in combinations(sorted(MAIN_INDICATORS), 2):
            assert_correlation(actual[level, a, b], profiles.loc[level], a, b)


def test_cross_domain_correlations(spark, folder, municipalities):
    actual = collect_by_key(
        cross_domain.cross_domain_correlations(spark, folder),
        "school_indicator",
        "census_indicator",
    )
    assert len(actual) == 9
    for pair, row in actual.items():
        assert_correlation(row, municipalities, *pair)


def test_size_band_comparison(spark, folder, profiles):
    municipal_profiles = profiles.loc["municipio"].dropna(subset="total_populacao")
    bands = municipal_profiles.total_populacao.map(
        lambda n: "small" if n < 10_000 else "medium" if n <= 50_000 else "large"
    )
    actual = collect_by_key(
        distributions.size_band_comparison(spark, folder), "indicator"
    )
    for name in MAIN_RATES:
        values = municipal_profiles[name].dropna()
        h = kruskal_wallis(values, bands)
        assert (actual[name]["h"], actual[name]["p_value"]) == (
            pytest.approx(h),
            round(math.exp(-h / 2), 3),
        )
        for band, group in values.groupby(bands):
            assert (actual[name][f"n_{band}"], actual[name][f"mean_{band}"]) == (
                len(group),
                pytest.approx(group.mean()),
            )


def test_illiteracy_quartile_comparison(spark, folder, municipalities):
    q1, q3 = municipalities[ILLITERACY].quantile([0.25, 0.75])
    outer_quartiles = municipalities.query(
        f"{ILLITERACY} <= {q1} or {ILLITERACY} > {q3}"
    )
    is_top_quartile = outer_quartiles[ILLITERACY] > q3
    actual = collect_by_key(
        cross_domain.illiteracy_quartile_comparison(spark, folder), "indicator"
    )
    assert len(actual) == 8
    for name, row in actual.items():
        values = outer_quartiles[name].dropna()
        means = values.groupby(is_top_quartile).mean()
        h = kruskal_wallis(values, is_top_quartile)
        expected = [
            *values.groupby(is_top_quartile).count(),
            *means,
            means[True] - means[False],
            h,
        ]
        assert list(row.values())[1:] == pytest.approx(
            [*expected, round(math.erfc(math.sqrt(h / 2)), 3)]
        )


def test_tract_clusters_are_compact(spark, folder, profiles):
    rates = (
        profiles.loc["setor"][list(MAIN_RATES)]
        .dropna()
        .sort_values(ILLITERACY, kind="stable")
    )
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)
    actual = estimates.tract_typology(spark, folder).toPandas().set_index("cd_setor")
    assert len(actual) == len(z_scores) and set(actual.type_id) == set(range(5))
    actual = actual.loc[z_scores.index]
    distances = np.linalg.norm(
        z_scores.values[:, None] - z_scores.groupby(actual.type_id).mean().values,
        axis=2,
    )
    assert actual.distance.values == pytest.approx(
        distances[np.arange(len(actual)), actual.type_id]
    )
    assert (distances.argmin(axis=1) == actual.type_id).mean() >= 0.95
    quintiles = np.arange(len(z_scores)) * 5 // len(z_scores)
    assert (actual.distance**2).sum() < (
        (z_scores - z_scores.groupby(quintiles).transform("mean")) ** 2
    ).values.sum()


def test_illiteracy_regression_matches_ordinary_least_squares(spark, folder, profiles):
    predictors = [
        "pct_agua_rede_geral",
        "pct_esgoto_rede_geral",
        "pct_lixo_coletado",
        "pct_idosos_60_mais",
    ]
    tracts = profiles.loc["setor"].dropna(subset=predictors)
    design_matrix = tracts[predictors].assign(one=1.0)
    has_label = tracts[ILLITERACY].notna()
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[has_label], tracts[ILLITERACY][has_label])[0]
    )
    actual = (
        estimates.illiteracy_regression(spark, folder)
        .toPandas()
        .set_index("cd_setor")
        .sort_index()
    )
    assert actual.predicted.to_dict() == pytest.approx(expected.to_dict())
    assert actual.residual.values == pytest.approx(
        (tracts[ILLITERACY] - expected).round(3).values, nan_ok=True
    )


def test_ideb_estimates_beat_mean_baseline_on_test_set(spark, folder):
    actual = estimates.ideb_estimation(spark, folder).toPandas()
    test_df = actual[actual.role == "test"]
    train_mean = actual[actual.role == "train"].observed.mean()
    assert len(test_df) >= 200 and actual.predicted.between(0, 10).all()
    assert math.dist(test_df.observed, test_df.predicted) <= 0.9 * math.dist(
        test_df.observed, [train_mean] * len(test_df)
    )


def test_held_out_scores_do_not_leak_into_estimates(spark, inputs):
    def add_school(code: str, teacher_indicator: str, score: str | None) -> None:
        row = {
            "co_entidade": code,
            "sg_uf": "PB",
            "no_dependencia": "Municipal",
            "fun_ai_cat_0": teacher_indicator,
        }
        inputs.add(
            "indicator_sheets",
            [
                {**row, "fonte": "dsu"},
                {**row, "fonte": "ideb_ai", "vl_observado_2023": score},
            ],
        )

    add_school("15", "90", "9.9")
    assert tuple(estimates.ideb_estimation(spark, inputs.path).first()) == (
        "15",
        "test",
        9.9,
        None,
    )
    add_school("11", "10", "4")
    add_school("12", "50", None)
    add_school("13", "--", "1")
    actual = estimates.ideb_estimation(spark, inputs.path).collect()
    assert {row.role: row.predicted for row in actual} == {
        "test": 4,
        "train": 4,
        "unlabelled": 4,
    }


def test_geojson_export_preserves_exact_coordinates(spark, small_layers):
    small_folder, boundaries = small_layers
    actual = collect_by_key(
        layers.boundary_geojson_export(spark, small_folder), "nivel", "cd_area"
    )
    assert set(actual) == set(boundaries)
    for key, polygons in boundaries.items():
        expected = polygons and {"type": "MultiPolygon", "coordinates": polygons}
        if polygons and len(polygons) == 1:
            expected = {"type": "Polygon", "coordinates": polygons[0]}
        assert json.loads(actual[key]["geojson"] or "null") == expected


def test_sample_boundaries_are_repaired_and_simplified(spark, small_layers):
    small_folder, boundaries = small_layers
    repairs = collect_by_key(
        layers.repair_boundaries(spark, small_folder), "nivel", "cd_area"
    )
    assert set(repairs) == set(boundaries) and "repaired" in {
        row["status"] for row in repairs.values()
    }
    for key, row in repairs.items():
        if row["status"] == "repaired":
            assert not any(geometry.count_geometry_defects(row["coordinates"]).values())
            assert row["area_deg2"] == pytest.approx(
                float(geometry.enclosed_area(boundaries[key])), rel=1e-6, abs=0
            )
        else:
            assert row["coordinates"] == boundaries[key]
    simplified = collect_by_key(
        layers.simplify_boundaries(spark, small_folder), "nivel", "cd_area"
    )
    assert set(simplified) == {
        key
        for key, polygons in boundaries.items()
        if polygons and key[0] != "municipio"
    }
    for key, row in simplified.items():
        if repairs[key]["status"] == "valid":
            geometry.assert_simplified(
                boundaries[key],
                row["coordinates"],
                0.0005 if key[0] == "setor" else 0.0001,
            )


def test_finds_tracts_within_five_kilometres(spark, small_layers):
    small_folder, boundaries = small_layers
    actual = collect_by_key(
        proximity.tracts_within_radius(spark, small_folder), "cd_municipio", "cd_setor"
    )
    centroids = connect_duckdb(small_folder).sql(
        "SELECT cd_area, centroide.coordinates AS c FROM published_areas"
        " WHERE nivel = 'municipio' AND len(c) = 2"
    )
    distances = {}
    for municipality, centroid in centroids.fetchall():
        for (level, tract), polygons in boundaries.items():
            if (
                level == "setor"
                and polygons
                and geometry.great_circle_distance(centroid, polygons[0][0][0]) < 20_000
            ):
                is_inside = (
                    geometry.position(centroid, geometry.get_edges(polygons))
                    == "inside"
                )
                edges = geometry.get_edges(polygons, float)
                distances[municipality, tract] = (
                    0
                    if is_inside
                    else min(
                        geometry.great_circle_distance_to_edge(centroid, *e)
                        for e in edges
                    )
                )
    expected = {pair: metres for pair, metres in distances.items() if metres <= 5_000}
    assert {pair: row["distance_m"] for pair, row in actual.items()} == pytest.approx(
        expected, abs=0.05
    )
