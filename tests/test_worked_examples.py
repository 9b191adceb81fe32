"""End-to-end job tests on small synthetic inputs with hand-calculated expected values."""

import pyarrow as pa
import pytest

from tests.geometry import box, shape
from tractwise.plans.analysis.distributions import (
    indicator_correlations,
    weighted_rollup,
)
from tractwise.plans.education.publishing import education_by_tract
from tractwise.plans.geography.proximity import (
    near_boundary_recovery,
    tracts_within_radius,
)
from tractwise.plans.quality.indicators import (
    indicator_consistency_rules,
    profile_totals,
)
from tractwise.plans.quality.locations import (
    coordinates_out_of_bounds,
    declared_area_mismatch,
    double_counted_schools,
    shared_coordinates,
)
from tractwise.plans.quality.published import (
    lost_indicator_check,
    published_school_drift,
)
from tractwise.plans.quality.scorecard import data_quality_scorecard
from tractwise.plans.yearly.records import compute_yearly_municipal_trends

NAN = float("nan")


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def add_schools(inputs, *schools: tuple) -> None:
    """Add public schools in PB, with IDs from 1, from (longitude, latitude[, extra columns])."""
    defaults = {"sg_uf": "PB", "tp_dependencia": "3", "tp_situacao_funcionamento": "1"}
    census_rows, coordinate_rows = [], []
    for school_id, (longitude, latitude, *overrides) in enumerate(schools, 1):
        census_rows.append(
            {"co_entidade": str(school_id), **defaults, **dict(*overrides)}
        )
        coordinate_rows.append(
            {
                "co_entidade": str(school_id),
                "longitude": longitude,
                "latitude": latitude,
            }
        )
    inputs.add("school_census", census_rows)
    inputs.add("known_coordinates", coordinate_rows)


def area(
    code: str, *rings: list, level: str = "setor", uf: str = "PB", **extra_columns: str
) -> dict:
    geometry = shape(list(rings)) if rings else None
    return {
        "nivel": level,
        "cd_area": code,
        "uf": uf,
        "geometria": geometry,
        **extra_columns,
    }


def point(*coordinates: float) -> dict:
    return {"type": "Point", "coordinates": list(coordinates)}


def make_water_supply_themes(
    code: str,
    population: str,
    connected_households: str,
    level: str = "municipio",
    **extra_columns: str,
):
    """Build the census theme rows for an area with 100 households."""
    key = {"nivel": level, "cd_area": code}
    return [
        {**key, "tema": "basico", "v0001": population, "v0003": "100"},
        {
            **key,
            "tema": "caracteristicas_domicilio2",
            "v00111": connected_households,
            **extra_columns,
        },
    ]


def test_tract_metrics_count_only_contained_schools(spark, inputs):
    add_schools(
        inputs,
        (0.5, 0.5, {"in_internet": "1.0", "qt_mat_fund": "7.9", "qt_mat_eja": "50"}),
        (3.0, 3.0, {"in_internet": "9", "qt_mat_inf": "3,5", "qt_mat_med": "2"}),
        (3.5, 0.5),
        (1.5, 1.5),
        (4.0, 2.0),
        (-999.0, -999.0),
    )
    inputs.add(
        "boundaries",
        [
            area("A", box(-9, -9, 9, 9)),
            area(
                "A", box(0, 0, 4, 4), box(1, 1, 2, 2), nm_bairro=" NaN", nm_mun=" Vila "
            )
            | {"cd_tipo": "1"},
            area("B", box(2.5, 2.5, 5, 5), uf="PE", nm_bairro="Centro ", cd_tipo="01"),
            area("C", box(7, 7, 8, 8)),
        ],
    )
    inse_scores = [("1", "9"), ("1", "4"), ("2", "4.25"), ("3", "--")]
    inputs.add(
        "indicator_sheets",
        [
            {"fonte": "inse", "co_entidade": school_id, "inse_valor_absoluto": value}
            for school_id, value in inse_scores
        ],
    )
    label_columns = ("cd_area", "nome_area", "tem_bairro_oficial", "tipo_setor")
    metric_columns = (
        "total_escolas",
        "total_matriculas",
        "pct_com_internet",
        "media_inse",
    )
    assert collect_sorted_rows(
        education_by_tract(spark, inputs.path), *label_columns, *metric_columns
    ) == [
        ("A", "Vila", False, "aglomerado_subnormal", 3, 9, 33.3, 4.12),
        ("B", "Centro", True, "outro", 1, 2, 0.0, 4.25),
    ]


def test_unmatched_schools_get_nearest_tract_with_ties_broken_by_lowest_code(
    spark, inputs
):
    add_schools(
        inputs, (1.0, 0.5), (0.5, -0.0004), (0.5, -0.0005), (1.5, 0.5), (None, 0.5)
    )
    inputs.add(
        "boundaries",
        [area("B", box(0, 0, 1, 1)), area("A", box(1, 0, 2, 1)), area("0")],
    )
    assert collect_sorted_rows(near_boundary_recovery(spark, inputs.path)) == [
        ("1", "A", 0.0),
        ("2", "B", 44.528),
        ("3", None, None),
    ]


def test_radius_search_crosses_antimeridian(spark, inputs):
    centroids = {
        "east": point(179.999, 0.0),
        "west": point(-179.5, 0.0),
        "broken": point(179.999),
    }
    inputs.add(
        "published_areas",
        [
            {"nivel": "municipio", "cd_area": code, "centroide": centroid}
            for code, centroid in centroids.items()
        ],
    )
    inputs.add("boundaries", [area("T", box(-179.999, -1, -179, 1))])
    assert collect_sorted_rows(tracts_within_radius(spark, inputs.path)) == [
        ("east", "T", pytest.approx(222.64, abs=0.01)),
        ("west", "T", 0.0),
    ]


def test_classifies_out_of_state_coordinates_by_cause(spark, inputs):
    add_schools(inputs, (1, 6), (5.5, 0.5), (5.5, 3), (50, 50), (9, 9, {"sg_uf": "SE"}))
    inputs.add(
        "boundaries",
        [
            area("1", box(0, 5, 1, 6)),
            area("2", box(5, 0, 6, 4), uf="PE"),
            area("3", box(5, 2, 6, 4), uf="CE"),
            area("4", uf="SE"),
        ],
    )
    result_df = coordinates_out_of_bounds(spark, inputs.path)
    assert collect_sorted_rows(result_df, "co_entidade", "cause", "found_uf") == [
        ("2", "swapped", "PE"),
        ("3", "other_state", "CE"),
        ("4", "outside_region", None),
    ]


def test_detects_area_mismatches_double_counting_and_shared_coordinates(spark, inputs):
    add_schools(
        inputs,
        (0.5, 0.5, {"co_municipio": " 25.0", "no_bairro": "sao-jose"}),
        (0.5, 0.5, {"co_municipio": "26", "no_bairro": " . "}),
        (1.5, 1.5, {"co_municipio": "n/d", "no_bairro": "Centro"}),
        (1.5, 1.5, {"no_bairro": "Centro"}),
        (9.0, 9.0, {"co_municipio": "26"}),
    )
    inputs.add(
        "boundaries",
        [
            area("25", box(0, 0, 3, 3), level="municipio"),
            area("251", box(0, 0, 2, 2), level="bairro", nm_bairro="São José"),
            area("252", box(1, 1, 3, 3), level="bairro", nm_bairro="CENTRO"),
            area("261", box(0, 0, 1, 1), level="bairro", uf="PE"),
        ],
    )
    assert collect_sorted_rows(declared_area_mismatch(spark, inputs.path)) == [
        ("2", "municipio", "25", "26", "25"),
        ("3", "bairro", "251", "Centro", "São José"),
        ("4", "bairro", "251", "Centro", "São José"),
    ]
    assert collect_sorted_rows(double_counted_schools(spark, inputs.path)) == [
        ("3", "bairro", 2, "251", "252"),
        ("4", "bairro", 2, "251", "252"),
    ]
    assert collect_sorted_rows(shared_coordinates(spark, inputs.path)) == [
        (0.5, 0.5, 2, 2, "1")
    ]


def test_drift_between_built_and_published_schools(spark, inputs):
    add_schools(inputs, *[(1.0, 2.0)] * 4, (None, None))
    published_rows = [
        (" 1 ", None, 2.0),
        ("", "2", NAN),
        ("3", None, 2.0),
        (None, "3", 2.0),
    ]
    published_rows += [("5", None, 2.0), (" ", None, 2.0)]
    documents = pa.table(
        {
            "escola_id_inep": [key for key, _, _ in published_rows],
            "co_entidade": [legacy_key for _, legacy_key, _ in published_rows],
            "escola_nome": pa.nulls(len(published_rows), pa.string()),
            "dependencia_adm": ["Municipal"] * len(published_rows),
            "localizacao": [point(1.0, latitude) for _, _, latitude in published_rows],
        }
    )
    inputs.add_table("published_schools", documents)
    assert collect_sorted_rows(published_school_drift(spark, inputs.path)) == [
        ("1", 1, "equal"),
        ("2", 1, "stale"),
        ("3", 2, "doubled"),
        ("4", 0, "unpublished"),
        ("5", 1, "orphaned"),
    ]


def test_lost_indicator_check_reports_published_zeros_and_ignores_missing_values(
    spark, inputs
):
    inputs.add("census_themes", make_water_supply_themes("2500001", "X", "80"))
    indicators = {
        "populacao": {"total": 0},
        "saneamento": {
            "pctAguaRedeGeral": 70.0,
            "pctEsgotoRedeGeral": NAN,
            "pctLixoColetado": 5.5,
        },
    }
    inputs.add(
        "published_areas",
        [
            {"nivel": "municipio", "cd_area": code, "socioeconomico": indicators}
            for code in ("2500001", "25")
        ],
    )
    assert collect_sorted_rows(lost_indicator_check(spark, inputs.path)) == [
        ("municipio", "2500001", "pct_lixo_coletado", 5.5),
        ("municipio", "2500001", "total_populacao", 0.0),
    ]


def test_rollups_consistency_rules_totals_and_correlations(spark, inputs):
    inputs.add(
        "census_themes",
        [
            *make_water_supply_themes("2500001", "100", "10", v00113="90"),
            *make_water_supply_themes("2500002", "300", "50", v00113="51"),
            *make_water_supply_themes("2500003", "0", "101"),
            *make_water_supply_themes("2600001", "600", "X"),
            *make_water_supply_themes("3500001", "900", "1"),
        ],
    )
    water_df = weighted_rollup(spark, inputs.path).filter(
        "indicator = 'pct_agua_rede_geral'"
    )
    assert collect_sorted_rows(water_df.drop("indicator")) == [
        ("municipio", "ALL", 2, 400, 30.0, 40.0),
        ("municipio", "PB", 2, 400, 30.0, 40.0),
        ("municipio", "PE", 0, 0, None, None),
    ]
    assert collect_sorted_rows(
        indicator_consistency_rules(spark, inputs.path).drop("nivel")
    ) == [
        ("age", 0, 0, None),
        ("population", 4, 1, "2500003"),
        ("sewage", 0, 0, None),
        ("sex", 0, 0, None),
        ("share", 4, 1, "2500003"),
        ("waste", 0, 0, None),
        ("water", 3, 2, "2500002"),
    ]
    totals_df = profile_totals(spark, inputs.path)
    assert collect_sorted_rows(
        totals_df, "nivel", "areas", "population", "pct_agua_rede_geral"
    ) == [("municipio", 4, 1_000, pytest.approx(161 / 3))]
    correlations_df = indicator_correlations(spark, inputs.path)
    assert (
        collect_sorted_rows(correlations_df.filter("nivel = 'setor'"), "n", "r")
        == [(0, None)] * 45
    )
    assert correlations_df.count() == 90


def test_data_quality_scorecard(spark, inputs):
    add_schools(
        inputs, (0.5, 0.5, {"co_municipio": "2500001.0"}), (7.0, 7.0), *[(NAN, 1.0)] * 2
    )
    self_intersecting_ring = [[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]
    inputs.add(
        "boundaries", [area("A", box(0, 0, 1, 1)), area("B", self_intersecting_ring)]
    )
    sheet_fields = {"fonte": "dsu", "sg_uf": "PB", "no_dependencia": "Municipal"}
    inputs.add("indicator_sheets", [{**sheet_fields, "co_entidade": "3"}])
    themes = make_water_supply_themes("2500001", "9", "1") + make_water_supply_themes(
        "2500002", "9", "1"
    )
    inputs.add(
        "census_themes",
        themes + make_water_supply_themes("250000100000001", "9", "1", "setor"),
    )
    assert collect_sorted_rows(data_quality_scorecard(spark, inputs.path)) == [
        ("complete_profile", 2, 0, 0.0),
        ("in_state", 2, 1, 50.0),
        ("located", 4, 2, 50.0),
        ("population_agrees", 2, 1, 50.0),
        ("valid_neighbourhoods", 0, 0, None),
        ("valid_tracts", 2, 1, 50.0),
        ("with_indicators", 4, 1, 25.0),
        ("with_schools", 2, 1, 50.0),
    ]


def test_trends_use_latest_record_and_compare_only_consecutive_years(spark, inputs):
    columns = ("id_escola", "ano", "id_municipio", "taxa_aprovacao_ef_anos_iniciais")
    inputs.add("yearly_indicators", [])
    assert compute_yearly_municipal_trends(spark, inputs.path).isEmpty()
    rows = [("a", 2020, "M", 10.0), ("a", 2020, "M", 80.0), ("b", 2020, "M", NAN)]
    rows += [("a", 2021, "M", 85.0), ("b", 2021, "M", 1.0), ("b", 2021, None, 1.0)]
    rows += [("a", 2023, "M", 90.0), (None, 2022, "M", 1.0), ("a", None, "M", 1.0)]
    inputs.add(
        "yearly_indicators",
        [dict(zip(columns, row), atu_ef_anos_iniciais=0.0) for row in rows],
    )
    assert collect_sorted_rows(compute_yearly_municipal_trends(spark, inputs.path)) == [
        ("M", 2020, 2, 80.0, None, None, None),
        ("M", 2021, 1, 85.0, None, None, 5.0),
        ("M", 2023, 1, 90.0, None, None, None),
    ]
