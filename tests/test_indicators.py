"""Test formulas, metrics and quality checks against hand-calculated expected values."""

import pytest

from tests.support import make_df, collect_by_key, records
from tractwise.plans.analysis.cross_domain import with_composite_score
from tractwise.plans.education.metrics import compute_education_metrics
from tractwise.plans.quality.acceptance import (
    Expectations,
    AcceptanceError,
    run_acceptance,
)
from tractwise.plans.quality.indicators import check_ranges
from tractwise.plans.schools.documents import build_documents
from tractwise.plans.schools.indicators import write_indicator_records
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.plans.socioeconomic.indicators import FORMULAS, compute_area_indicators
from tractwise.plans.yearly.records import (
    latest_per_school,
    build_nested_records,
    join_directories,
)
from tractwise.sources.schemas import THEME_VARIABLES, build_variable_names
from tractwise.sources.tables import Tables
from tractwise.territory import Region


def counts(start: int, *values: object) -> dict:
    return dict(zip(build_variable_names(start, start + len(values) - 1), values))


HOUSEHOLD_COUNTS = {"v0003": 100}
FORMULA_CASES = [
    (
        {"v0001": 1000, "v0005": "3,3"},
        {"total_populacao": 1000, "media_moradores_por_domicilio": 3.3},
    ),
    (
        {"v01006": 1000, **counts(1031, 200, 150), **counts(1040, 50, 30)},
        {"pct_criancas_0_9": 35, "pct_idosos_60_mais": 8},
    ),
    ({"v01006": 0, "v01031": 0}, {"pct_criancas_0_9": None, "razao_dependencia": None}),
    ({"v01006": 10, **counts(1031, "X", "X")}, {"pct_criancas_0_9": 0}),
    (counts(1031, *[100] * 9, 50, 50), {"razao_dependencia": 66.7}),
    (
        counts(1317, 200, 300, 50, 400, 50),
        {"pct_preta_parda": 70, "pct_branca": 20, "pct_indigena": 5},
    ),
    (counts(1317, 200, "X", 0, 200, 0), {"pct_preta_parda": None, "pct_branca": 50}),
    (
        {**HOUSEHOLD_COUNTS, "v00111": 180, **counts(397, 60, 10)},
        {"pct_agua_rede_geral": 180, "pct_lixo_coletado": 70},
    ),
    (
        {**HOUSEHOLD_COUNTS, **counts(113, 10, 5, 5, 5, 5, 5)},
        {"pct_agua_inadequada": 35, "pct_lixo_inadequado": 0},
    ),
    (
        {**HOUSEHOLD_COUNTS, **counts(311, 20, 99, 10, 5, 5, 10)},
        {"pct_esgoto_inadequado": 50},
    ),
    (HOUSEHOLD_COUNTS, {"pct_agua_inadequada": None}),
    ({"v00901": 200, "v00748": 800}, {"taxa_analfabetismo_15_mais": 20}),
    ({"v01042": 1000, "v01063": 600}, {"pct_responsavel_feminino": 60}),
    (
        {"v01224": 50, "v01228": 3, "v01239": 2},
        {"total_obitos_domicilios": 50, "obitos_infantis_0_4": 5},
    ),
    (
        {"v00001": 100, "v00002": 5, **counts(21, 5, 3, 2, 1, 1, 1)},
        {"pct_dom_improvisado": 5, "pct_dom_superlotado": 13},
    ),
]


def test_census_formulas(spark, inputs):
    inputs.add(
        "census_themes",
        (
            {
                "nivel": "setor",
                "cd_area": str(area_id),
                "tema": theme,
                **{k: str(v) for k, v in values.items()},
            }
            for area_id, (values, _) in enumerate(FORMULA_CASES)
            for theme, variables in THEME_VARIABLES.items()
            if values.keys() & variables
        ),
    )
    actual = collect_by_key(
        compute_area_indicators(
            Tables(spark, inputs.path).read("census_themes"), FORMULAS
        ),
        "cd_area",
    )
    for area_id, (_, expected) in enumerate(FORMULA_CASES):
        assert {name: actual[str(area_id)][name] for name in expected} == expected


def test_education_metrics_support_custom_grouping_and_missing_columns(spark):
    rows = [
        ("A", 100, 50, 20, 1, 1),
        ("A", 200, 60, 30, None, 1),
        ("B", 50, 30, None, 1, 0),
        (None, 1, 1, 1, 1, 1),
    ]
    schema = (
        "town string, QT_MAT_FUND int, QT_MAT_MED int, QT_MAT_INF int, IN_INTERNET int,"
        " IN_BIBLIOTECA int"
    )
    actual = collect_by_key(
        compute_education_metrics(make_df(spark, schema, rows), ["town"]), "town"
    )
    metric_columns = (
        "total_escolas",
        "total_matriculas",
        "pct_com_internet",
        "pct_com_biblioteca",
        "pct_com_cozinha",
        "media_inse",
    )
    assert {
        town: tuple(row[name] for name in metric_columns)
        for town, row in actual.items()
    } == {
        "A": (2, 460, 50, 100, None, None),
        "B": (1, 80, 100, 0, None, None),
    }


def test_indicator_records_handle_missing_sheets_and_columns(spark, warehouse):
    schema = (
        "row_no int, fonte string, co_entidade string, sg_uf string,"
        " no_dependencia string, co_municipio string, med_cat_0 string"
    )
    sheets_df = make_df(
        spark, schema, [(1, "dsu", "7", "PB", "Federal", "3550308", "0")]
    )
    (record,) = records(write_indicator_records(sheets_df, warehouse))
    assert (
        record["ensino_medio"]["docentes_superior"],
        record["ensino_medio"]["afd"],
        record["ano"],
    ) == (0, None, None)
    assert warehouse.report.messages("warning") == [
        "1 schools, expected at least 27000",
        "1 schools in unexpected states",
    ]


def test_builds_documents_from_latest_yearly_record(spark, inputs):
    inputs.add(
        "school_census",
        [
            {
                "co_entidade": "7",
                "sg_uf": "PB",
                "tp_dependencia": "2",
                "tp_situacao_funcionamento": "1",
            }
        ],
    )
    row = {"id_escola": "7", "id_municipio": "2507507", "rede": "estadual"}
    inputs.add(
        "yearly_indicators",
        [
            {**row, "ano": 2024, "atu_em": 0.0, "tdi_em": 0.0},
            {**row, "ano": 2023, "atu_em": 30.0},
        ],
    )
    tables = Tables(spark, inputs.path)
    yearly_df = build_nested_records(
        join_directories(
            tables.read("yearly_indicators"), tables.optional("directories")
        )
    )
    indicators = (
        build_documents(geocoded_schools(tables), latest_per_school(yearly_df))
        .first()
        .indicadores
    )
    assert (
        indicators.anoReferencia,
        indicators.municipioIdIbge,
        indicators.redeAdministrativa,
    ) == (
        2024,
        2507507,
        "Estadual",
    )
    assert (
        indicators.ensinoMedio.alunos_por_turma,
        indicators.ensinoMedio.tdi,
        indicators.idebEnsinoMedio,
    ) == (None, 0, None)


def test_range_checks_handle_missing_and_all_null_columns(spark):
    df = make_df(
        spark,
        "cd_area string, a double, b double",
        [(str(n), float(n), None) for n in range(7)],
    )
    result_df = check_ranges(df, {"a": (4, 5), "b": (0, 1), "absent": (0, 1)})
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 7, 4, 1, "0,1,2", "6", "warning"),
        ("absent", 0, 0, 0, "", "", "warning"),
        ("b", 0, 0, 0, "", "", "empty"),
    ]


def test_composite_score(spark):
    rows = [
        (29.3, 7.3, 0.0, 0.0),
        (33.0, 20.8, 0.3, 0.0),
        (6.1, 82.6, 69.3, 100.0),
        (34.3, 0.0, 0.0, 0.0),
    ]
    df = make_df(
        spark,
        "harm double, a double, b double, c double",
        [*rows, (99.0, None, 0.0, 0.0)],
    )
    scores = [
        round(row.score, 1)
        for row in with_composite_score(df, ["harm"], ["a", "b", "c"]).collect()
    ]
    assert scores == [93.4, 92.4, 0, 100]


def test_acceptance_runs_all_checks_before_raising(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    with pytest.raises(AcceptanceError) as exc_info:
        run_acceptance(spark, data_dir)
    report = exc_info.value.report
    assert {"inventory", "benchmark"} <= {finding.step for finding in report.findings}
    assert report.figures["coverage/setor"]["documents"] > 0

    relaxed_expectations = Expectations(
        Region("NORDESTE", ("PB",)),
        1,
        (1, 10**7),
        {},
        {"PB": 1},
        percentages=["pct_branca"],
    )
    assert not run_acceptance(spark, data_dir, expected=relaxed_expectations).messages(
        "error"
    )
