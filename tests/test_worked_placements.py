"""Hand-calculated tests for the school spatial join, postal code lookup and two coverage checks."""

import pytest

from tests.geometry import box, shape
from tests.support import collect_by_key
from tractwise.plans.education.publishing import education_by_neighbourhood
from tractwise.plans.quality.indicators import indicator_null_audit
from tractwise.plans.quality.schools import school_key_coverage
from tractwise.plans.schools.addresses import postal_enrichment

PUBLIC_SCHOOL_FIELDS = {
    "sg_uf": "PB",
    "tp_dependencia": "3",
    "tp_situacao_funcionamento": "1",
}


def make_rows(names: str, *rows: tuple, **defaults: str) -> list[dict]:
    return [{**defaults, **dict(zip(names.split(), row, strict=True))} for row in rows]


@pytest.fixture
def border_town(inputs) -> str:
    """Inputs with two overlapping PB neighbourhoods (one with a hole) and an adjacent one in PE."""
    boundaries = make_rows(
        "cd_area nm_bairro uf geometria",
        ("25A", "Replaced", "PB", shape([box(0, 0, 20, 20)])),
        ("25A", "Centro", "PB", shape([box(0, 0, 4, 4), box(1, 1, 2, 2)])),
        ("25B", "Porto", "PB", shape([box(3, 0, 6, 4)])),
        ("26A", "Divisa", "PE", shape([box(6, 0, 9, 4)])),
        nivel="bairro",
        nm_mun="Vila",
        cd_mun="2500001",
    )
    inputs.add("boundaries", boundaries)
    schools = make_rows(
        "co_entidade sg_uf longitude latitude in_internet qt_mat_fund",
        ("central", "PB", 0.5, 0.5, "1", "100"),
        ("in both", "PB", 3.5, 2, "0", "20.9"),
        ("at the port", "PB", 5, 2, None, "n/d"),
        ("also there", "PB", 5, 2, "1", "3"),
        ("in the hole", "PB", 1.5, 1.5, "1", "7"),
        ("on the border", "PB", 6, 2, "1", "7"),
        ("in another state", "PB", 7, 2, "1", "7"),
        ("at home there", "PE", 7, 2, "0", "50"),
        **PUBLIC_SCHOOL_FIELDS,
    )
    inputs.add("school_census", schools)
    inputs.add("known_coordinates", schools)
    inse_scores = [("central", "4.0"), ("in both", "5.25"), ("in another state", "9")]
    sheet_rows = make_rows(
        "co_entidade inse_valor_absoluto", *inse_scores, fonte="inse"
    )
    inputs.add("indicator_sheets", sheet_rows)
    return inputs.path


def test_computes_and_publishes_neighbourhood_metrics(spark, border_town, warehouse):
    columns = (
        "nm_bairro",
        "total_escolas",
        "total_matriculas",
        "pct_com_internet",
        "media_inse",
    )
    result_df = education_by_neighbourhood(spark, border_town, warehouse).select(
        "cd_area", *columns
    )
    assert sorted(result_df.collect()) == [
        ("25A", "Centro", 2, 120, 50.0, 4.62),
        ("25B", "Porto", 3, 23, 33.3, 5.25),
        ("26A", "Divisa", 1, 50, 0.0, None),
    ]
    published_df = warehouse.published("bairro").select("nome", "educacao.totalEscolas")
    assert sorted(published_df.collect()) == [
        ("Centro", 2),
        ("Divisa", 1),
        ("Porto", 3),
    ]


def test_postal_codes_are_normalised_and_deduplicated_keeping_first(
    spark, inputs, warehouse
):
    school_postal_codes = [
        ("1", "01.310-100"),
        ("2", "1310100"),
        ("3", "580000001"),
        ("4", "s/n"),
        ("5", "7"),
    ]
    inputs.add("school_census", make_rows("co_entidade co_cep", *school_postal_codes))
    lookup_rows = make_rows(
        "cep bairro longitude latitude",
        ("1310100", " Bela ", -46.5, -23.5),
        ("01310100", "Later", 0, 0),
        ("58000000", "Shorter", 0, 0),
        ("7", None, -999, float("nan")),
        (None, "Keyless", 0, 0),
        municipio="Vila",
        id_mundv="9",
    )
    inputs.add("postal_codes", lookup_rows)
    assert sorted(postal_enrichment(spark, inputs.path, warehouse).collect()) == [
        ("1", "01310100", " Bela ", "Vila", "9", -46.5, -23.5),
        ("2", "01310100", " Bela ", "Vila", "9", -46.5, -23.5),
        ("3", "580000001", None, None, None, None, None),
        ("4", None, None, None, None, None, None),
        ("5", "00000007", None, "Vila", "9", -999, None),
    ]


def test_null_audit_distinguishes_empty_and_populated_areas(spark, inputs):
    populations = [("251", "10"), ("252", "8"), ("253", "0"), ("254", "X")]
    household_heads = [("251", "4", "1"), ("252", "4", "X"), ("254", "0", "0")]
    inputs.add(
        "census_themes",
        make_rows("cd_area v0001", *populations, nivel="setor", tema="basico"),
    )
    kinship_rows = make_rows(
        "cd_area v01042 v01063", *household_heads, nivel="setor", tema="parentesco"
    )
    inputs.add("census_themes", kinship_rows)
    audit_by_indicator = collect_by_key(
        indicator_null_audit(spark, inputs.path), "indicator"
    )
    assert len(audit_by_indicator) == 30
    indicators = ("total_populacao", "pct_responsavel_feminino", "pct_branca")
    assert [tuple(audit_by_indicator[name].values()) for name in indicators] == [
        ("setor", "total_populacao", 4, 1, 0, "warning"),
        ("setor", "pct_responsavel_feminino", 4, 3, 1, "warning"),
        ("setor", "pct_branca", 4, 4, 2, "warning"),
    ]


def test_key_coverage_counts_matched_and_unmatched_school_ids(spark, inputs):
    school_admin_types = [("1", "3"), ("2", "2"), ("3", "1"), ("4", "4")]
    inputs.add(
        "school_census",
        make_rows(
            "co_entidade tp_dependencia", *school_admin_types, **PUBLIC_SCHOOL_FIELDS
        ),
    )
    inputs.add(
        "indicator_sheets",
        make_rows("co_entidade", *zip(["1", "1", "4", None]), fonte="atu"),
    )
    inputs.add("yearly_indicators", make_rows("id_escola", *zip(["1", "2", "3 "])))
    inputs.add("known_coordinates", [])
    inputs.add(
        "directories", make_rows("codigo tipo", ("1", "escola"), ("2", "municipio"))
    )
    documents = [(" 1", "9"), ("", "2"), ("3", None), (None, None)]
    inputs.add("published_schools", make_rows("escola_id_inep co_entidade", *documents))
    assert sorted(school_key_coverage(spark, inputs.path).collect()) == [
        ("directories", 1, 2, 0),
        ("indicator_sheets", 1, 2, 1),
        ("known_coordinates", 0, 3, 0),
        ("published_schools", 3, 0, 0),
        ("yearly_indicators", 2, 1, 1),
    ]
