"""Tests for the initial load from landed files: documents, acceptance checks and downstream jobs."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from tests import decoding
from tests.geometry import shape
from tests.support import (
    InputFolder,
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    records,
)
from tractwise import crosscheck
from tractwise.plans.analysis.rankings import deprived_neighbourhoods, worst_water_areas
from tractwise.plans.first_load import initial_load
from tractwise.plans.quality.acceptance import (
    NORTHEAST_2022,
    AcceptanceError,
    compute_load_findings,
    run_acceptance,
)
from tractwise.plans.quality.published import (
    lost_indicator_check,
    published_coverage,
    published_school_drift,
)
from tractwise.plans.schools.documents import (
    flatten_school_documents,
    school_document_export,
)
from tractwise.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loaded(spark, sample_data, tmp_path_factory):
    """Load from landed files only; return the input path, the warehouse and its area documents."""
    landed_inputs = InputFolder(tmp_path_factory.mktemp("landed"))
    landed_inputs.copy(sample_data / "sf0.01", "landed_files")
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("store")))
    return (
        landed_inputs.path,
        warehouse,
        collect_by_key(
            initial_load(spark, landed_inputs.path, warehouse), "nivel", "cd_area"
        ),
    )


def test_documents_match_reference_sql_on_decoded_files(loaded, sample_data, inputs):
    folder = sample_data / "sf0.01"
    documents = loaded[2]

    def run_reference_sql(name: str) -> list[dict]:
        result = connect_duckdb(inputs.path).sql(crosscheck.build_statement(name))
        return result.to_arrow_table().to_pylist()

    schools = {row["co_entidade"]: row for row in decoding.read_school_records(folder)}
    inputs.add("school_census", schools.values())
    inputs.add(
        "indicator_sheets",
        (
            {
                re.sub(r"^(?=\d)", "c", name.lower()): text
                for name, text in cells.items()
            }
            | {"fonte": file["dataset"]}
            for file, _, cells in decoding.read_sheet_records(folder)
        ),
    )
    boundaries = decoding.read_boundary_records(folder)
    inputs.add(
        "boundaries", ({**row, "geometria": shape(row["rings"])} for row in boundaries)
    )
    inputs.add("census_themes", decoding.read_theme_records(folder))
    postal_rows = [
        row
        for row in decoding.read_postal_objects(folder)
        if row.get("cep") is not None
    ]
    inputs.add("postal_codes", ({**row, "cep": str(row["cep"])} for row in postal_rows))
    for table_name in ("known_coordinates", "geocode_cache", "published_areas"):
        inputs.add(table_name, [])
    inputs.add("geocode_cache", run_reference_sql("geocode_resume"))

    fields_by_job = {
        "publish_education_areas": (
            "total_escolas",
            "pct_com_internet",
            "media_ideb_anos_iniciais",
        ),
        "publish_socioeconomic_areas": ("populacao_total", "pct_agua_rede_geral", "uf"),
    }
    expected_keys = set()
    for job, fields in fields_by_job.items():
        expected = {
            (row["nivel"], row["cd_area"]): row for row in run_reference_sql(job)
        }
        assert {level for level, _ in expected} == {"municipio", "bairro", "setor"}
        for key, row in expected.items():
            assert [documents[key][name] for name in fields] == [
                row[name] for name in fields
            ]
            assert documents[key]["has_geometry"] >= row["has_geometry"]
        expected_keys |= set(expected)
    assert expected_keys == set(documents)


def test_acceptance_checks_validate_stored_data(spark, loaded, sample_data):
    folder, warehouse, documents = loaded
    findings = collect_by_key(
        compute_load_findings(warehouse), "layer", "check_name", "subject"
    )
    theme_rows = decoding.read_theme_records(sample_data / "sf0.01")
    row_counts = {
        key[2]: row["observed"] for key, row in findings.items() if key[0] == "themes"
    }
    assert Counter(row_counts) == (
        Counter(f"{row['nivel']}/{row['tema']}" for row in theme_rows)
    )
    tract_populations = [
        row["populacao_total"] or 0
        for key, row in documents.items()
        if key[0] == "setor"
    ]
    assert findings["published", "documents", "setor"]["observed"] == len(
        tract_populations
    )
    assert findings["indicators", "population", "setor"]["observed"] == sum(
        tract_populations
    )

    with pytest.raises(AcceptanceError, match="rows check of ALL"):
        run_acceptance(spark, folder, Warehouse(spark, warehouse.root))
    relaxed_criteria = replace(
        NORTHEAST_2022,
        min_municipalities=1,
        population=(1, 10**8),
        capitals={},
        municipalities_per_state={},
    )
    assert not run_acceptance(
        spark, folder, Warehouse(spark, warehouse.root), relaxed_criteria
    ).messages("error")


def test_empty_warehouse_produces_findings(warehouse):
    findings = collect_by_key(
        compute_load_findings(warehouse), "layer", "check_name", "subject"
    )
    assert Counter(key[0] for key in findings) == {
        "themes": 27,
        "indicators": 28,
        "published": 11,
    }
    assert {key[1:] for key, row in findings.items() if row["severity"] == "ok"} == {
        ("documents", "municipio"),
        ("with_socioeconomico", "bairro"),
        ("with_socioeconomico", "setor"),
    }


def test_downstream_jobs_read_loaded_data(spark, loaded):
    folder, warehouse, documents = loaded
    water_ranking = collect_by_key(
        worst_water_areas(spark, folder, warehouse), "nivel", "cd_area"
    )
    assert water_ranking and {
        key: row["place"] for key, row in water_ranking.items()
    } == {
        key: row["water_place"] for key, row in documents.items() if row["water_place"]
    }
    assert set(
        collect_by_key(deprived_neighbourhoods(spark, folder, warehouse), "cd_area")
    ) == {code for (_, code), row in documents.items() if row["deprived"]}
    tract_coverage = collect_by_key(
        published_coverage(spark, folder, warehouse), "nivel"
    )["setor"]
    assert tract_coverage["with_geometry"] > tract_coverage["with_educacao"] > 0
    assert_same_rows(records(lost_indicator_check(spark, folder, warehouse)), [])

    schools = collect_by_key(
        flatten_school_documents(spark, folder, warehouse), "doc_id"
    )
    drift = collect_by_key(
        published_school_drift(spark, folder, warehouse), "school_id"
    )
    assert schools and None not in schools
    assert [row["status"] for row in drift.values()] == ["equal"] * len(schools)
    leaf_fields = collect_by_key(
        school_document_export(spark, folder, warehouse), "doc_id", "field_path"
    )
    assert leaf_fields and all(
        doc_id in schools and "_" not in path for doc_id, path in leaf_fields
    )
