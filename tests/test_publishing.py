"""Test the side effects of load jobs on the published tables."""

import json
from collections import defaultdict

import pytest

from tests.support import make_df, collect_by_key, records
from tractwise.plans.education.publishing import (
    education_blocks,
    education_by_municipality,
    publish_education_areas,
)
from tractwise.plans.schools.catalog import published_school_catalog
from tractwise.plans.schools.documents import (
    flatten_school_documents,
    school_document_export,
)
from tractwise.plans.schools.publishing import (
    patch_school_documents,
    publish_schools,
    school_results_enrichment,
)
from tractwise.plans.socioeconomic.publishing import (
    publish_socioeconomic_areas,
    socioeconomic_blocks,
    socioeconomic_by_municipality,
)
from tractwise.sources.schemas import THEMES
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS


@pytest.fixture
def folder(sample_data) -> str:
    return str(sample_data / "sf0.001")


def read_export(warehouse: Warehouse, name: str) -> list[dict]:
    lines = warehouse.spark.read.text(warehouse.path(f"exports/{name}")).collect()
    return [json.loads(line.value, parse_constant=pytest.fail) for line in lines]


def test_area_loads_are_order_independent_and_idempotent(spark, folder, tmp_path):
    loads = [publish_education_areas, publish_socioeconomic_areas]
    warehouse_a, warehouse_b = (
        Warehouse(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    for load_a, load_b in zip(loads, reversed(loads)):
        load_a(spark, folder, warehouse_a)
        load_b(spark, folder, warehouse_b)
    for level in LEVELS:
        blocks = [
            collect_by_key(
                w.published(level).select("cd_area", "educacao", "socioeconomico"),
                "cd_area",
            )
            for w in (warehouse_a, warehouse_b)
        ]
        assert blocks[0] == blocks[1]
    for load in loads:
        load(spark, folder, warehouse_a)
        assert [
            warehouse_a.report.figures[f"published/{level}"]["written"]
            for level in LEVELS
        ] == [0, 0, 0]


@pytest.mark.parametrize(
    "load", [publish_schools, school_results_enrichment, patch_school_documents]
)
def test_school_loads_are_idempotent(spark, folder, warehouse, load):
    written_counts = []
    for _ in range(2):
        load(spark, folder, warehouse)
        written_counts.append(warehouse.report.figures["published/escolas"]["written"])
    assert written_counts[0] > 0 == written_counts[1]


@pytest.mark.parametrize("patch", [school_results_enrichment, patch_school_documents])
def test_padded_or_blank_id_is_inserted_only_once(
    spark, sample_data, inputs, warehouse, patch
):
    inputs.copy(sample_data / "sf0.001", "published_schools", "indicator_sheets")
    public_school = {
        "sg_uf": "PB",
        "tp_dependencia": "3",
        "tp_situacao_funcionamento": "1",
    }
    schools = [
        {**public_school, "co_entidade": code, "no_entidade": repr(code)}
        for code in ("7 ", "7", " ")
    ]
    inputs.add("school_census", schools)
    for expected_written in (3, 0):
        patch(spark, inputs.path, warehouse)
        assert (
            warehouse.report.figures["published/escolas"]["written"] == expected_written
        )


def test_catalog_deduplicates_schools_and_normalizes_field_names(
    spark, sample_data, warehouse
):
    folder = str(sample_data / "sf0.01")
    catalog = collect_by_key(
        published_school_catalog(spark, folder, warehouse), "school_id"
    )
    published_df = warehouse.published("escolas")
    loaded_ids = set(
        collect_by_key(published_df.filter("endereco IS NOT NULL"), "escola_id_inep")
    )
    documents = collect_by_key(
        flatten_school_documents(spark, folder, warehouse), "doc_id"
    )
    by_school = defaultdict(list)
    for _, document in sorted(documents.items()):
        by_school[document["school_id"]].append(document)
    assert set(catalog) == set(by_school) - {None} > loaded_ids
    for school_id, row in catalog.items():
        latest = by_school[school_id][-1]
        assert row["origin"] == ("loaded" if school_id in loaded_ids else "kept")
        assert row["documents"] == len(by_school[school_id])
        if row["origin"] == "kept" or row["documents"] == 1:
            assert all(row[name] == latest[name] for name in row.keys() & latest.keys())
    assert all(
        "_" not in str(d.get("indicadores"))
        for d in read_export(warehouse, "school_catalog")
    )
    assert sum(warehouse.report.figures["exports/school_catalog"].values()) == len(
        documents
    )
    assert (
        collect_by_key(published_school_catalog(spark, folder, warehouse), "school_id")
        == catalog
    )


def test_patch_preserves_other_fields(spark, folder, warehouse):
    patch_school_documents(spark, folder, warehouse)
    patched_columns = ("escola_nome", "estado_sigla", "matriculas")
    before_df = spark.read.parquet(f"{folder}/published_schools.parquet").drop(
        *patched_columns
    )
    assert before_df.exceptAll(
        warehouse.published("escolas").drop(*patched_columns)
    ).isEmpty()


def test_loaded_schools_have_full_camel_case_documents(spark, folder, warehouse):
    publish_schools(spark, folder, warehouse)
    loaded_df = warehouse.published("escolas").filter("endereco.completo IS NOT NULL")
    block = "indicadores.fundamentalAnosIniciais"
    camel_case_count, snake_case_count = loaded_df.selectExpr(
        f"count({block}.alunosPorTurma)", f"count({block}.alunos_por_turma)"
    ).first()
    assert camel_case_count > 0 == snake_case_count
    assert {"purged", "skipped", "inserted", "modified"} < set(
        warehouse.report.figures["published/escolas"]
    )


def test_failed_write_keeps_previous_version(spark, warehouse):
    df = make_df(spark, "k int, outcome string", [(1, "inserted")])
    warehouse.publish("things", df)
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.publish(
            "things",
            spark.range(9).selectExpr(
                "int(assert_true(id < 8, 'disk on fire')) AS k", "'kept' AS outcome"
            ),
        )
    assert records(warehouse.published("things")) == [{"k": 1}]
    warehouse.publish("things", df.selectExpr("2 AS k", "outcome"))
    assert records(warehouse.published("things")) == [{"k": 2}]


@pytest.mark.parametrize("name", ["", "..", "silver/../..", "/tmp"])
def test_rejects_table_paths_outside_warehouse(warehouse, name):
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.path(name)


def test_failed_quality_gate_blocks_writes_but_returns_rows(spark, inputs, warehouse):
    area = {"nivel": "municipio", "cd_area": "2507507"}
    inputs.add(
        "census_themes",
        [{**area, "tema": theme, "v0001": "10"} for theme in THEMES[:-1]],
    )
    row = socioeconomic_by_municipality(spark, inputs.path, warehouse).first()
    assert (row.total_populacao, row.gate_passed) == (10, False)
    assert (
        not warehouse.has("gold/socioeconomic/municipio")
        and warehouse.published("municipio") is None
    )

    inputs.add("census_themes", [{**area, "tema": THEMES[-1]}])
    assert (
        socioeconomic_by_municipality(spark, inputs.path, warehouse).first().gate_passed
    )
    assert warehouse.published("municipio").first().socioeconomico.populacao.total == 10
    assert (
        "total_populacao is outside 800 to 3000000 in 1 areas"
        in warehouse.report.messages("warning")
    )


def test_municipalities_are_published_without_boundaries(
    spark, sample_data, inputs, warehouse
):
    inputs.copy(sample_data / "sf0.001", "school_census")
    rows = records(education_by_municipality(spark, inputs.path, warehouse))
    assert rows and {
        (row["has_geometry"], row["centro_lon"], row["media_inse"]) for row in rows
    } == {(False, None, None)}
    assert warehouse.report.figures["published/municipio"]["inserted"] == len(rows)


def test_exports_omit_or_keep_nulls_as_consumers_expect(spark, folder, warehouse):
    for export in (education_blocks, socioeconomic_blocks, school_document_export):
        export(spark, folder, warehouse)
    for document in read_export(warehouse, "education_blocks"):
        assert (
            type(document["educacao"]["totalEscolas"]) is int
            and None not in document["educacao"].values()
        )
    for document in read_export(warehouse, "socioeconomic_blocks"):
        block = document["socioeconomico"]
        dwellings_field = "totalDomicilios" + (
            "" if document["nivel"] == "municipio" else "Particulares"
        )
        assert (len(block), block["anoReferencia"], len(block["populacao"])) == (
            11,
            2022,
            3,
        )
        assert block["populacao"][dwellings_field] is None
    schools = read_export(warehouse, "school_documents")
    assert (
        len(schools)
        == spark.read.parquet(f"{folder}/published_schools.parquet").count()
    )
    assert "null" not in json.dumps(schools)
