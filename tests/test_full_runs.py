"""End-to-end tests for the education and census pipelines.

Covers restarts and compares results with reference SQL over independently decoded files.
"""

import re

import pytest

from tests import decoding
from tests.geometry import shape
from tests.support import InputFolder, assert_same_rows, connect_duckdb, records
from tractwise import crosscheck
from tractwise.plans.education.run import STAGES, education_full_run
from tractwise.plans.socioeconomic.run import (
    run_socioeconomic,
    run_socioeconomic_report_only,
)
from tractwise.report import StageFailedError
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS, Region


def run_reference_sql(inputs: InputFolder, name: str) -> list[dict]:
    return (
        connect_duckdb(inputs.path)
        .sql(crosscheck.build_statement(name))
        .to_arrow_table()
        .to_pylist()
    )


def documents(warehouse: Warehouse, *table_names: str) -> dict:
    return {
        name: sorted(map(repr, records(warehouse.published(name))))
        for name in table_names
    }


def test_education_run_matches_reference_sql_on_decoded_files(
    spark, sample_data, inputs, warehouse
):
    folder = sample_data / "sf0.1"
    inputs.copy(
        folder,
        "known_coordinates",
        "geocode_cache",
        "postal_codes",
        "published_areas",
        "published_schools",
    )
    inputs.add(
        "school_census",
        {
            row["co_entidade"]: row for row in decoding.read_school_records(folder)
        }.values(),
    )
    inputs.add(
        "indicator_sheets",
        (
            {
                "fonte": file["dataset"],
                **{
                    re.sub(r"^(?=\d)", "c", name.lower()): v
                    for name, v in cells.items()
                },
            }
            for file, _, cells in decoding.read_sheet_records(folder)
        ),
    )
    inputs.add(
        "boundaries",
        (
            {**row, "geometria": shape(row["rings"])}
            for row in decoding.read_boundary_records(folder)
        ),
    )

    result = records(education_full_run(spark, str(folder), warehouse))
    assert_same_rows(result, run_reference_sql(inputs, "publish_education_areas"))
    assert {row["outcome"] for row in result} == {"inserted", "updated", "kept"}
    assert warehouse.published("escolas").count() == len(
        run_reference_sql(inputs, "publish_schools")
    )
    assert all(warehouse.report.figures[f"stage/{stage}"] for stage in STAGES)


def test_education_run_reports_failed_stage_and_resumes(
    spark, sample_data, inputs, tmp_path
):
    inputs.copy(sample_data / "sf0.001", "landed_files")
    postal_row = next(
        row
        for row in decoding.read_postal_objects(sample_data / "sf0.001")
        if row["latitude"]
    )
    uninterrupted, resumed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("unbroken", "resumed")
    )
    point = postal_row["latitude"], postal_row["longitude"]
    education_full_run(
        spark, inputs.path, uninterrupted, geocoder=lambda address: point
    )

    with pytest.raises(StageFailedError, match="'tracts'") as exc_info:
        stages = ["school_census", "geocoding", "tracts"]
        education_full_run(
            spark, inputs.path, resumed, stages, geocoder=lambda address: point
        )
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
    assert resumed.report.figures["geocoder"]["lookups"] > 0

    education_full_run(spark, inputs.path, resumed, geocoder=lambda address: None)
    assert resumed.report.figures["geocoder"]["lookups"] == 0
    assert documents(resumed, "escolas", *LEVELS) == documents(
        uninterrupted, "escolas", *LEVELS
    )
    assert resumed.published("setor").count() == 1


def test_education_run_requires_landed_files(spark, inputs, warehouse):
    with pytest.raises(StageFailedError, match="'school_census'"):
        education_full_run(spark, inputs.path, warehouse)


def test_census_run_matches_reference_sql_on_decoded_files(spark, sample_data, inputs):
    folder = sample_data / "sf0.1"
    inputs.copy(folder, "boundaries", "published_areas")
    inputs.add("census_themes", decoding.read_theme_records(folder))
    result = records(run_socioeconomic_report_only(spark, str(folder)))
    assert_same_rows(result, run_reference_sql(inputs, "publish_socioeconomic_areas"))


def test_census_run_by_level_matches_full_run(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.01")
    full, incremental = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "stepwise")
    )
    run_socioeconomic(spark, folder, full)
    run_socioeconomic(spark, folder, incremental, levels=["setor"])
    assert incremental.published("bairro") is None
    run_socioeconomic(spark, folder, incremental)
    assert incremental.report.figures["published/setor"]["written"] == 0
    assert documents(incremental, *LEVELS) == documents(full, *LEVELS)


def test_dwelling_count_is_published_when_enabled(spark, sample_data, warehouse):
    folder = sample_data / "sf0.01"
    run_socioeconomic(spark, str(folder), warehouse, ["municipio"], with_dwellings=True)
    field = "socioeconomico.populacao.totalDomicilios"
    assert dict(
        warehouse.published("municipio").select("cd_area", field).dropna().collect()
    ) == {
        row["cd_area"]: int(row["v0003"])
        for row in decoding.read_theme_records(folder)
        if (row["nivel"], row["tema"]) == ("municipio", "basico")
    }


def test_failed_input_validation_stops_census_run(spark, sample_data, warehouse):
    with pytest.raises(StageFailedError, match="'input_gate'"):
        run_socioeconomic(
            spark,
            str(sample_data / "sf0.001"),
            warehouse,
            region=Region("SUL", ("RS",)),
        )
    assert len([f for f in warehouse.report.findings if f.step == "input_gate"]) == 8
    assert all(warehouse.published(level) is None for level in LEVELS)
