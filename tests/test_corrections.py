"""Tests for census corrections against hand-computed results and a full load of corrected data."""

import json
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests.geometry import box, shape
from tests.support import (
    InputFolder,
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    records,
)
from tractwise import crosscheck
from tractwise.cli import main
from tractwise.plans.socioeconomic.publishing import publish_socioeconomic_areas
from tractwise.plans.socioeconomic.refresh import (
    CHANGES_TABLE,
    CORRECTIONS_TABLE,
    apply_corrections,
    compute_census_revision_impact,
    incremental_socioeconomic_refresh,
    landed_corrections,
)
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS


def make_tract_row(area_code: str | None, theme: str, **variables: str) -> dict:
    return {"nivel": "setor", "cd_area": area_code, "tema": theme, **variables}


def read_documents(warehouse: Warehouse) -> list[dict]:
    json_rows = warehouse.published("setor").selectExpr("to_json(struct(*))").collect()
    return sorted(
        (json.loads(text) for (text,) in json_rows), key=lambda doc: doc["cd_area"]
    )


def list_partition_files(warehouse: Warehouse, state: str) -> set[Path]:
    return set(Path(warehouse.path(f"published/setor/part={state}")).rglob("*.parquet"))


def test_cumulative_corrections_match_full_load(spark, inputs, warehouse, tmp_path):
    housing_theme = "caracteristicas_domicilio2"
    inputs.add(
        "census_themes",
        [
            make_tract_row("25A", "basico", v0001="100", v0003="40"),
            make_tract_row("25A", housing_theme, v00111="10"),
            make_tract_row("25B", "basico", v0001="7"),
            make_tract_row("26A", "basico", v0001="50"),
        ],
    )
    boundary = {"nivel": "setor", "uf": "PB", "geometria": shape([box(0, 0, 1, 1)])}
    inputs.add("boundaries", [{**boundary, "cd_area": code} for code in ("25A", "25C")])
    first_batch = [
        make_tract_row("25A", housing_theme, v00111="1"),
        make_tract_row("25A", housing_theme, v00111="20"),
        make_tract_row("25C", "basico", v0001="9"),
        make_tract_row("35A", "basico", v0001="1"),
        make_tract_row("25D", "unknown", v0001="1"),
        make_tract_row(None, "basico", v0001="1"),
    ]
    second_batch = [make_tract_row("25A", "basico", v0001="X", v0003="80")]
    tables = Tables(spark, inputs.path)
    metrics = warehouse.report.figures

    def apply_batch(name: str, rows: list[dict], **limits: int) -> dict[str, str]:
        folder = InputFolder(tmp_path / name)
        folder.add("census_themes", rows)
        corrections_df = Tables(spark, folder.path).read("census_themes")
        documents_df = apply_corrections(corrections_df, tables, warehouse, **limits)
        return dict(documents_df.select("cd_area", "outcome").collect())

    def read_changes() -> list[tuple]:
        return sorted(warehouse.read(CHANGES_TABLE).drop("nivel", "uf").collect())

    publish_socioeconomic_areas(spark, inputs.path, warehouse)
    other_state_files = list_partition_files(warehouse, "26")
    outcomes = apply_batch("first", first_batch)
    assert outcomes == {
        "25A": "modified",
        "25B": "kept",
        "25C": "inserted",
        "26A": "kept",
    }
    assert read_changes() == [
        ("25A", "pct_agua_rede_geral", 25.0, 50.0, "revised"),
        ("25C", "total_populacao", None, 9.0, "gained"),
    ]

    documents_before = read_documents(warehouse)
    with pytest.raises(ValueError, match="1 figures into null"):
        apply_batch("refused", second_batch, max_lost_figures=0)
    assert read_documents(warehouse) == documents_before

    assert apply_batch("second", second_batch, max_lost_figures=1)["25A"] == "modified"
    assert read_changes() == [
        ("25A", "pct_agua_rede_geral", 50.0, 25.0, "revised"),
        ("25A", "total_populacao", 100.0, None, "lost"),
    ]
    assert metrics["published/setor"]["rewritten_parts"] == ["25"]
    assert metrics[f"published/{CORRECTIONS_TABLE}"]["rows"] == 3
    assert (
        other_state_files and list_partition_files(warehouse, "26") == other_state_files
    )

    assert apply_batch("again", second_batch)["25A"] == "unchanged"
    assert metrics["published/setor"]["rewritten_parts"] == []
    assert set(apply_batch("none", []).values()) == {"kept"}

    inputs.add("census_themes", [*first_batch, *second_batch])
    full_load_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    publish_socioeconomic_areas(spark, inputs.path, full_load_warehouse)
    assert read_documents(warehouse) == read_documents(full_load_warehouse)


def test_landed_corrections_match_reference_sql(spark, sample_data, inputs, warehouse):
    folder = sample_data / "sf0.01"
    load_corrections = partial(
        landed_corrections, Tables(spark, str(folder)), warehouse
    )
    corrections, impact, documents = run_together(
        spark,
        [
            lambda: load_corrections().orderBy("row_no").toArrow(),
            lambda: records(compute_census_revision_impact(spark, str(folder))),
            lambda: collect_by_key(
                incremental_socioeconomic_refresh(spark, str(folder)),
                "nivel",
                "cd_area",
            ),
        ],
    )
    inputs.copy(folder, "census_themes", "boundaries", "published_areas")
    later_row_numbers = pa.array(
        range(1 << 40, (1 << 40) + len(corrections)), pa.int64()
    )
    inputs.add_table(
        "census_themes", corrections.set_column(0, "row_no", later_row_numbers)
    )
    previous_values = (
        connect_duckdb(folder)
        .sql(crosscheck.build_statement("indicator_values"))
        .to_arrow_table()
    )
    corrected_conn = connect_duckdb(inputs.path).register(
        "previous_values", previous_values
    )

    def run_reference_sql(name: str) -> list[dict]:
        return (
            corrected_conn.sql(crosscheck.build_statement(name))
            .to_arrow_table()
            .to_pylist()
        )

    assert_same_rows(impact, run_reference_sql("changed_figures"))
    columns = (
        "nivel",
        "cd_area",
        "populacao_total",
        "pct_agua_rede_geral",
        "total_escolas",
    )
    actual_and_expected = documents.values(), run_reference_sql(
        "publish_socioeconomic_areas"
    )
    assert_same_rows(
        *(
            [{name: row[name] for name in columns} for row in rows]
            for rows in actual_and_expected
        )
    )
    assert {row["nivel"] for row in impact} == set(LEVELS)
    assert "unchanged" not in {
        documents[row["nivel"], row["cd_area"]]["outcome"] for row in impact
    }


def test_correct_command_fails_without_prior_full_load(sample_data, warehouse, capsys):
    path_args = ["--data", str(sample_data / "sf0.001"), "--warehouse", warehouse.root]
    assert (
        main(["correct", *path_args, "--after-file", "3", "--max-lost-figures", "0"])
        == 1
    )
    assert "corrections need a whole load first" in capsys.readouterr().out
