"""Test incremental deliveries against a full reload of the revised census."""

import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_by_key, records
from tractwise import crosscheck
from tractwise.cli import main
from tractwise.plans.education import refresh
from tractwise.plans.education.publishing import publish_education_areas
from tractwise.plans.education.refresh import (
    apply_delivery,
    incremental_education_refresh,
    landed_delivery,
)
from tractwise.plans.schools.publishing import publish_schools
from tractwise.session import run_together
from tractwise.sources.schemas import SCHEMAS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS

PUBLISHED_TABLES = ("escolas", *LEVELS)


def run_full_load(spark, folder: str, warehouse: Warehouse) -> None:
    jobs = publish_schools, publish_education_areas
    run_together(spark, [partial(job, spark, folder, warehouse) for job in jobs])


def read_documents(warehouse: Warehouse, name: str) -> list[str]:
    documents_df = warehouse.published(name).selectExpr("to_json(struct(*))")
    return sorted(text for (text,) in documents_df.collect())


def test_incremental_deliveries_match_full_load(
    spark, sample_data, inputs, warehouse, tmp_path, monkeypatch
):
    folder = sample_data / "sf0.001"
    tables = Tables(spark, str(folder))
    census = pq.read_table(folder / "school_census.parquet")
    result = collect_by_key(
        incremental_education_refresh(spark, str(folder), warehouse), "nivel", "code"
    )
    assert {"modified", "unchanged"} <= {row["outcome"] for row in result.values()}
    revised_census = {row["co_entidade"]: row for row in census.to_pylist()}
    revised_census |= collect_by_key(landed_delivery(tables, warehouse), "co_entidade")
    full_load_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "whole"))
    )

    # Synthetic second delivery: one school closes, one changes municipality and one is added.
    loaded_ids = sorted(
        code for level, code in result if level == "escola" and code[:2] == "25"
    )
    closed, moved, template = map(revised_census.get, loaded_ids[:3])
    delivery_rows = [
        {**closed, "tp_situacao_funcionamento": "2"},
        {**moved, "co_municipio": "2500001"},
        {**template, "co_entidade": "25999999", "in_internet": "0"},
    ]
    delivery_df = spark.createDataFrame(
        pa.Table.from_pylist(delivery_rows, census.schema)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "_refresh_areas", lambda *_: 1 / 0)
        apply_delivery(delivery_df, tables, warehouse)
    areas_df = apply_delivery(delivery_df, tables, warehouse).areas
    metrics = warehouse.report.figures
    assert metrics["gold/area_index/bairro_setor"]["reused"]
    assert metrics["published/municipio"]["inserted"] == 1
    assert metrics["published/municipio"]["rewritten_parts"] == ["25"]
    assert metrics["gold/education_refresh/setor"]["rows"] <= len(delivery_rows) + 1

    revised_census |= {row["co_entidade"]: row for row in delivery_rows}
    inputs.copy(folder, *(name for name in SCHEMAS if name != "school_census"))
    inputs.add_table(
        "school_census", pa.Table.from_pylist([*revised_census.values()], census.schema)
    )
    run_full_load(spark, inputs.path, full_load_warehouse)
    for name in PUBLISHED_TABLES:
        assert read_documents(warehouse, name) == read_documents(
            full_load_warehouse, name
        )

    statement = crosscheck.build_statement("refreshed_documents")
    expected = connect_duckdb(inputs.path).sql(statement).to_arrow_table()
    measures = ("totalEscolas", "pctComInternet", "mediaIdebAnosIniciais")
    measures_df = areas_df.select(
        "nivel", "cd_area", *(f"educacao.{name}" for name in measures)
    )
    actual = collect_by_key(measures_df.toDF(*expected.column_names), "nivel", "code")
    expected_rows = expected.to_pylist()
    assert_same_rows(
        [actual[row["nivel"], row["code"]] for row in expected_rows], expected_rows
    )

    for noop_df in (delivery_df, delivery_df.limit(0)):
        outcomes_df = (
            apply_delivery(noop_df, tables, warehouse)
            .schools.select("outcome")
            .distinct()
        )
        assert {row["outcome"] for row in records(outcomes_df)} <= {"kept", "unchanged"}
        for name in PUBLISHED_TABLES:
            counts = metrics[f"published/{name}"]
            assert (
                counts["inserted"],
                counts["modified"],
                counts["rewritten_parts"],
            ) == (0, 0, [])


def test_deliver_command_rejects_uninitialized_warehouse(
    sample_data, warehouse, capsys
):
    path_args = ["--data", str(sample_data / "sf0.001"), "--warehouse", warehouse.root]
    assert main(["deliver", *path_args, "--after-file", "3"]) == 1
    assert "members is missing" in capsys.readouterr().out
