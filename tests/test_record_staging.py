"""Test that ingest writes tables from staged records without repeating work per table."""

import io

import pytest
from pyspark.sql import DataFrame

from tests.files import make_csv, workbook, make_zip
from tests.support import make_df, records, settings
from tractwise.plans.ingest.census_themes import scan_themes
from tractwise.plans.ingest.indicator_sheets import to_indicator_sheets_schema
from tractwise.sources import delimited, landing
from tractwise.sources.schemas import SCHEMAS, SHEET_COLUMNS
from tractwise.sources.sheets import scan_sheets

CODES = range(1_000)
SCANS = {
    "themes": (
        scan_themes,
        make_zip({"a.csv": make_csv([{"cd_mun": str(n)} for n in CODES])}),
    ),
    "sheets": (
        lambda files: scan_sheets(files, lambda dataset: 1),
        workbook({"S": {1: ["CO_ENTIDADE"]} | {n + 2: [n] for n in CODES}}),
    ),
}


def count_kept_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    kept_count = len(df.collect())
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return kept_count, scan_node.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("kind", SCANS)
def test_dataset_filter_skips_records_of_other_datasets(spark, monkeypatch, kind):
    monkeypatch.setattr(landing, "_tasks", lambda files: 1)
    scan, content = SCANS[kind]
    files = [
        (n, f"{n}.xlsx", kind, "setor", f"set{n % 6}", None, content) for n in range(18)
    ]
    scanned_df = scan(make_df(spark, SCHEMAS["landed_files"], files))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        kept_count, scanned_count = count_kept_and_scanned_rows(
            scanned_df.filter("dataset = 'set3'")
        )
    assert kept_count == 3 * len(CODES) and scanned_count <= 2 * kept_count


def test_single_block_file_is_read_without_worker_thread(monkeypatch):
    monkeypatch.setattr(delimited.ThreadPoolExecutor, "submit", None)
    (chunk,) = delimited.split_into_chunks(io.BufferedReader(io.BytesIO(b"A;B\n1;2\n")))
    assert chunk["header"] == [["a", "b"]] and chunk["records"].to_pylist() == [
        [b"1;2\n"]
    ]


def test_sheet_column_lookup_falls_back_from_uppercase_to_lowercase(spark):
    cells = {
        "sg_uf": "PB",
        "UNKNOWN": "1",
        "complex": "lower",
        "COMPLEX": 'Nível "3"\n',
    }
    cells |= {
        "1_CAT_MED": None,
        "1_cat_med": "07.50",
        "Med_Cat_0": "mixed",
        "MED_CAT_1": "",
    }
    base_schema = "file_id long, record_no long, dataset string, co_entidade string"
    df = make_df(
        spark, f"{base_schema}, cells map<string, string>", [(1, 2, "icg", "25", cells)]
    )
    expected = {
        "co_entidade": "25",
        "row_no": {"file_id": 1, "record_no": 2},
        "fonte": "icg",
    }
    expected |= {
        "sg_uf": "PB",
        "complex": 'Nível "3"\n',
        "c1_cat_med": "07.50",
        "med_cat_1": "",
    }
    assert records(to_indicator_sheets_schema(df)) == [
        dict.fromkeys(SHEET_COLUMNS) | expected
    ]
