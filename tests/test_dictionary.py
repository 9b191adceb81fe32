"""Tests for the census variable dictionary ingest and audit, using synthetic files."""

from tests.files import workbook, make_zip
from tractwise.plans.ingest.dictionary import (
    DICTIONARY_TABLE,
    DEFAULT_SHEET_NAME,
    variable_dictionary_ingest,
)
from tractwise.plans.quality.variables import census_variable_audit

DICTIONARY_WORKBOOK = workbook(
    {
        "Dicionário PCT": {1: ["Variável"], 2: ["V9"]},
        DEFAULT_SHEET_NAME: {
            1: ["Descrição", "Variável", None, "Variável", "Tipo"],
            2: ["Homes", " v01 ", "unnamed", "repeated", "--"],
            3: ["", None],
            5: ["People", "V001"],
            6: ["A note"],
        },
    }
)


def add_workbooks(inputs, content_by_path: dict[str, bytes]) -> None:
    rows = [
        {"file_path": path, "content": content}
        for path, content in content_by_path.items()
    ]
    inputs.add("dictionary_workbooks", rows)


def test_ingest_reads_only_named_sheet_and_reuses_output(spark, inputs, warehouse):
    add_workbooks(
        inputs,
        {
            "a": DICTIONARY_WORKBOOK,
            "b": workbook({"Other": {1: ["Variável"], 2: ["V7"]}}),
        },
    )
    for reused in (False, True):
        assert sorted(
            variable_dictionary_ingest(spark, inputs.path, warehouse).collect()
        ) == [
            (1, 2, "--", None, " v01 ", "Homes", 5),
            (1, 5, None, None, "V001", "People", 2),
            (1, 6, None, None, None, "A note", 1),
        ]
        assert warehouse.report.figures[DICTIONARY_TABLE] == {
            "rows": 3,
            "reused": reused,
        }
    assert warehouse.read("rejected/variable_dictionary").first().file_path == "b"
    other_sheet_df = variable_dictionary_ingest(
        spark, inputs.path, warehouse, "Dicionário PCT"
    )
    assert [row.variavel for row in other_sheet_df.collect()] == ["V9"]


def test_audit_compares_delivered_variables_with_latest_entries(spark, inputs):
    revised_workbook = workbook({DEFAULT_SHEET_NAME: {1: ["Variável"], 2: ["V001"]}})
    add_workbooks(inputs, {"a": DICTIONARY_WORKBOOK, "b": revised_workbook})
    files = {
        "x": "CD_SETOR;V01;v02\n251;2,5; X \n251;x;\n351;99;1\n",
        "y": "setor;v01\n252;-1\n",
    }
    metadata = {"kind": "census_theme", "nivel": "setor", "dataset": "basico"}
    inputs.add(
        "landed_files",
        [
            {**metadata, "file_path": p, "content": make_zip({"t.csv": files[p]})}
            for p in files
        ],
    )
    rows = sorted(census_variable_audit(spark, inputs.path).collect())
    assert [row.status for row in rows[:4]] == ["undelivered"] * 4
    assert rows[4:] == [
        ("setor", "V001", None, "undelivered", 0, 0, 0, 0, None, None),
        ("setor", "V01", "Homes", "documented", 2, 2, 0, 1, -1.0, 2.5),
        ("setor", "V02", None, "undocumented", 1, 0, 1, 1, None, None),
    ]
