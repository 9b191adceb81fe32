"""Test chunked and byte-range file reads against the standard library, using synthetic data."""

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from tests.files import workbook, make_zip
from tests.support import make_df, records
from tests.test_damaged_files import corrupt_bytes
from tractwise.sources import delimited, json_arrays, sheets, spans, workbooks
from tractwise.sources.scans import scan_csv_columns, scan_csv_folder, scan_json_objects

SELECTED_COLUMNS = ["b", "c", "a"]


def make_files_df(spark, contents: list[bytes], folder=None, suffix: str = ""):
    """Build a files DataFrame with inline contents, or with paths to files written to `folder`."""
    base_schema = "file_id long, file_path string, kind string, nivel string, dataset string, uf string"
    rows = [
        (n, f"{n:05}{suffix}", None, None, None, None)
        for n in range(1, len(contents) + 1)
    ]
    if folder is None:
        return make_df(
            spark,
            f"{base_schema}, content binary",
            [(*r, c) for r, c in zip(rows, contents)],
        )
    paths = [folder / name for _, name, *_ in rows]
    rows_with_paths = [
        (*r, str(path), path.write_bytes(c))
        for r, path, c in zip(rows, paths, contents)
    ]
    return make_df(
        spark, f"{base_schema}, location string, size_bytes long", rows_with_paths
    )


def group_rows_by_file(scanned_df, *columns: str) -> dict[int, list[tuple]]:
    rows_by_file = defaultdict(list)
    for row in records(scanned_df.orderBy("file_id", "record_no")):
        rows_by_file[row["file_id"]].append(
            row["problem"] or (row["record_no"], *map(row.get, columns))
        )
    return rows_by_file


def make_edge_case_texts(count: int, lines: int) -> list[str]:
    rng = random.Random(count)

    def make_line() -> str:
        return rng.choice(["x;", ""]) + "".join(
            rng.choices('aç;"" \r\n', k=rng.randint(0, 7))
        )

    return [
        "\nA;b\r\n" + "\n".join(make_line() for _ in range(n % lines))
        for n in range(count)
    ]


def read_plainly(text: str) -> list[tuple]:
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    return [
        (n, [*row, ""][1] or None, None, row[0] or None)
        for n, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_csv_parsing_matches_standard_library(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(delimited, "BLOCK_BYTES", block_bytes)
    texts = make_edge_case_texts(1_500, lines=4)
    files_df = make_files_df(spark, [make_zip({"a.csv": text}) for text in texts])
    actual = group_rows_by_file(
        scan_csv_columns(files_df, "", SELECTED_COLUMNS, {}), *SELECTED_COLUMNS
    )
    assert [actual[n] for n in range(1, len(texts) + 1)] == list(
        map(read_plainly, texts)
    )


def test_late_ragged_record_in_large_zip_member_does_not_drop_or_duplicate_rows(spark):
    lines = [f'{number};"{"x" * 200}\n"' for number in range(50_000)]
    lines[45_000] = "45000"
    files_df = make_files_df(
        spark, [make_zip({"a.csv": "\n".join(["n;text", *lines])})]
    )
    actual = group_rows_by_file(scan_csv_columns(files_df, "", ["n"], {}), "n")
    assert actual == {1: [(number + 1, str(number)) for number in range(50_000)]}


def test_uncompressed_csv_splits_on_record_boundaries_despite_quotes(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spans, "RANGE_BYTES", 13)
    texts = make_edge_case_texts(60, lines=40)
    folder = tmp_path / "with space"
    folder.mkdir()
    files_df = make_files_df(spark, [text.encode("latin-1") for text in texts], folder)
    assert spans.split_into_spans(files_df, delimited.SYNTAX).count() > 4 * len(texts)
    actual = group_rows_by_file(
        scan_csv_folder(spark, str(folder), "*", SELECTED_COLUMNS, {}),
        *SELECTED_COLUMNS,
    )
    assert [actual[n] for n in range(1, len(texts) + 1)] == list(
        map(read_plainly, texts)
    )


def reference_load(content: bytes) -> list:
    try:
        elements = json.loads(content.decode(), parse_constant=int)
    except ValueError:
        elements = None
    if not isinstance(elements, list):
        return ["unreadable" if content else "empty"]
    objects = [element if isinstance(element, dict) else {} for element in elements]
    return [(n, element.get("text")) for n, element in enumerate(objects, 1)]


@pytest.mark.parametrize("where_they_lie", [False, True])
def test_json_array_parsing_and_rejection_match_standard_library(
    spark, monkeypatch, tmp_path, where_they_lie
):
    monkeypatch.setattr(json_arrays, "BLOCK_BYTES", 40)
    monkeypatch.setattr(spans, "RANGE_BYTES", 50)
    rng = random.Random(2)

    def make_element() -> object:
        text = "".join(rng.choices('ã,"\\[]{} ', k=rng.randint(0, 6)))
        record = {
            "text": text,
            "size": rng.choice([1.5, text]),
            "more": [{"a": [1, text]}, []],
        }
        return rng.choice([record, record, record, text, None, [1, 2]])

    arrays = [[make_element() for _ in range(n % 7)] for n in range(60)]
    texts = [
        json.dumps(a, ensure_ascii=False, indent=rng.choice([None, 0])) for a in arrays
    ]
    valid_contents = list(map(str.encode, texts))
    edge_cases = [
        b"[1,]",
        b"[,]",
        b" [ ] ",
        b"[NaN]",
        b"[{} {}]",
        b'[1}, {"a": 1]',
        b"[01]",
        b'["\t"]',
    ]
    contents = (
        valid_contents
        + edge_cases
        + [corrupt_bytes(content, rng) for content in valid_contents * 5]
    )
    files_df = make_files_df(spark, contents, tmp_path if where_they_lie else None)
    actual = group_rows_by_file(
        scan_json_objects(files_df, "text string, size double"), "text"
    )
    for file_id, content in enumerate(contents, 1):
        assert actual[file_id] == reference_load(content), content


def test_shared_strings_of_large_zipped_workbook_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(workbooks, "FRAGMENT_BYTES", 5_000)
    monkeypatch.setattr(workbooks, "_NESTED_BYTES", 0)
    joined_dfs = []
    original_join = sheets._with_strings
    monkeypatch.setattr(
        sheets,
        "_with_strings",
        lambda df: joined_dfs.append(original_join(df)) or joined_dfs[0],
    )
    rows = {n: [f"a{n}", f"b{n}"] for n in range(1, 2_000)}
    files_df = make_files_df(spark, [make_zip({"inner.xlsx": workbook({"S": rows})})])
    actual = group_rows_by_file(
        sheets.scan_sheets(files_df, lambda dataset: 1), "cells"
    )
    assert actual == {
        1: [(n, [("a1", a), ("b1", b)]) for n, (a, b) in rows.items() if n > 1]
    }
    assert joined_dfs[0].selectExpr("max(size(strings))").first()[0] < len(rows) / 10
