"""Scan the Excel workbooks listed in a DataFrame of files. See ``landing``.

A workbook stores most of its text in a shared string table, which cells reference by index. That
table is chunked and parsed like a sheet, loaded into a DataFrame, and joined to the distinct
references of each sheet fragment. A task therefore holds only the strings used by its own rows,
and a string repeated down a whole column costs just one row per fragment.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.functions.parsing import NOT_OFFERED
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import aggregate, disable_broadcast, project
from tractwise.sources.byte_ranges import FileRow, open_byte_stream
from tractwise.sources.landing import (
    Columns,
    sort_by_level_and_dataset,
    cut,
    parse_chunks,
    stage_parsed_records,
)
from tractwise.sources.workbooks import (
    XmlFragment,
    open_workbook,
    iter_sheet_fragments,
    iter_shared_string_fragments,
)

# A chunk with a null header contains shared strings.
_CHUNK_SCHEMA = "xml binary, before bigint, header string, string_numbers array<bigint>"
_CHUNK_KEY = ["file_id", "record_no"]

_Row = dict[int, str | None]


def scan_sheets(
    files: DataFrame,
    get_header_row: Callable[[str | None], int],
    sheet_name: str | None = None,
) -> DataFrame:
    """Read the rows below the header of standalone or zipped workbooks into ``cells`` maps.

    ``get_header_row`` returns the header row number for a file's dataset. ``record_no`` is the row
    number in the sheet. Every header is a key of ``cells``; missing cells and dashes become null.
    """

    def build_records(header: _Row, rows: dict[int, _Row]) -> Columns:
        positions = _get_header_positions(
            header, lambda name: _nullify_not_offered(name) is not None
        )
        columns = [
            pa.array(
                [_nullify_not_offered(cells.get(position)) for cells in rows.values()],
                pa.string(),
            )
            for position in positions.values()
        ]
        return {
            "record_no": list(rows),
            "cells": _build_cell_maps(list(positions), columns, len(rows)),
        }

    return _scan_workbooks(
        files, get_header_row, sheet_name, build_records, all_bare=False
    )


def scan_raw_sheet(files: DataFrame, sheet_name: str) -> DataFrame:
    """Read the non-empty ``cells`` of each row after the first in one sheet of standalone workbooks.

    Cells are keyed by header, or by ``column_<number>`` if the header is missing or duplicates an
    earlier one. ``record_no`` is the row number in the sheet.
    """

    def build_records(header: _Row, rows: dict[int, _Row]) -> Columns:
        names = {
            position: name
            for name, position in _get_header_positions(header, bool).items()
        }
        non_empty_rows = {
            row_no: [
                (names.get(position, f"column_{position}"), text)
                for position, text in cells.items()
                if text
            ]
            for row_no, cells in rows.items()
            if any(cells.values())
        }
        return {
            "record_no": list(non_empty_rows),
            "cells": list(non_empty_rows.values()),
        }

    return _scan_workbooks(
        files, lambda dataset: 1, sheet_name, build_records, all_bare=True
    )


def _scan_workbooks(
    files: DataFrame,
    get_header_row: Callable[[str | None], int],
    sheet_name: str | None,
    shape: Callable[[_Row, dict[int, _Row]], Columns],
    all_bare: bool,
) -> DataFrame:
    def split_file(file: FileRow) -> Iterator[Columns]:
        workbook = open_workbook(
            ".xlsx" if all_bare else file["file_path"], open_byte_stream(file)
        )
        chunk_ids, header = count(), {}

        def build_chunk(fragment: XmlFragment, **extra_fields: object) -> Columns:
            fields = {
                "record_no": next(chunk_ids),
                **fragment._asdict(),
                **extra_fields,
            }
            return {name: [value] for name, value in fields.items()}

        for fragment in iter_sheet_fragments(workbook, sheet_name):
            header = fragment.row(get_header_row(file["dataset"])) | header
            string_indices = fragment.string_numbers() | {
                n for n in header.values() if isinstance(n, int)
            }
            yield build_chunk(
                fragment,
                header=json.dumps([*header.items()]),
                string_numbers=[*string_indices],
            )
        yield from map(build_chunk, iter_shared_string_fragments(workbook))

    def parse_chunk(chunk: FileRow) -> Columns:
        strings = dict(chunk["strings"] or ())
        header_row_no = get_header_row(chunk["dataset"])

        def resolve_strings(cells: dict) -> _Row:
            return {
                position: strings[cell] if type(cell) is int else cell
                for position, cell in cells.items()
            }

        rows = XmlFragment(chunk["xml"], chunk["before"]).rows()
        data_rows = {
            row_no: resolve_strings(cells)
            for row_no, cells in rows
            if row_no > header_row_no
        }
        return shape(resolve_strings(dict(json.loads(chunk["header"]))), data_rows)

    chunks_df = _with_strings(checkpoint(cut(files, _CHUNK_SCHEMA, split_file)))
    return stage_parsed_records(
        parse_chunks(
            sort_by_level_and_dataset(chunks_df),
            "cells map<string, string>",
            parse_chunk,
        )
    )


def _with_strings(pieces: DataFrame) -> DataFrame:
    """Join each sheet chunk to the shared ``strings`` it references, omitting unreadable ones."""

    def parse_chunk(chunk: FileRow) -> Columns:
        strings = XmlFragment(chunk["xml"], chunk["before"]).strings()
        return {"record_no": list(strings), "text": list(strings.values())}

    is_string_chunk = "xml IS NOT NULL AND header IS NULL"
    parsed_df = parse_chunks(pieces.filter(is_string_chunk), "text string", parse_chunk)
    strings_df = project(parsed_df, "file_id", "text", string_no="record_no")
    sheet_chunks_df = pieces.filter(f"NOT ({is_string_chunk})")
    references_df = project(
        sheet_chunks_df, *_CHUNK_KEY, string_no="explode(string_numbers)"
    )
    num_partitions = pieces.rdd.getNumPartitions() or 1
    matched_df = references_df.join(
        disable_broadcast(strings_df), ["file_id", "string_no"]
    )
    string_map_expr = "map_from_entries(collect_list(struct(string_no, text)))"
    chunk_strings_df = aggregate(
        matched_df.repartition(num_partitions, *_CHUNK_KEY),
        _CHUNK_KEY,
        strings=string_map_expr,
    )
    repartitioned_df = sheet_chunks_df.drop("string_numbers").repartition(
        num_partitions, *_CHUNK_KEY
    )
    return repartitioned_df.join(
        disable_broadcast(chunk_strings_df), _CHUNK_KEY, "left"
    )


def _get_header_positions(
    header: _Row, is_valid_name: Callable[[str | None], bool]
) -> dict[str, int]:
    positions = {}
    for position, name in sorted(header.items()):
        if is_valid_name(name):
            positions.setdefault(name, position)
    return positions


def _build_cell_maps(
    names: Sequence[str], columns: Sequence[pa.Array], rows: int
) -> pa.MapArray:
    """Convert equal-length string columns into one map of column name to value per row."""
    num_columns = len(names)
    row_major_indices = (
        np.arange(rows * num_columns).reshape(num_columns, rows).T.ravel()
    )
    return pa.MapArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * num_columns,
        pa.array(names, pa.string()).take(np.tile(np.arange(num_columns), rows)),
        pa.concat_arrays([pa.array([], pa.string()), *columns]).take(row_major_indices),
    )


def _nullify_not_offered(text: str | None) -> str | None:
    return None if text == NOT_OFFERED else text
