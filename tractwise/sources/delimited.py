"""Read the agencies' CSV dialect: Latin-1, semicolon-delimited, with multiline quoted fields.

Python tasks only split the raw bytes at record boundaries. Spark then splits records into fields
and resolves the requested columns against each file's header. Blank lines are skipped. Empty
fields, missing columns and missing trailing fields are null. Extra fields are ignored, and a
duplicate column name resolves to its first occurrence.
"""

import csv
import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, all_of, array, literal
from tractwise.operators.relational import project
from tractwise.sources.byte_ranges import FileRow, open_byte_stream
from tractwise.sources.spans import StructuralIndex, RecordSyntax

BLOCK_BYTES = 1 << 22
CHUNK_SCHEMA = "header array<string>, records array<binary>"

ColumnPredicates = Mapping[str, Callable[[Sql], Sql]]
"""Maps a column name to a function that builds the filter predicate for its value."""

# A quote only opens a quoted field at the field's start. An unclosed one runs to the end of input.
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^;\r\n]")(?:[^"]++|"")*+("|\Z)')
# Matches a delimiter and its field, capturing the quoted part and the unquoted remainder.
_FIELD_PATTERN = r';(?:"((?:[^"]++|"")*+)"?)?+([^;\r\n]*+)'


def index(text: bytes) -> StructuralIndex:
    """Index the record boundaries: unquoted line breaks that end a non-empty line."""
    data = np.frombuffer(text, np.uint8)
    candidates = np.flatnonzero(data <= ord('"'))
    quotes = candidates[data[candidates] == ord('"')]
    line_breaks = candidates[np.isin(data[candidates], list(b"\r\n"))]
    opening_quotes = quotes[0::2]
    if not np.isin(data[opening_quotes[opening_quotes > 0] - 1], list(b';"\r\n')).all():
        quote_pairs = (
            (match.start(), match.start(1))
            for match in _QUOTED_FIELD_PATTERN.finditer(text)
        )
        quotes = [
            offset for pair in quote_pairs for offset in pair if offset < len(text)
        ]
    line_breaks = line_breaks[np.searchsorted(quotes, line_breaks) % 2 == 0]
    record_ends = line_breaks[np.diff(line_breaks, prepend=-1) > 1] + 1
    return StructuralIndex(
        record_ends, np.zeros_like(record_ends), 0, bool(len(quotes) % 2)
    )


SYNTAX = RecordSyntax(b"\r\n", 0, index)


def split_into_chunks(
    stream: IO[bytes], header: list[str] | None = None, record_no: int = 1
) -> Iterator[dict]:
    """Yield chunks of raw ``records``, each with the lowercase ``header`` and its first ``record_no``.

    Always yields at least one chunk. If ``header`` is omitted, it is read from the first record.
    """
    for text, offsets in _read_blocks(stream):
        if header is None and len(offsets) > 1:
            header = _parse_header(text[: offsets[1]])
            offsets = offsets[1:]
        if header is not None:
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
            records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            records_column = pa.ListArray.from_arrays([0, len(records)], records)
            yield {
                "record_no": [record_no],
                "header": [header],
                "records": records_column,
            }
            record_no += len(records)
    if header is None:
        yield {"record_no": [record_no], "header": [[]], "records": [[]]}


def cut_span(file: FileRow) -> Iterator[dict]:
    """Apply ``split_into_chunks`` to an uncompressed file or a byte range, using the file's header."""
    if not file.get("start"):
        return split_into_chunks(open_byte_stream(file))
    (header,) = next(split_into_chunks(open_byte_stream({**file, "start": 0})))[
        "header"
    ]
    return split_into_chunks(open_byte_stream(file), header, file["records_before"])


def parse_columns(
    chunks_df: DataFrame, wanted: Sequence[str], keep: ColumnPredicates
) -> DataFrame:
    """Parse the ``wanted`` lowercase columns as strings from records that satisfy ``keep``.

    Records are split only as far as needed: first to evaluate the predicates, then up to the last
    requested column.
    """
    positions_expr = f"transform({array(map(literal, wanted))}, name -> int(array_position(header, name)))"
    indexed_df = project(chunks_df, "* EXCEPT (header)", places=positions_expr)
    records_df = _records(project(indexed_df, "*", last_place="array_max(places)"))
    positions = {name: f"places[{i}]" for i, name in enumerate(wanted)}
    condition = all_of(
        predicate(_get_field(_split_fields(positions[name]), positions[name]))
        for name, predicate in keep.items()
    )
    return project(
        project(
            records_df.filter(f"problem IS NOT NULL OR {condition}"),
            "*",
            fields=_split_fields("last_place"),
        ),
        "* EXCEPT (places, last_place, record, fields)",
        **{name: _get_field("fields", positions[name]) for name in wanted},
    )


def parse_cells(chunks_df: DataFrame) -> DataFrame:
    """Parse each record into a ``cells`` map of all its file's columns, keyed by lowercase name."""
    with_names_df = project(
        chunks_df, "*", names="array_remove(array_distinct(header), '')"
    )
    positions_expr = "transform(names, name -> int(array_position(header, name)))"
    records_df = _records(
        project(with_names_df, "* EXCEPT (header)", places=positions_expr)
    )
    return project(
        project(records_df, "*", fields=_split_fields("array_max(places)")),
        "* EXCEPT (names, places, record, fields)",
        cells="IF(fields IS NULL, NULL,"
        f" map_from_arrays(names, transform(places, place -> {_get_field('fields', 'place')})))",
    )


def _read_blocks(stream: IO[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield blocks of bytes with the boundary offsets of their complete records.

    A background thread decompresses the next block while the current one is split and emitted,
    since all downstream tasks wait on both steps. Single-block files don't start the thread.
    """

    def read_block(size: int) -> tuple[bytes, bool]:
        block = stream.read(size)
        return block, bool(block) and bool(stream.peek(1))

    text, has_more = b"", True
    with ThreadPoolExecutor(1) as prefetch_pool:
        get_next_block = partial(read_block, BLOCK_BYTES)
        while has_more:
            block, has_more = get_next_block()
            if has_more:
                get_next_block = prefetch_pool.submit(
                    read_block, max(BLOCK_BYTES, len(text))
                ).result
            text += block
            offsets = np.append(0, index(text).ends)
            if not has_more and text[offsets[-1] :].strip(b"\r\n"):
                offsets = np.append(offsets, len(text))
            if len(offsets) > 1:
                yield text, offsets.astype(np.int32)
            text = text[offsets[-1] :]


def _parse_header(header: bytes) -> list[str]:
    lines = io.StringIO(header.decode("latin-1"), newline="")
    try:
        return [
            name.lower()
            for name in next(filter(None, csv.reader(lines, delimiter=";")))
        ]
    except csv.Error as error:
        raise ValueError("the first record is no header") from error


def _records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per raw ``record``. A ``problem`` row is kept as a single row."""
    exploded_df = chunks_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (serial, record)"
    )
    non_empty_df = exploded_df.filter("record IS NOT NULL OR problem IS NOT NULL")
    return project(
        non_empty_df, "* EXCEPT (record_no, serial)", record_no="record_no + serial"
    )


def _split_fields(count: Sql) -> Sql:
    """Build an array of at least the first ``count`` fields of ``record``, 1-indexed (0 is empty)."""
    delimited = r"concat(';;', trim(LEADING '\r\n' FROM decode(record, 'ISO-8859-1')))"
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all({delimited}, {literal(_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    quote_aware_split = f"""zip_with({quoted_parts}, {unquoted_parts}, (a, b) -> concat(replace(a, '""', '"'), b))"""
    # Delimiters and quotes are single bytes, so the prefix can be extracted before decoding.
    prefix = f"substring_index(string(record), ';', {count})"
    simple_split = rf"split(concat(';', btrim(decode(binary({prefix}), 'ISO-8859-1'), '\r\n')), ';')"
    return f"""IF(contains({prefix}, '"'), {quote_aware_split}, {simple_split})"""


def _get_field(fields: Sql, place: Sql) -> Sql:
    return f"nullif(get({fields}, {place}), '')"
