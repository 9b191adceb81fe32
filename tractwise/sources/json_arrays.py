"""Read files that each contain a single JSON array.

Python tasks only split the raw bytes at element boundaries, using an index of quotes and brackets.
Spark then parses each element, which also detects files that are not strictly valid JSON.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, literal
from tractwise.operators.relational import project
from tractwise.sources.archives import UnusableFileError
from tractwise.sources.byte_ranges import FileRow, open_byte_stream
from tractwise.sources.spans import StructuralIndex, RecordSyntax

BLOCK_BYTES = 1 << 21
PIECE_COLUMNS = "items array<binary>"

_WHITESPACE = b" \t\r\n"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'rejected')"
)


def index(text: bytes) -> StructuralIndex:
    """Index the commas outside string literals."""
    offsets, tokens, depths, ends_in_string = _find_structural_tokens(text)
    is_comma = tokens == ord(",")
    return StructuralIndex(
        offsets[is_comma] + 1, depths[is_comma], depths[-1:].sum(), ends_in_string
    )


SYNTAX = RecordSyntax(b",", 1, index)


def cut_elements(file: FileRow) -> Iterator[dict]:
    """Split a file or byte range into chunks of unparsed ``items``, each with its first ``record_no``."""
    stream = open_byte_stream(file)
    record_no = (file.get("records_before") or 0) + 1
    text, in_array = b"", bool(file.get("start"))
    while block := stream.read(max(BLOCK_BYTES, len(text))):
        text += block
        if not in_array and (text := text.lstrip(_WHITESPACE)):
            _require_array(text.startswith(b"["))
            text, in_array = text[1:], True
        items, text = _split_complete_elements(text)
        if items:
            yield {"record_no": [record_no], "items": [items]}
            record_no += len(items)
    if file.get("end") is None:
        text = text.rstrip(_WHITESPACE)
        _require_array(text.endswith(b"]"))
        if record_no > 1 or text[:-1].strip(_WHITESPACE):
            items, remainder = _split_complete_elements(text[:-1] + b",")
            _require_array(not remainder)
            yield {"record_no": [record_no], "items": [items]}


def parse_elements(chunks_df: DataFrame, schema: str) -> DataFrame:
    """Parse chunks into one row per array element.

    Missing or mistyped fields are null. Malformed elements get a ``problem``.
    """

    def parse_item_as(item_type: str) -> Sql:
        wrapper_schema = literal(f"item {item_type}, rejected string")
        return f"""from_json(concat('{{"item":', item, '}}'), {wrapper_schema}, {_STRICT_JSON_OPTIONS})"""

    items_df = chunks_df.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (place, raw)"
    )
    items_df = project(items_df, "* EXCEPT (raw)", item="string(raw)")
    # Re-parse only the elements that don't match the schema, to check whether they are valid JSON.
    is_valid_json = (
        f"typed.rejected IS NULL OR {parse_item_as('string')}.rejected IS NULL"
    )
    return project(
        project(items_df, "*", typed=parse_item_as(f"struct<{schema}>")),
        "* EXCEPT (problem, is_part, record_no, place, item, typed)",
        "typed.item.*",
        record_no="record_no + place",
        is_part="is_part OR problem IS NULL",
        problem=f"nvl(problem, IF(is_valid_utf8(item) AND ({is_valid_json}), NULL, 'unreadable'))",
    )


def _find_structural_tokens(
    text: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Find the brackets and commas outside string literals.

    Returns their offsets, their byte values, the nesting depth after each, and whether ``text``
    ends inside a string.
    """
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[data])
    is_quote = data[offsets] == ord('"')
    offsets = offsets[~is_quote & (np.cumsum(is_quote) % 2 == 0)]
    tokens = data[offsets]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    return offsets, tokens, np.cumsum(depth_deltas), bool(is_quote.sum() % 2)


def _split_complete_elements(text: bytes) -> tuple[list[bytes], bytes]:
    """Split text from inside the array into comma-terminated elements and the remaining bytes."""
    offsets, tokens, depths, _ = _find_structural_tokens(text)
    boundaries = [0, *(offsets[(tokens == ord(",")) & (depths == 0)] + 1).tolist()]
    if len(closing_offsets := offsets[depths < 0]):
        _require_array(text[closing_offsets[0] :].rstrip(_WHITESPACE) == b"]")
    return [text[start : end - 1] for start, end in pairwise(boundaries)], text[
        boundaries[-1] :
    ]


def _require_array(is_array: bool) -> None:
    if not is_array:
        raise UnusableFileError("unreadable")
