"""Split large text files at record boundaries, allowing for separators inside quotes.

Whether a byte is quoted depends on all preceding bytes, so each byte range is indexed independently
for both initial quote states and reduced to a few statistics. A prefix scan over those statistics
then determines each range's actual state, the record boundaries, and the record count before each.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.operators.lineage import checkpoint, checkpoint_with_metrics
from tractwise.operators.relational import project
from tractwise.sources.byte_ranges import FileRow, open_byte_stream

RANGE_BYTES = 16 << 20

_RANGES_PER_TASK = 8


class StructuralIndex(NamedTuple):
    """The separator offsets, nesting depths and final quote state of text that starts unquoted."""

    ends: np.ndarray
    """The offset just after each unquoted separator."""
    depths: np.ndarray
    """The bracket nesting depth at each of those offsets, relative to the start."""
    depth_change: int
    ends_quoted: bool


class RecordSyntax(NamedTuple):
    """A format whose records end at one of the ``separators`` at bracket nesting ``depth``."""

    separators: bytes
    depth: int
    index: Callable[[bytes], StructuralIndex]


_RANGE_STAT_FIELDS = ("depth_change", "lowest_depth", "separators", "last_end")
_RANGE_STATS_TYPE = pa.struct(
    {"ends_quoted": pa.bool_(), **dict.fromkeys(_RANGE_STAT_FIELDS, pa.int64())}
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "offset": pa.int64(),
        "outcomes": pa.list_(_RANGE_STATS_TYPE),
    }
)
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys(("file_id", "start", "end", "records_before"), pa.int64())
)


def split_into_spans(files: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Return one row per record-aligned file span, with ``start``, ``end`` and ``records_before``.

    A file's last span has a null ``end``. Small files and files with inline content are not split.
    """
    if "location" not in files.columns:
        return files
    range_bytes = RANGE_BYTES
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    large_files_df = files.where(f"size_bytes > {range_bytes}").select(
        "file_id", "location", "size_bytes"
    )
    offsets_expr = f"explode(sequence(0L, size_bytes - 1, {range_bytes}))"
    ranges_df, metrics = checkpoint_with_metrics(
        project(large_files_df, "*", offset=offsets_expr)
    )
    num_partitions = max(parallelism, metrics["rows"] // _RANGES_PER_TASK)
    if not metrics["rows"]:
        return files

    def summarise_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {**row, "outcomes": _scan_byte_range(row, range_bytes, syntax)}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _RANGE_SUMMARY_SCHEMA)

    def compute_file_spans(summaries: pa.Table) -> pa.Table:
        sorted_summaries = summaries.sort_by("offset").to_pylist()
        return pa.Table.from_pylist(
            list(_build_spans(sorted_summaries, syntax.depth)), _SPAN_SCHEMA
        )

    summaries_df = ranges_df.repartition(num_partitions).mapInArrow(
        summarise_ranges, from_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    )
    spans_df = summaries_df.groupBy("file_id").applyInArrow(
        compute_file_spans, from_arrow_schema(_SPAN_SCHEMA)
    )
    return checkpoint(
        files.join(spans_df, "file_id", "left").repartition(num_partitions)
    )


def _scan_byte_range(file: FileRow, size: int, syntax: RecordSyntax) -> list[dict]:
    """Compute a byte range's statistics for both initial states: unquoted, then quoted.

    Both bounds advance to just after the next separator byte, so no escape sequence is split.
    """
    separator_pattern = re.compile(b"[%b]" % syntax.separators)
    stream = open_byte_stream(file)
    start = stream.seek(file["offset"])
    blocks = [stream.read(size)]
    if start:
        if not (start_match := separator_pattern.search(blocks[0])):
            return []
        start, blocks[0] = start + start_match.end(), blocks[0][start_match.end() :]
    while (block := stream.read(1 << 16)) and not (
        end_match := separator_pattern.search(block)
    ):
        blocks.append(block)
    text = b"".join([*blocks, block and block[: end_match.end()]])
    return [
        _compute_range_stats(syntax.index(text), start),
        _compute_range_stats(syntax.index(b'"' + text), start - 1),
    ]


def _compute_range_stats(index: StructuralIndex, start: int) -> dict:
    """Summarise a range. Only the separators at its minimum depth can be record boundaries."""
    min_depth = index.depths.min() if len(index.ends) else 0
    ends = index.ends[index.depths == min_depth]
    stats = index.depth_change, min_depth, len(ends), start + ends.max(initial=0)
    return {
        "ends_quoted": index.ends_quoted,
        **dict(zip(_RANGE_STAT_FIELDS, map(int, stats))),
    }


def _build_spans(summaries: list[dict], record_depth: int) -> Iterator[dict]:
    span = {"file_id": summaries[0]["file_id"], "start": 0, "records_before": 0}
    in_quotes, depth = False, 0
    for stats_by_quote_state in filter(
        None, (summary["outcomes"] for summary in summaries)
    ):
        stats = stats_by_quote_state[in_quotes]
        if stats["separators"] and depth + stats["lowest_depth"] == record_depth:
            yield {**span, "end": stats["last_end"]}
            span["start"] = stats["last_end"]
            span["records_before"] += stats["separators"]
        in_quotes = stats["ends_quoted"]
        depth = depth + stats["depth_change"]
    yield span
