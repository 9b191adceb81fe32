"""Read WARC archives into logical records, reassembling segments across files.

Files are streamed, one task each. Segments are grouped by origin id, sorted by segment number and
validated against the total length declared by the last segment; unsegmented records need no
shuffle. HTTP transfer encoding is then decoded and the payload is verified against its digest.
A record too large for a row goes through the same steps as a stream of chunks.

Invalid records are never dropped: they have a ``problem`` and no payload. A corrupt file yields
its records up to the corruption, plus one error row with the file path. Duplicate segments are
counted once. A folder without archives yields an empty result.
"""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.functions.sql import struct_of_columns
from tractwise.llm import files
from tractwise.llm.joins import salted_join, materialize_join_side
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.llm.warc_format import (
    WarcFormatError,
    BlockExtent,
    parse_http_message,
    stream_http_message,
    iter_exact_bytes,
    parse_records,
    parse_int64,
)
from tractwise.operators.relational import aggregate, project

MAX_RECORD_BYTES = 128 << 20
MAX_SEGMENTS = 1 << 20

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
}
_NUMERIC_FIELDS = {
    "page_id": "page-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_TEXT_FIELDS, "problem"], pa.string())
    | dict.fromkeys(_NUMERIC_FIELDS, pa.int64())
    | {"block": pa.binary()}
    | {
        "extent": pa.struct(
            {"start": pa.int64(), "size": pa.int64(), "sha1": pa.binary()}
        )
    }
)
_HEADER_COLUMNS = [
    "file",
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to_id",
]
_FIRST_SEGMENT_COLUMNS = [*_HEADER_COLUMNS, "stated_digest", "content_type"]
_CONTENT_SCHEMA = pa.schema(
    {
        "content_type": pa.string(),
        "content_encoding": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_CONTENT_SCHEMA_DDL = from_arrow_schema(_CONTENT_SCHEMA).simpleString()
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def read_records(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per logical record in the ``.warc`` and ``.warc.gz`` files under a folder.

    Each row has the header fields, ``n_segments``, and the ``payload`` with its length and base32
    SHA-1. A record over ``max_record_bytes`` or ``MAX_SEGMENTS`` does not fit in a row: it has the
    length and digest of the full payload, but a null ``payload``. Revisits have none of the three.
    """
    archive_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def scan_records(segmented: bool) -> DataFrame:
        scan = partial(_scan_archives, segmented=segmented, max_bytes=max_record_bytes)
        return archive_files.select("path").mapInArrow(
            scan, from_arrow_schema(_RAW_RECORD_SCHEMA)
        )

    unsegmented = project(
        scan_records(segmented=False),
        *_FIRST_SEGMENT_COLUMNS,
        "problem",
        "extent",
        n_segments="1L",
        blocks="array(block)",
    )
    reassembled = reassemble_segments(scan_records(segmented=True), max_record_bytes)
    records = unsegmented.unionByName(reassembled, allowMissingColumns=True)
    header_schema = records.select(*_HEADER_COLUMNS, "n_segments").schema
    return records.mapInArrow(
        partial(_decode_batches, max_bytes=max_record_bytes),
        f"{header_schema.toDDL()}, {from_arrow_schema(_CONTENT_SCHEMA).toDDL()}",
    )


def reassemble_segments(
    segments: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return each origin's first segment header, with its ordered ``blocks`` or its ``problem``.

    Origins are validated from counts and lengths, which each task can partially aggregate. Blocks
    are collected afterwards, deduplicated and for valid records only, so no task holds more of an
    origin than fits in a row. Oversized records have ``streamed`` content instead of ``blocks``.
    """
    annotated_segments = project(
        segments,
        "*",
        origin="coalesce(origin_id, record_id, file)",
        n_bytes="coalesce(length(block), extent.size)",
        block_hash="xxhash64(block, extent.sha1)",
        serial="monotonically_increasing_id()",
    )
    segments = store(annotated_segments, large_rows=True)
    distinct_segments = aggregate(
        segments,
        ["origin", "segment_number", "n_bytes", "block_hash"],
        serial="min(serial)",
        head=f"min({struct_of_columns(_FIRST_SEGMENT_COLUMNS)})",
        total_length="max(total_length)",
    )
    origins, metrics = store_with_metrics(
        _validate_segments(distinct_segments, max_record_bytes),
        large="count_if(large AND problem IS NULL)",
    )
    origin_status = project(origins, "origin", "problem", "large", copies="n_segments")
    segment_status = salted_join(
        distinct_segments.select("origin", "serial"),
        origin_status,
        ["origin"],
        "serial",
    )
    valid_segments = segment_status.where("problem IS NULL")
    excluded_ids = segments.select("serial").join(
        valid_segments.where("NOT large"), "serial", "left_anti"
    )
    if metrics["large"]:
        oversized_ids = materialize_join_side(
            valid_segments.where("large").select("serial")
        )
        origins = origins.join(
            _summarise_streamed_records(segments.join(oversized_ids, "serial")),
            "origin",
            "left",
        )
    else:
        origins = project(origins, "*", streamed=f"CAST(NULL AS {_CONTENT_SCHEMA_DDL})")
    blocks_by_origin = aggregate(
        segments.join(materialize_join_side(excluded_ids), "serial", "left_anti"),
        ["origin"],
        blocks="sort_array(collect_list(struct(segment_number, block))).block",
    )
    return project(
        blocks_by_origin.join(origins.hint("shuffle_hash"), "origin", "right"),
        *(f"head.{name}" for name in _FIRST_SEGMENT_COLUMNS if name != "record_id"),
        "problem",
        "n_segments",
        "blocks",
        "streamed",
        record_id="origin",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop ``payload`` and fill in each revisit's length and digest from its original record.

    ``refers_to`` is the original's page id. An unmatched revisit is flagged ``missing_original``.
    """
    records = store(records.drop("payload"))
    revisits = records.where("record_type = 'revisit'")
    originals = aggregate(
        project(records.where("payload_digest IS NOT NULL"), "*", wanted="record_id"),
        ["wanted"],
        original="min(struct(page_id, payload_bytes, payload_digest))",
    )
    keyed_revisits = project(revisits, "*", wanted="coalesce(refers_to_id, record_id)")
    original_lookup = store(
        aggregate(keyed_revisits, ["wanted"], copies="count(*)").join(
            originals, "wanted"
        )
    )
    column_overrides = {
        "payload_bytes": "original.payload_bytes",
        "payload_digest": "original.payload_digest",
        "problem": "coalesce(problem, IF(original IS NULL, 'missing_original', NULL))",
    }
    resolved = project(
        salted_join(
            keyed_revisits,
            original_lookup,
            ["wanted"],
            spread_by="record_id",
            how="left",
        ),
        *(name for name in records.columns if name not in column_overrides),
        **column_overrides,
        refers_to="original.page_id",
    )
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _validate_segments(
    distinct_segments: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Return each origin's ``head``, flagging invalid segment sets and oversized records."""
    origin_stats = aggregate(
        distinct_segments,
        ["origin"],
        head="min(struct(segment_number, head)).head",
        n_segments="count(*)",
        n_numbers="count(DISTINCT coalesce(segment_number, 0))",
        lowest="min(coalesce(segment_number, 0))",
        highest="max(coalesce(segment_number, 0))",
        n_bytes="sum(n_bytes)",
        total_length="max(total_length)",
    )
    problem = """CASE
        WHEN n_numbers < n_segments THEN 'conflicting_segments'
        WHEN total_length IS NULL OR lowest != 1 OR highest != n_segments THEN 'missing_segment'
        WHEN n_bytes != total_length THEN 'length_mismatch'
    END"""
    is_oversized = f"n_bytes > {max_record_bytes} OR n_segments > {MAX_SEGMENTS}"
    return project(
        origin_stats,
        "origin",
        "head",
        "n_segments",
        problem=problem,
        large=is_oversized,
    )


def _summarise_streamed_records(segments: DataFrame) -> DataFrame:
    """Compute each origin's ``streamed`` content in a single task, because SHA-1 is sequential."""
    return (
        segments.repartition("origin")
        .sortWithinPartitions("origin", "segment_number")
        .select("origin", "file", "content_type", "stated_digest", "block", "extent")
        .mapInArrow(
            _summarise_segment_batches, f"origin string, streamed {_CONTENT_SCHEMA_DDL}"
        )
    )


def _summarise_segment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    for origin, segments in groupby(rows, itemgetter("origin")):
        first = next(segments)
        content = _summarise_content(
            first, chain.from_iterable(map(_pieces, chain([first], segments)))
        )
        streamed = pa.array([content], pa.struct(_CONTENT_SCHEMA))
        yield pa.record_batch({"origin": [origin], "streamed": streamed})


def _pieces(row: dict) -> Iterator[bytes]:
    """Yield a row's block in chunks, re-reading it from its file if it was too large to inline."""
    if not (extent := row["extent"]):
        yield row["block"]
        return
    with _open_archive(row["file"]) as stream:
        stream.seek(extent["start"])
        yield from iter_exact_bytes(stream, extent["size"])


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(files.open_random_access(path), 1 << 20) as raw:
        yield gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw


def _scan_archives(
    batches: Iterator[pa.RecordBatch], segmented: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_raw_records(path, segmented, max_bytes):
            rows.append(row)
            buffered_bytes += len(row.get("block") or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _read_raw_records(path: str, segmented: bool, max_bytes: int) -> Iterator[dict]:
    """Yield a file's segments if ``segmented``, else its unsegmented records and any error row."""
    with _open_archive(path) as stream:
        try:
            for fields, block in parse_records(stream, max_bytes):
                if ("warc-segment-number" in fields) == segmented:
                    yield {
                        "file": path,
                        "extent" if isinstance(block, BlockExtent) else "block": block,
                        **{
                            name: fields.get(field)
                            for name, field in _TEXT_FIELDS.items()
                        },
                        **{
                            name: parse_int64(fields.get(f))
                            for name, f in _NUMERIC_FIELDS.items()
                        },
                    }
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not segmented:
                problem = (
                    str(error)
                    if isinstance(error, WarcFormatError)
                    else "bad_compression"
                )
                yield {"file": path, "problem": problem}


def _decode_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    input_columns = [
        "record_type",
        "content_type",
        "stated_digest",
        "problem",
        "blocks",
    ]
    input_columns += ["file", "extent", "streamed"]
    for batch in batches:
        rows = [
            _decode_content(record, max_bytes)
            for record in batch.select(input_columns).to_pylist()
        ]
        header = batch.select([*_HEADER_COLUMNS, "n_segments"])
        content = pa.RecordBatch.from_pylist(rows, _CONTENT_SCHEMA)
        names = header.column_names + content.column_names
        yield pa.record_batch(header.columns + content.columns, names)


def _decode_content(record: dict, max_bytes: int) -> dict:
    if record["problem"] or record["record_type"] == "revisit":
        return {"problem": record["problem"]}
    if record["streamed"] or record["extent"]:
        return record["streamed"] or _summarise_content(record, _pieces(record))
    headers = {"content-type": record["content_type"]}
    payload = b"".join(record["blocks"])
    if _is_http(record):
        try:
            headers, payload = parse_http_message(payload, max_bytes)
        except WarcFormatError:
            # The payload may just exceed max_bytes when decompressed, so fall back to streaming.
            # Actual corruption will be detected again there.
            return _summarise_content(record, record["blocks"])
    content = _build_payload_metadata(record, headers, [payload])
    return content if "problem" in content else content | {"payload": payload}


def _is_http(record: dict) -> bool:
    return (record["content_type"] or "").startswith("application/http")


def _summarise_content(record: dict, chunks: Iterable[bytes]) -> dict:
    """Stream a record of any size and return its content metadata, without the payload."""
    try:
        if _is_http(record):
            return _build_payload_metadata(record, *stream_http_message(chunks))
        return _build_payload_metadata(
            record, {"content-type": record["content_type"]}, chunks
        )
    except WarcFormatError as error:
        return {"problem": str(error)}


def _build_payload_metadata(
    record: dict, headers: dict, payload: Iterable[bytes]
) -> dict:
    sha1, size = hashlib.sha1(), 0
    for chunk in payload:
        sha1.update(chunk)
        size += len(chunk)
    digest = b32encode(sha1.digest()).decode()
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    if algorithm == "SHA1" and expected_digest not in (
        digest,
        sha1.hexdigest().upper(),
    ):
        return {"problem": "digest_mismatch"}
    return {
        "content_type": headers.get("content-type"),
        "content_encoding": headers.get("content-encoding"),
        "payload_bytes": size,
        "payload_digest": digest,
    }
