"""Test WARC round trips and the parsing of handcrafted archives, some deliberately corrupted."""

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    random_text,
    sort_rows,
    with_clashing_columns,
)
from tests.support import make_df
from tractwise.llm import joins
from tractwise.llm.warc_format import WarcFormatError, parse_http_message
from tractwise.llm.warc_reader import (
    read_records,
    reassemble_segments,
    resolve_revisits,
)
from tractwise.llm.warc_writer import ArchiveConfig, write_archives

PAGES = [
    *((n, f"https://example.com/{n}", "<p>the same</p>") for n in range(100, 700)),
    (1, "https://example.com/é x\r\nPage-ID: 2", "WARC/1.1\r\n\r\n0\r\n\r\n"),
    (2, None, random_text(1, 300)),
    (3, "https://example.com/3", random_text(1, 300)),
    *((page_id, "https://example.com/odd", html) for page_id, html in EDGE_CASE_ROWS),
]
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADER
    + b"4;note=x\r\nWiki\r\nA\r\npedia in\r\n\r\n0\r\nExpires: never\r\n\r\n"
)


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(block: bytes, **fields: object) -> bytes:
    lines = "".join(
        f"warc-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segmented_records(
    origin_id: str, total: int = len(CHUNKED_RESPONSE), **fields: object
) -> list[bytes]:
    """Split the chunked response into 8-byte WARC segments, with boundaries inside chunk headers."""
    blocks = [
        CHUNKED_RESPONSE[offset : offset + 8]
        for offset in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    continuation = {"type": "continuation", "segment_origin_id": origin_id}
    return [
        record(
            blocks[0], type="response", record_id=origin_id, segment_number=1, **fields
        ),
        *(
            record(b, **continuation, segment_number=n)
            for n, b in enumerate(blocks[1:-1], 2)
        ),
        record(
            blocks[-1],
            **continuation,
            segment_number=len(blocks),
            segment_total_length=total,
        ),
    ]


def test_all_pages_round_trip(spark, tmp_path):
    folder = str(tmp_path / "crawl")
    config = ArchiveConfig(chunk_bytes=100, segment_bytes=700, file_bytes=5_000)
    assert write_archives(pages(spark, PAGES), folder, config).count() > 10
    payloads = {page: (page[2] or "").encode() for page in PAGES}
    first_page_by_payload = {}
    for page in sorted(payloads, key=lambda page: (page[0] is None, page[0] or 0)):
        first_page_by_payload.setdefault(payloads[page], page)

    records_df = read_records(spark, folder)
    responses = records_df.filter("record_type = 'response'").collect()
    assert sort_rows((row.page_id, row.payload) for row in responses) == sort_rows(
        (page[0], payload) for payload, page in first_page_by_payload.items()
    )
    assert max(row.n_segments for row in responses) > 100
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    ]
    assert sort_rows(resolve_revisits(records_df).select(columns)) == sort_rows(
        (
            (page[0], len(payload), digest(payload), "response", None, None)
            if first_page_by_payload[payload] == page
            else (
                page[0],
                len(payload),
                digest(payload),
                "revisit",
                first_page_by_payload[payload][0],
                None,
            )
        )
        for page, payload in payloads.items()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "https://example.com", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "a"), ArchiveConfig(min_revisit_bytes=3)
    )
    revisits = read_records(spark, str(tmp_path / "a")).filter(
        "record_type = 'revisit'"
    )
    assert [row.page_id for row in revisits.collect()] == [3]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    valid = make_segmented_records("<sound>")
    conflicting = make_segmented_records("<clash>")
    gap = make_segmented_records("<gap>")
    raw_records = [
        *valid[::-1],
        valid[3],
        *gap[:4],
        *gap[5:],
        *make_segmented_records("<headless>")[1:],
        *make_segmented_records("<endless>")[:-1],
        *make_segmented_records("<short>", total=5),
        *make_segmented_records("<forged>", payload_digest=f"sha1:{digest(b'other')}"),
        *conflicting,
        conflicting[0].replace(b"HTTP/1.1", b"HTTP/1.0"),
        *(record(b"x" * 150, record_id="<huge>", segment_number=n) for n in (1, 2)),
        record(b"x" * 300, record_id="<large>"),
        record(HTTP_HEADER + b"9\r\nshort\r\n0\r\n\r\n", record_id="<chunk>"),
        record(HTTP_HEADER, type="revisit", record_id="<orphan>", refers_to="<gone>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records[0::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[1::2]))
    )
    actual = resolve_revisits(read_records(spark, str(tmp_path), max_record_bytes=200))
    assert {
        row.record_id: row.problem or row.payload_digest for row in actual.collect()
    } == {
        "<sound>": digest(b"Wikipedia in\r\n"),
        "<gap>": "missing_segment",
        "<headless>": "missing_segment",
        "<endless>": "missing_segment",
        "<short>": "length_mismatch",
        "<forged>": "digest_mismatch",
        "<clash>": "conflicting_segments",
        "<huge>": "missing_segment",
        "<large>": "no_http_headers",
        "<chunk>": "bad_chunk",
        "<orphan>": "missing_original",
    }


def test_duplicate_segments_do_not_count_towards_size_limit(spark, tmp_path):
    segments = make_segmented_records("<sound>")
    (tmp_path / "a.warc").write_bytes(b"".join([*segments, *[segments[2]] * 1_000]))
    (actual,) = read_records(spark, str(tmp_path), max_record_bytes=200).collect()
    assert (actual.payload, actual.n_segments) == (b"Wikipedia in\r\n", len(segments))


def test_skewed_origin_is_streamed_instead_of_collected(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    header_columns = "file record_id record_type page_id url date refers_to_id stated_digest content_type"
    segments = spark.range(9_000, numPartitions=4).selectExpr(
        *(f"string(NULL) AS {name}" for name in header_columns.split()),
        "IF(id < 3000, 'hot', string(id DIV 2)) AS origin_id",
        "IF(id < 3000, id, 1 - id % 2) + 1 AS segment_number",
        "binary(lpad(id, 4, '0')) AS block",
        "CAST(NULL AS struct<start: long, size: long, sha1: binary>) AS extent",
        "IF(id < 3000, 12000L, 8L) AS total_length",
    )
    actual = reassemble_segments(segments, max_record_bytes=100).collect()
    assert {row.record_id: (row.problem, row.blocks) for row in actual} == {
        "hot": (None, None),
        **{
            str(n): (None, [b"%d" % (2 * n + 1), b"%d" % (2 * n)])
            for n in range(1_500, 4_500)
        },
    }
    (streamed,) = (row.streamed for row in actual if row.streamed)
    assert streamed.payload_digest == digest(
        b"".join(b"%04d" % n for n in range(3_000))
    )


@pytest.mark.parametrize("segment_bytes", [70, 700, 70_000])
def test_oversized_page_keeps_length_and_digest(spark, tmp_path, segment_bytes):
    folder = str(tmp_path / "crawl")
    html = random_text(1, 300)
    config = ArchiveConfig(chunk_bytes=100, segment_bytes=segment_bytes)
    write_archives(pages(spark, [(1, None, html), (2, None, html)]), folder, config)
    records_df = resolve_revisits(read_records(spark, folder, max_record_bytes=200))
    actual = records_df.select(
        "page_id", "refers_to", "payload_bytes", "payload_digest", "problem"
    )
    expected_fields = (len(html.encode()), digest(html.encode()), None)
    assert sort_rows(actual) == [(1, None, *expected_fields), (2, 1, *expected_fields)]


def test_payload_oversized_after_decompression_keeps_digest(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip\r\n\r\n"
    payloads = [b"abc" * 500, b"abc" * 1_000_000]
    (tmp_path / "a.warc").write_bytes(
        b"".join(record(header + gzip.compress(p)) for p in payloads)
    )
    actual = read_records(spark, str(tmp_path), max_record_bytes=200).collect()
    assert {row.payload_digest for row in actual} == set(map(digest, payloads))


def test_corrupt_file_yields_records_before_the_corruption(spark, tmp_path):
    valid_record = record(CHUNKED_RESPONSE, type="response")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-20])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"<html>")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    actual = read_records(spark, str(tmp_path)).collect()
    assert sum(row.payload_bytes == 14 for row in actual) == 3
    assert {Path(row.file).name: row.problem for row in actual if row.problem} == {
        "cut.warc": "truncated",
        "junk.warc": "not_a_record",
        "cut.warc.gz": "bad_compression",
    }


def test_transfer_encodings_are_decoded_in_reverse_order():
    compressed = gzip.compress(b"abc" * 50)
    header = b"HTTP/1.1 200 OK\ntransfer-encoding: gzip,\n Chunked\n\n"
    message = header + b"%X\n%b\n0\n\n" % (len(compressed), compressed)
    assert parse_http_message(message, 1_000)[1] == b"abc" * 50
    with pytest.raises(WarcFormatError, match="too_large"):
        parse_http_message(message, 10)


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "a"))
    assert resolve_revisits(read_records(spark, str(tmp_path / "a"))).isEmpty()
