"""Write web pages as WARC archives, deduplicating payloads.

Only the ``page_id``, ``url`` and ``html`` columns are read. A null html is written as an empty
payload, a null url as ``about:blank``, and null ids sort last. Rows that match on all three
columns are deduplicated. Empty input produces a folder without archives.
"""

import gzip
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tractwise.llm import files
from tractwise.llm.joins import salted_join
from tractwise.llm.scratch import store
from tractwise.llm.warc_format import chunked, segments
from tractwise.operators.relational import aggregate, project

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

# WARC 1.1 profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive settings. HTTP chunk size, segment size and file rollover threshold are in bytes.

    A block over ``segment_bytes`` is split into continuation records, which may span files.
    Payloads under ``min_revisit_bytes`` are not deduplicated.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 0
    gzip_level: int = 1


def write_archives(
    pages: DataFrame, folder: str, archiving: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per page to a new folder and return a manifest of its ``.warc.gz`` files.

    Among pages with the same payload, the one with the smallest id is written as a response record
    and the rest as revisits of it. Each record stores its page id in the ``Page-ID`` field.
    """
    files.require_new_folder(pages.sparkSession, folder)
    payloads = project(
        pages,
        page_id="bigint(page_id)",
        url="url",
        payload="binary(coalesce(html, ''))",
    )
    records = project(
        project(payloads, "*", digest="sha1(payload)"),
        "*",
        identity="md5(concat_ws(' ', digest, coalesce(string(page_id), '-'), url))",
    )
    originals = aggregate(
        records.drop("payload"),
        ["digest"],
        original="min(struct(page_id IS NULL, page_id, identity)).identity",
        copies="count(*)",
    )
    manifest = (
        salted_join(records, store(originals), ["digest"], spread_by="identity")
        .dropDuplicates(["digest", "salt", "identity"])
        .sortWithinPartitions("digest", "salt", "identity")
        .mapInArrow(
            partial(
                _write_archive_batches,
                folder=folder,
                archiving=archiving,
                now=datetime.now(UTC),
            ),
            "file string, n_records long, n_bytes long",
        )
    )
    return store(manifest, f"{folder}/manifest")


def _write_archive_batches(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    archiving: ArchiveConfig,
    now: datetime,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives. Row order is deterministic, so task retries are idempotent."""
    date = now.strftime("%Y-%m-%dT%H:%M:%SZ")
    gzip_members = (
        gzip.compress(record, archiving.gzip_level, mtime=0)
        for batch in batches
        for page in batch.to_pylist()
        for record in _records(page, archiving, date)
    )
    for file_index, first_member in enumerate(gzip_members):
        file_name = (
            f"pages-{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.gz"
        )
        n_records = n_bytes = 0
        with files.created(f"{folder}/{file_name}") as stream:
            for member in chain([first_member], gzip_members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= archiving.file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _records(page: dict, archiving: ArchiveConfig, date: str) -> Iterator[bytes]:
    payload = page["payload"]
    is_revisit = (
        page["identity"] != page["original"]
        and len(payload) >= archiving.min_revisit_bytes
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    body = b"" if is_revisit else chunked(payload, archiving.chunk_bytes)
    return segments(fields, _HTTP_RESPONSE_HEADER + body, archiving.segment_bytes)


def _format_record_id(identity: str) -> str:
    return f"<{UUID(identity, version=3).urn}>"
