"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple
from uuid import NAMESPACE_URL, uuid5

WarcFields = Mapping[str, str | int | None]

_HEADER_TERMINATORS = (b"\n\n", b"\n\r\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_MAX_LINE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 128 << 20
_READ_BUFFER_BYTES = 1 << 20
_GZIP_OR_ZLIB_WBITS = zlib.MAX_WBITS | 32


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


class BlockExtent(NamedTuple):
    """Location in the decompressed file of a block that is too large to hold in memory."""

    start: int
    size: int
    sha1: bytes


def serialize_record(fields: WarcFields, block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def segments(fields: WarcFields, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Yield a single record if the block fits, otherwise a first segment and its continuations."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield serialize_record(continuation, block[start : start + segment_bytes])


def parse_records(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[dict, bytes | BlockExtent]]:
    """Yield each record's fields, keyed by lowercase name, and its block (or extent if oversized)."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("not_a_record")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        fields = _parse_headers(b"".join(header_lines))
        if (length := parse_int64(fields.get("content-length"))) is None or length < 0:
            raise WarcFormatError("no_content_length" if line else "truncated")
        if length > max_bytes:
            start, sha1 = stream.tell(), hashlib.sha1()
            for chunk in iter_exact_bytes(stream, length):
                sha1.update(chunk)
            yield fields, BlockExtent(start, length, sha1.digest())
        elif len(block := stream.read(length)) < length:
            raise WarcFormatError("truncated")
        else:
            yield fields, block


def iter_exact_bytes(
    stream: BinaryIO, size: int, error_code: str = "truncated"
) -> Iterator[bytes]:
    """Yield exactly ``size`` bytes from a stream in chunks, raising if it ends early."""
    while size:
        if not (chunk := stream.read(min(size, _READ_BUFFER_BYTES))):
            raise WarcFormatError(error_code)
        size -= len(chunk)
        yield chunk


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is invalid."""
    if text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def parse_http_message(message: bytes, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Return the headers of an HTTP message and its body with transfer encodings decoded."""
    headers, chunks = stream_http_message([message])
    body = bytearray()
    for chunk in chunks:
        body += chunk
        if len(body) > max_bytes:
            raise WarcFormatError("too_large")
    return headers, bytes(body)


def stream_http_message(
    message: Iterable[bytes],
) -> tuple[dict[str, str], Iterator[bytes]]:
    """Parse a message of any size like ``parse_http_message``, streaming the input and the body."""
    stream = io.BufferedReader(_ConcatenatedStream(message))
    raw_headers = bytearray()
    while not raw_headers.endswith(_HEADER_TERMINATORS):
        if (
            not (line := stream.readline(_MAX_LINE_BYTES))
            or len(raw_headers) > _MAX_HEADER_BYTES
        ):
            raise WarcFormatError("no_http_headers")
        raw_headers += line
    headers = _parse_headers(raw_headers.partition(b"\n")[2])
    body = iter(partial(stream.read1, io.DEFAULT_BUFFER_SIZE), b"")
    for coding in reversed(
        re.findall(r"[\w-]+", headers.get("transfer-encoding", "").lower())
    ):
        if coding == "chunked":
            body = _decode_chunked(body)
        elif coding != "identity":
            body = _decompress_body(body)
    return headers, body


class _ConcatenatedStream(io.RawIOBase):
    """Exposes an iterable of byte chunks as a single readable stream."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _decode_chunked(body: Iterable[bytes]) -> Iterator[bytes]:
    """Decode a chunked HTTP body, skipping chunk extensions and trailers."""
    stream = io.BufferedReader(_ConcatenatedStream(body))
    while size_match := _CHUNK_SIZE_PATTERN.match(stream.readline(_MAX_HEADER_BYTES)):
        if not (size := int(size_match[1], 16)):
            return
        yield from iter_exact_bytes(stream, size, "bad_chunk")
        if not _LINE_END_PATTERN.match(stream.readline(2)):
            break
    raise WarcFormatError("bad_chunk")


def _decompress_body(body: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB_WBITS)
    try:
        for compressed in body:
            while not decompressor.eof and (
                decompressed := decompressor.decompress(compressed, _READ_BUFFER_BYTES)
            ):
                compressed = decompressor.unconsumed_tail
                yield decompressed
    except zlib.error as error:
        raise WarcFormatError("bad_transfer_coding") from error
    if not decompressor.eof:
        raise WarcFormatError("bad_transfer_coding")
