"""Read files in place by byte range, so that no row or task has to hold a whole file in memory.

Each row of a files table has either the file's ``content`` or its ``location``: a path on a shared
mount, HDFS, S3 or GCS. A row with ``start`` and ``end`` offsets refers only to that byte range.
"""

import io
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.archives import UnusableFileError

FileRow = Mapping[str, Any]

_BUFFER_BYTES = 1 << 18


class StorageError(Exception):
    """Raised on a storage I/O failure. It doesn't imply a corrupt file, so Spark retries the task."""


def open_byte_stream(file: FileRow) -> io.BufferedReader:
    """Open a seekable byte stream for a row of a files table."""
    if file.get("location") is None:
        source = pa.BufferReader(file["content"] or b"")
    elif file["size_bytes"] is None:
        raise UnusableFileError("absent")
    else:
        with _wrap_storage_errors():
            filesystem, path = file_system(file["location"])
            source = filesystem.open_input_file(path)
    if not source.size():
        raise UnusableFileError("empty")
    range_reader = _ByteRangeReader(
        source, file.get("start") or 0, file.get("end") or source.size()
    )
    return io.BufferedReader(range_reader, _BUFFER_BYTES)


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add a ``size_bytes`` column for each ``location``, null where the file does not exist."""

    def get_file_sizes(locations: pa.Array) -> pa.Array:
        file_infos = (
            filesystem.get_file_info(path)
            for filesystem, path in map(file_system, locations.to_pylist())
        )
        return pa.array(
            [info.size if info.is_file else None for info in file_infos], pa.int64()
        )

    return files.withColumn(
        "size_bytes", F.arrow_udf(get_file_sizes, "bigint")("location")
    )


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its filesystem and path. The path is used as is, without URL decoding."""
    scheme, separator, remainder = location.partition("://")
    if scheme == "file" or not (separator and scheme.isalnum()):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    authority, _, path = remainder.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except (FileNotFoundError, PermissionError):
        raise
    except OSError as error:
        raise StorageError(str(error)) from error


class _ByteRangeReader(io.RawIOBase):
    """A seekable, read-only view of a byte range within a file."""

    def __init__(self, source: pa.NativeFile, start: int, end: int) -> None:
        self._source = source
        self._start = start
        self._size = end - start
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        if (position := (0, self._at, self._size)[whence] + offset) < 0:
            raise OSError("a position before the start of the file")
        self._at = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._at)
        with _wrap_storage_errors():
            data = (
                self._source.read_at(num_bytes, self._start + self._at)
                if num_bytes > 0
                else b""
            )
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)
