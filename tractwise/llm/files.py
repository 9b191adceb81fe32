"""Streaming I/O between tasks and shared storage, for file formats Spark has no writer for."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tractwise.sources import folders


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def require_new_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder exists, since its files would be overwritten or mixed with new ones."""
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; write to a new folder.")


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is moved to ``uri`` once the write completes.

    A failed task leaves at most a hidden temporary file, and its retry writes the same content.
    """
    filesystem, path = _resolve_uri(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a local or mounted filesystem."""
    filesystem, path = _resolve_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)
