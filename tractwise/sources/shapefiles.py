"""Read the attributes and polygons of a zipped shapefile."""

import struct
import zipfile
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa

from tractwise.operators.outlines.batch import assign_holes_to_shells, signed_area
from tractwise.sources.archives import find_member, verify_archive

_ENCODING = "latin-1"
_FILE_CODE = 9994
_NULL_SHAPE_TYPE = 0
_POLYGON_SHAPE_TYPES = (5, 15, 25)
_DBF_HEADER_TERMINATOR = 0x0D
_CHUNK_BYTES = 1 << 21

Polygons = list[list[np.ndarray]]


def read_crs_wkt(archive: zipfile.ZipFile) -> str:
    """Return the CRS as WKT, after checking that the .shp and .dbf members exist."""
    find_member(archive, ".shp")
    find_member(archive, ".dbf")
    return archive.read(find_member(archive, ".prj")).decode(_ENCODING)


def is_geographic(crs_wkt: str) -> bool:
    """Return whether the CRS is geographic (longitude and latitude)."""
    return crs_wkt.startswith("GEOGCS")


def cut_records(
    archive: zipfile.ZipFile, crs_wkt: str, records_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of raw attribute and shape records, with field descriptors and CRS as metadata."""
    shp_member = find_member(archive, ".shp")
    verify_archive(archive, but=shp_member)
    with archive.open(find_member(archive, ".dbf")) as dbf_stream, archive.open(
        shp_member
    ) as shp_stream:
        num_records, header_size, record_size = struct.unpack(
            "<4xIHH20x", dbf_stream.read(32)
        )
        metadata = {
            "fields": _read_exactly(dbf_stream, header_size - 32),
            "system": crs_wkt,
        }
        rows = (
            _read_exactly(dbf_stream, max(record_size, 1)) for _ in range(num_records)
        )
        chunk, chunk_bytes = [], 0
        for row, shape in zip(rows, _iter_shape_records(shp_stream), strict=True):
            chunk.append({"row": row, "shape": shape})
            chunk_bytes += len(row) + len(shape)
            if len(chunk) == records_per_chunk or chunk_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(chunk, metadata=metadata)
                chunk, chunk_bytes = [], 0
    if chunk:
        yield pa.RecordBatch.from_pylist(chunk, metadata=metadata)


def get_chunk_crs_wkt(chunk: pa.RecordBatch) -> str:
    """Return the CRS WKT stored in a chunk's metadata."""
    return chunk.schema.metadata[b"system"].decode()


def decode_attributes(chunk: pa.RecordBatch) -> Iterator[dict[str, str | None]]:
    """Yield each record's attributes, keyed by lowercase field name."""
    header = chunk.schema.metadata[b"fields"]
    # The first byte of a record is the deletion flag, not part of any field.
    field_slices, offset = {}, 1
    for start in range(0, len(header), 32):
        if header[start] == _DBF_HEADER_TERMINATOR:
            break
        name, width = struct.unpack_from("11s5xB", header, start)
        name = name.partition(b"\0")[0].decode(_ENCODING).lower()
        field_slices.setdefault(name, slice(offset, offset + width))
        offset += width
    for row in chunk["row"].to_pylist():
        text = row.decode(_ENCODING)
        yield {
            name: text[field_slice].rstrip(" \0") or None
            for name, field_slice in field_slices.items()
        }


def decode_shapes(chunk: pa.RecordBatch) -> list[Polygons | None]:
    """Return each record's polygons as stored, without repairing invalid geometry."""
    return [
        (
            None
            if ring_starts is None
            else _assemble_polygons(np.split(vertices, ring_starts)[1:])
        )
        for ring_starts, vertices in map(
            _parse_ring_starts_and_vertices, chunk["shape"].to_pylist()
        )
    ]


def _iter_shape_records(stream: IO[bytes]) -> Iterator[bytes]:
    if struct.unpack(">i96x", stream.read(100)) != (_FILE_CODE,):
        raise ValueError("not a shapefile")
    while record_header := stream.read(8):
        (num_words,) = struct.unpack(">4xi", record_header)
        yield _read_exactly(stream, 2 * num_words)


def _parse_ring_starts_and_vertices(
    record: bytes,
) -> tuple[np.ndarray | None, np.ndarray]:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE_TYPE:
        return None, np.empty((0, 2))
    if shape_type not in _POLYGON_SHAPE_TYPES:
        raise ValueError("not a polygon shapefile")
    num_parts, num_points = struct.unpack_from("<II", record, 36)
    vertices = np.frombuffer(record, "<f8", 2 * num_points, 44 + 4 * num_parts).reshape(
        -1, 2
    )
    return np.frombuffer(record, "<i4", num_parts, 44), vertices


def _assemble_polygons(rings: list[np.ndarray]) -> Polygons:
    """Group rings into polygons. Shapefile rings are unordered, and holes wind counterclockwise."""
    if len(rings) == 1:
        return [rings]
    holes = [ring for ring in rings if signed_area(ring) > 0]
    return assign_holes_to_shells(
        [ring for ring in rings if not signed_area(ring) > 0], holes
    )


def _read_exactly(stream: IO[bytes], size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise EOFError("the shapefile is cut off")
    return data
