"""Scan the CSV files, JSON arrays and shapefiles listed in a DataFrame of files. See ``landing``."""

import zipfile
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import COORDINATES_TYPE
from tractwise.operators.lineage import checkpoint
from tractwise.operators.outlines.batch import to_arrow_coordinates
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import project
from tractwise.sources import delimited, json_arrays, shapefiles
from tractwise.sources.archives import UnusableFileError, find_member, verify_archive
from tractwise.sources.byte_ranges import FileRow, open_byte_stream
from tractwise.sources.delimited import ColumnPredicates
from tractwise.sources.landing import (
    FILE_COLUMNS,
    Columns,
    sort_by_level_and_dataset,
    cut,
    parse_chunks,
    stage_parsed_records,
    repartition_files,
)
from tractwise.sources.projections import CRS_TYPE, parse_crs
from tractwise.sources.spans import split_into_spans

SHAPES_PER_PIECE = 2_000

_SHAPE_SCHEMA = (
    f"attributes map<string, string>, coordinates {COORDINATES_TYPE}, system {CRS_TYPE}"
)


def scan_csv_columns(
    files: DataFrame, member_word: str, columns: Sequence[str], keep: ColumnPredicates
) -> DataFrame:
    """Read ``columns`` as strings from the zipped CSV file whose name contains ``member_word``."""
    chunks_df = cut(
        files,
        delimited.CHUNK_SCHEMA,
        partial(_read_csv_chunks, member_word=member_word),
    )
    return stage_parsed_records(delimited.parse_columns(chunks_df, columns, keep))


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    columns: Sequence[str],
    keep: ColumnPredicates,
) -> DataFrame:
    """Read ``columns`` as strings from the matching uncompressed CSV files in a folder, recursively.

    ``file_id`` is assigned in path order, starting at 1. Large files are split across tasks.
    """
    options = {"pathGlobFilter": name_pattern, "recursiveFileLookup": True}
    listing_df = spark.read.load(folder, "binaryFile", **options).select(
        "path", "length"
    )
    files = project(
        with_running_total(listing_df, [], ["path"]),
        file_id="running",
        file_path="path",
        **dict.fromkeys(FILE_COLUMNS[2:], "string(NULL)"),
        location="path",
        size_bytes="length",
    )
    spans_df = split_into_spans(
        checkpoint(repartition_files(checkpoint(files))), delimited.SYNTAX
    )
    chunks_df = cut(spans_df, delimited.CHUNK_SCHEMA, delimited.cut_span)
    return stage_parsed_records(delimited.parse_columns(chunks_df, columns, keep))


def scan_csv_cells(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Read all ``cells``, keyed by lowercase header, from zipped CSVs with any of ``key_columns``."""

    def split_file(file: FileRow) -> Iterator[Columns]:
        for chunk in _read_csv_chunks(file):
            if set(chunk["header"][0]).isdisjoint(key_columns):
                raise UnusableFileError("no_key")
            yield chunk

    return stage_parsed_records(
        delimited.parse_cells(
            sort_by_level_and_dataset(cut(files, delimited.CHUNK_SCHEMA, split_file))
        )
    )


def scan_shapefiles(files: DataFrame, with_system: bool = False) -> DataFrame:
    """Read the ``attributes`` and ``coordinates`` of zipped polygon shapefiles.

    Files with a projected CRS are rejected unless ``with_system`` adds the CRS to every record.
    """

    def split_file(file: FileRow) -> Iterator[Columns]:
        archive = zipfile.ZipFile(open_byte_stream(file))
        record_no = 1
        crs_wkt = shapefiles.read_crs_wkt(archive)
        if not (with_system or shapefiles.is_geographic(crs_wkt)):
            raise UnusableFileError("projected")
        for batch in shapefiles.cut_records(archive, crs_wkt, SHAPES_PER_PIECE):
            yield {"record_no": [record_no], "shapes": [_serialize_chunk(batch)]}
            record_no += batch.num_rows

    def parse_chunk(chunk: FileRow) -> Columns:
        batch = pa.ipc.open_stream(chunk["shapes"]).read_next_batch()
        crs = parse_crs(shapefiles.get_chunk_crs_wkt(batch)) if with_system else None
        return {
            "record_no": np.arange(batch.num_rows) + chunk["record_no"],
            "attributes": list(shapefiles.decode_attributes(batch)),
            "coordinates": to_arrow_coordinates(shapefiles.decode_shapes(batch)),
            "system": [crs] * batch.num_rows,
        }

    return stage_parsed_records(
        parse_chunks(
            cut(files, "shapes binary", split_file), _SHAPE_SCHEMA, parse_chunk
        )
    )


def scan_json_objects(files: DataFrame, schema: str) -> DataFrame:
    """Read the elements of files that each contain one JSON array, using the given schema."""
    return stage_parsed_records(parse_json_files(files, schema))


def parse_json_files(files: DataFrame, schema: str) -> DataFrame:
    """Like ``scan_json_objects``, but unstaged: a corrupt file may still yield valid elements."""
    spans_df = split_into_spans(files, json_arrays.SYNTAX)
    chunks_df = cut(spans_df, json_arrays.PIECE_COLUMNS, json_arrays.cut_elements)
    return json_arrays.parse_elements(chunks_df, schema)


def _read_csv_chunks(file: FileRow, member_word: str = "") -> Iterator[Columns]:
    archive = zipfile.ZipFile(open_byte_stream(file))
    member = find_member(archive, ".csv", member_word)
    verify_archive(archive, but=member)
    with archive.open(member) as stream:
        yield from delimited.split_into_chunks(stream)


def _serialize_chunk(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
