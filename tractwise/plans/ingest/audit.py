"""Validate landed files before ingestion."""

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.relational import aggregate, project, union_all
from tractwise.sources.archives import (
    CORRUPT_FILE_ERRORS,
    UnusableFileError,
    find_member,
    get_error_status,
    verify_archive,
)
from tractwise.sources.byte_ranges import FileRow, open_byte_stream
from tractwise.sources.landing import (
    get_latest_file_ids,
    get_latest_files,
    iter_rows,
    repartition_files,
)
from tractwise.sources.scans import parse_json_files
from tractwise.sources.shapefiles import read_crs_wkt, is_geographic
from tractwise.sources.tables import Tables
from tractwise.sources.workbooks import WORKBOOK_PART

_OUTPUT_COLUMNS = ["file_id", "kind", "size_bytes"]


def compute_file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's ``kind``, ``size_bytes`` and ``status``. The input must include sizes."""
    latest_files = get_latest_files(files)
    archives = repartition_files(
        latest_files.filter("NOT kind <=> 'postal'").drop("modified_at")
    )
    json_files = latest_files.filter("kind = 'postal'")
    parse_errors = parse_json_files(json_files, "cep string").filter(
        "problem IS NOT NULL"
    )
    error_statuses = aggregate(parse_errors, ["file_id"], status="min(problem)")
    superseded = files.join(get_latest_file_ids(files), "file_id", "left_anti")
    return union_all(
        [
            archives.mapInArrow(
                _append_status_column,
                "file_id long, kind string, size_bytes long, status string",
            ),
            json_files.select(_OUTPUT_COLUMNS)
            .join(error_statuses, "file_id", "left")
            .fillna({"status": "ok"}),
            project(superseded, *_OUTPUT_COLUMNS, status="'superseded'"),
        ]
    )


def landed_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is usable and, if not, why.

    The status is ``superseded``, ``empty``, ``unreadable``, ``no_member``, ``projected`` or ``ok``.
    """
    landed_files = Tables(spark, data_dir).read("landed_files")
    return compute_file_statuses(
        project(landed_files, "*", size_bytes="bigint(length(content))")
    )


def _append_status_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statuses = pa.array(map(_get_file_status, iter_rows([batch])), pa.string())
        yield batch.select(_OUTPUT_COLUMNS).append_column("status", statuses)


def _get_file_status(file: FileRow) -> str:
    try:
        _validate_archive(
            file["kind"], file["file_path"], zipfile.ZipFile(open_byte_stream(file))
        )
        return "ok"
    except (UnusableFileError, *CORRUPT_FILE_ERRORS) as error:
        return get_error_status(error)


def _validate_archive(kind: str, file_path: str, archive: zipfile.ZipFile) -> None:
    """Raise if the archive is corrupt or lacks the contents required for its kind."""
    verify_archive(archive)
    if kind == "school_census":
        find_member(archive, ".csv", "basica")
    elif kind == "census_theme":
        find_member(archive, ".csv")
    elif kind == "indicator_sheet" and not file_path.endswith(".xlsx"):
        find_member(archive, ".xlsx")
    elif kind == "indicator_sheet" and WORKBOOK_PART not in archive.namelist():
        raise UnusableFileError("no_member")
    elif kind == "boundary" and not is_geographic(read_crs_wkt(archive)):
        raise UnusableFileError("projected")
