"""Parse a table of downloaded files into records, in parallel both across and within files.

Compressed files are not splittable, so the task that decompresses one does little else: it splits
the raw bytes into self-contained chunks. These are shuffled, then parsed and filtered in parallel.

Records carry ``file_id`` and ``record_no``. An unusable file produces one row with a ``problem``
and no records, wherever the corruption occurs, and never fails the job.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.functions.sql import Sql
from tractwise.operators.lineage import broadcast_if_small, observed, new_scratch_path
from tractwise.operators.relational import aggregate, skew_safe_join, union_all
from tractwise.sources import folders
from tractwise.sources.archives import (
    CORRUPT_FILE_ERRORS,
    UnusableFileError,
    get_error_status,
)
from tractwise.sources.byte_ranges import FileRow
from tractwise.sources.schemas import build_string_schema

Columns = Mapping[str, pa.Array | Sequence]

FILE_COLUMNS = ("file_id", "file_path", "kind", "nivel", "dataset", "uf")
RECORD_SORT_KEY = "struct(file_id, record_no)"

_TASKS_PER_SCAN_PARTITION = 4
_STAGED_BYTES_PER_TASK = 1 << 20
# Small Parquet pages let readers skip more data using page-level min/max statistics.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
# ``is_part`` flags rows from a file that may produce records as well as a ``problem`` row.
_COMMON_SCHEMA = (
    f"file_id bigint, {build_string_schema(FILE_COLUMNS[1:])},"
    " problem string, is_part boolean, record_no bigint"
)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across more tasks than Spark would allocate for their compressed size."""
    return files.repartition(_tasks(files), "file_id")


def get_latest_file_ids(landing_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest download for each path."""
    return aggregate(landing_df, ["file_path"], file_id="max(file_id)").drop(
        "file_path"
    )


def get_latest_files(landing_df: DataFrame, wanted: Sql = "true") -> DataFrame:
    """Return the files matching ``wanted`` that have not been superseded by a later download.

    File contents are not shuffled as long as the superseded IDs are few enough to broadcast.
    """
    superseded_df = landing_df.where(wanted).join(
        get_latest_file_ids(landing_df), "file_id", "left_anti"
    )
    return landing_df.where(wanted).join(
        broadcast_if_small(superseded_df.select("file_id")), "file_id", "left_anti"
    )


def cut(
    files: DataFrame, columns: str, split_fn: Callable[[FileRow], Iterator[Columns]]
) -> DataFrame:
    """Split each file into chunks with ``split_fn`` and repartition them for parallel parsing.

    Each chunk is one row of bounded size, with its own ``record_no`` and the declared
    ``columns``.
    """
    spark_schema = StructType.fromDDL(f"{_COMMON_SCHEMA}, {columns}")
    arrow_schema = to_arrow_schema(spark_schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            file["is_part"] = file.get("start") is not None
            try:
                chunks = split_fn(file)
                file["is_part"] |= len(first_chunks := list(islice(chunks, 2))) > 1
                for chunk in chain(first_chunks, chunks):
                    yield _build_record_batch(arrow_schema, file, chunk)
            except (UnusableFileError, *CORRUPT_FILE_ERRORS) as error:
                yield _build_record_batch(
                    arrow_schema, file, {"problem": [get_error_status(error)]}
                )

    chunks_df = files.drop("modified_at").mapInArrow(split_partition, spark_schema)
    return chunks_df.repartition(_tasks(files), "file_id", "record_no")


def sort_by_level_and_dataset(chunks_df: DataFrame) -> DataFrame:
    """Sort chunks within partitions to cluster ``stage_parsed_records`` output by level and dataset.

    Each of the many tables written from one scan can then skip most of the unrelated records.
    """
    return chunks_df.sortWithinPartitions("nivel", "dataset")


def parse_chunks(
    chunks_df: DataFrame, columns: str, parse_fn: Callable[[FileRow], Columns]
) -> DataFrame:
    """Apply ``parse_fn`` to each chunk, returning records with ``record_no`` and the declared ``columns``."""
    spark_schema = StructType.fromDDL(f"{_COMMON_SCHEMA}, {columns}")
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            try:
                if chunk["problem"]:
                    raise UnusableFileError(chunk["problem"])
                yield _build_record_batch(arrow_schema, chunk, parse_fn(chunk))
            except (UnusableFileError, *CORRUPT_FILE_ERRORS) as error:
                yield _build_record_batch(
                    arrow_schema, chunk, {"problem": [get_error_status(error)]}
                )

    return chunks_df.mapInArrow(parse_partition, spark_schema)


def stage_parsed_records(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed rows once, returning valid files' records and a ``problem`` row per bad file."""
    spark = parsed_df.sparkSession
    parsed_df, observation = observed(
        parsed_df, damaged_parts="count(IF(is_part, problem, NULL))"
    )
    parsed_df = parsed_df.drop("is_part")
    staging_path = new_scratch_path(spark, "records")
    parsed_df.write.options(**_SMALL_PAGE_OPTIONS).parquet(staging_path)
    # Many tables are written from these records, so coalesce small loads to avoid small files.
    staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
    staged_df = staged_df.coalesce(
        2 + folders.size(spark, staging_path) // _STAGED_BYTES_PER_TASK
    )
    if not observation.get["damaged_parts"]:
        return staged_df
    # One corrupt chunk invalidates the whole file, so drop the records from its other chunks.
    failures_df = aggregate(
        staged_df.where("problem IS NOT NULL"), FILE_COLUMNS, problem="min(problem)"
    )
    problems_df = broadcast_if_small(failures_df)
    valid_df = skew_safe_join(
        staged_df, problems_df.selectExpr("file_id"), ["file_id"], "left_anti"
    )
    return union_all([valid_df, problems_df])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows lazily, so that only one file or chunk is copied at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _tasks(files: DataFrame) -> int:
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    # Spark spreads even a small table over all cores, so partitions are only full beyond that count.
    num_partitions = files.rdd.getNumPartitions()
    return (
        num_cores
        if num_partitions <= num_cores
        else _TASKS_PER_SCAN_PARTITION * num_partitions
    )


def _build_record_batch(
    schema: pa.Schema, file: FileRow, columns: Columns
) -> pa.RecordBatch:
    """Build a batch from ``columns``, repeating file metadata per row and filling the rest with nulls."""
    num_rows = len(next(iter(columns.values())))
    file_metadata = {name: file[name] for name in (*FILE_COLUMNS, "is_part")}
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.repeat(
                pa.scalar(file_metadata.get(field.name), field.type), num_rows
            )
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
