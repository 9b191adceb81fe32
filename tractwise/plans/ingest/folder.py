"""Ingest a folder of downloads in place and record every file in an audit ledger.

Files are not staged in a table first. Tasks read each archive by byte range, so there is no size
limit on archives or their members. The source folder is never modified.
"""

from functools import partial

from pyspark.sql import DataFrame

from tractwise.functions.sql import literal
from tractwise.operators.lineage import checkpoint, checkpoint_with_metrics
from tractwise.operators.relational import aggregate, project, union_all
from tractwise.plans.ingest.audit import compute_file_statuses
from tractwise.plans.ingest.boundaries import ingest_boundaries
from tractwise.plans.ingest.census_themes import THEME_TABLES_DIR, ingest_themes
from tractwise.plans.ingest.indicator_sheets import SHEET_TABLES_DIR, ingest_workbooks
from tractwise.plans.ingest.postal_codes import ingest_postal_codes
from tractwise.plans.ingest.school_census import ingest_school_census
from tractwise.session import run_together
from tractwise.sources import folders
from tractwise.sources.byte_ranges import with_file_sizes
from tractwise.sources.landing import FILE_COLUMNS
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region

LEDGER_TABLE = "gold/ingest_ledger"

_FILE_BYTES_PER_TASK = 32 << 20


def ingest_folder(
    folder: str, manifest: DataFrame, warehouse: Warehouse, region: Region = NORTHEAST
) -> DataFrame:
    """Run all five ingest jobs on the files in ``manifest`` and return the ingest ledger.

    ``manifest`` has each file's unique ``file_id``, ``file_path`` relative to ``folder`` and
    ``kind``, plus ``nivel``, ``dataset`` and ``uf`` where the kind requires them. An optional
    ``stored_as`` column gives the relative path when it differs from the download name.

    The ledger has each file's size and status (``absent`` if the file is missing), plus the count
    and key statistics of its records in the output tables. Reruns are idempotent.
    """
    files = _resolve_file_locations(folder, manifest)
    schools, _, _, boundaries, postal_codes, statuses = run_together(
        warehouse.spark,
        [
            partial(ingest_school_census, files, warehouse, region),
            partial(ingest_workbooks, files, warehouse, region),
            partial(ingest_themes, files, warehouse, region),
            partial(ingest_boundaries, files, warehouse, refresh=True),
            partial(ingest_postal_codes, files, warehouse),
            lambda: checkpoint(compute_file_statuses(files)),
        ],
    )
    ingested_keys = union_all(
        [
            project(schools, "file_id", key="co_entidade"),
            _read_stored_keys(warehouse, SHEET_TABLES_DIR, "co_entidade"),
            _read_stored_keys(warehouse, THEME_TABLES_DIR, "cd_area"),
            project(boundaries, "file_id", key="cd_area"),
            project(postal_codes, "file_id", key="cep"),
        ]
    )
    file_stats = aggregate(
        aggregate(ingested_keys, ["file_id", "key"], records="count(*)"),
        ["file_id"],
        kept_records="sum(records)",
        distinct_keys="count(key)",
        min_key="min(key)",
        max_key="max(key)",
    )
    ledger = statuses.join(file_stats, "file_id", "left").fillna(
        0, ["kept_records", "distinct_keys"]
    )
    return warehouse.write(
        LEDGER_TABLE,
        ledger,
        usable="count_if(status = 'ok')",
        absent="count_if(status = 'absent')",
    )


def _resolve_file_locations(folder: str, manifest: DataFrame) -> DataFrame:
    """Add each file's ``location`` and size, scaling the partition count to the total size."""

    def column_or_null(name: str) -> str:
        return f"string({name if name in manifest.columns else 'NULL'})"

    files = project(
        manifest,
        file_id="bigint(file_id)",
        **{name: column_or_null(name) for name in FILE_COLUMNS[1:]},
        location=f"concat({literal(folder)}, '/', coalesce({column_or_null('stored_as')}, file_path, ''))",
    )
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    sized_files, metrics = checkpoint_with_metrics(
        with_file_sizes(files.repartition(parallelism)),
        size="coalesce(sum(size_bytes), 0)",
    )
    num_partitions = min(metrics["size"] // _FILE_BYTES_PER_TASK, metrics["rows"])
    return (
        sized_files
        if num_partitions <= parallelism
        else checkpoint(sized_files.repartition(num_partitions))
    )


def _read_stored_keys(
    warehouse: Warehouse, tables_dir: str, key_column: str
) -> DataFrame:
    """Read ``file_id`` and the key column, renamed to ``key``, from all tables in ``tables_dir``."""
    paths = [
        path
        for path in [warehouse.path(tables_dir)]
        if folders.exists(warehouse.spark, path)
    ]
    reader = warehouse.spark.read.schema(f"file_id bigint, {key_column} string")
    return reader.parquet(*paths, recursiveFileLookup=True).toDF("file_id", "key")
