"""Ingest the postal code lookup table from JSON files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.relational import project
from tractwise.plans.ingest.outputs import report_rejected
from tractwise.plans.schools.addresses import deduplicate_postal_codes
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY, get_latest_files
from tractwise.sources.scans import scan_json_objects
from tractwise.sources.schemas import POSTAL_ENTRY_SCHEMA
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

_ENTRY_COLUMNS = ("bairro", "municipio", "id_mundv", "sg_uf", "latitude", "longitude")


def ingest_postal_codes(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the lookup table from the latest files, keeping the first entry per postal code."""
    scanned = scan_json_objects(
        get_latest_files(landed, "kind = 'postal'"), POSTAL_ENTRY_SCHEMA
    )
    entries = deduplicate_postal_codes(
        project(scanned, "*", row_no=RECORD_SORT_KEY), *_ENTRY_COLUMNS, "file_id"
    )
    actions = [
        partial(warehouse.write, "silver/postal_lookup", entries),
        partial(report_rejected, warehouse, "postal_codes", scanned),
    ]
    return run_together(warehouse.spark, actions)[0]


def postal_lookup_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load postal code JSON files into a lookup table, keeping the first entry per code."""
    landed = Tables(spark, data_dir).read("landed_files")
    return ingest_postal_codes(landed, warehouse or Warehouse.scratch(spark)).drop(
        "file_id"
    )
