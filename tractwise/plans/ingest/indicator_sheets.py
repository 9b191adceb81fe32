"""Ingest school indicator spreadsheets into one table per indicator."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql, is_in, literal
from tractwise.operators.relational import project
from tractwise.plans.ingest.outputs import (
    POSITION_COLUMNS,
    cells_as_struct,
    report_rejected,
    build_source_table_writers,
)
from tractwise.plans.schools.eligibility import PUBLIC_NETWORKS
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY, get_latest_files
from tractwise.sources.schemas import SHEET_COLUMNS, build_string_schema
from tractwise.sources.sheets import scan_sheets
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region

SHEET_TABLES_DIR = "silver/indicator_sheets"

# 1-based header row number of each published spreadsheet.
HEADER_ROWS = {
    "afd": 11,
    "atu": 9,
    "dsu": 10,
    "had": 9,
    "icg": 11,
    "ideb_af": 10,
    "ideb_ai": 10,
    "ideb_em": 10,
    "ied": 11,
    "inse": 1,
    "tdi": 9,
    "tnr": 9,
    "tx_rend": 9,
}
DEFAULT_HEADER_ROW = 9

_SCHOOL_ID_HEADERS = ("CO_ENTIDADE", "ID_ESCOLA", "CO_ESCOLA")
_DESCRIPTIVE_HEADER_PATTERN = "^(NU|NO|SG|CO|ID)_"


def header_row(dataset: str | None) -> int:
    """Return a dataset's header row number. All IDEB (quality index) sheets share a layout."""
    if dataset and dataset.startswith("ideb_"):
        return HEADER_ROWS["ideb_ai"]
    return HEADER_ROWS.get(dataset, DEFAULT_HEADER_ROW)


def filter_public_school_rows(
    scanned: DataFrame, region: Region = NORTHEAST
) -> DataFrame:
    """Keep the region's public schools, checking state and ownership only if the sheet has them."""

    def is_absent_or_in(header: str, allowed_values: Sequence[str]) -> Sql:
        cell = f"cells[{literal(header)}]"
        return f"(NOT map_contains_key(cells, {literal(header)}) OR {is_in(cell, allowed_values)})"

    school_id_candidates = ", ".join(
        f"cells[{literal(header)}]" for header in _SCHOOL_ID_HEADERS
    )
    return project(
        scanned,
        *POSITION_COLUMNS,
        "dataset",
        "cells",
        co_entidade=f"coalesce({school_id_candidates})",
    ).filter(
        f"co_entidade IS NOT NULL AND {is_absent_or_in('SG_UF', region.states)}"
        f" AND {is_absent_or_in('NO_DEPENDENCIA', PUBLIC_NETWORKS)}"
    )


def ingest_workbooks(
    landed: DataFrame,
    warehouse: Warehouse,
    region: Region = NORTHEAST,
    datasets: Sequence[str] | None = None,
    sheet_name: str | None = None,
) -> DataFrame:
    """Write one string-typed table per dataset (default: all known) and return the filtered rows."""
    dataset_filter = is_in("dataset", datasets) if datasets else "true"
    files = get_latest_files(landed, f"kind = 'indicator_sheet' AND {dataset_filter}")
    scanned = scan_sheets(files, header_row, sheet_name)
    rows = filter_public_school_rows(scanned, region)
    table_filters = {
        name: f"dataset = {literal(name)}" for name in datasets or HEADER_ROWS
    }
    writers = build_source_table_writers(
        warehouse, SHEET_TABLES_DIR, rows, "co_entidade", table_filters
    )
    report_rejects = partial(report_rejected, warehouse, "indicator_sheets", scanned)
    run_together(warehouse.spark, [report_rejects, *writers])
    return rows


def to_indicator_sheets_schema(rows: DataFrame) -> DataFrame:
    """Convert ingested rows to the ``indicator_sheets`` table schema.

    Most measures are absent from any given sheet, and each missed lookup scans the whole ``cells``
    map, so measures are extracted in a single pass. The few descriptive columns, which downstream
    queries filter on, use direct lookups.
    """
    headers = {column: re.sub(r"^c(?=\d)", "", column) for column in SHEET_COLUMNS}
    del headers["co_entidade"]
    column_exprs, measure_headers = {}, {}
    for column, header in headers.items():
        if re.match(_DESCRIPTIVE_HEADER_PATTERN, header.upper()):
            column_exprs[column] = (
                f"coalesce(cells[{literal(header.upper())}], cells[{literal(header)}])"
            )
        else:
            measure_headers |= {f"upper_{column}": header.upper(), column: header}
            column_exprs[column] = (
                f"coalesce(measures.upper_{column}, measures.{column})"
            )
    # The cast renames the fields, because names that differ only by case are ambiguous in Spark.
    measures = f"cast({cells_as_struct(measure_headers.values())} AS struct<{build_string_schema(measure_headers)}>)"
    with_measures = project(rows, "*", measures=measures)
    return project(
        with_measures,
        "co_entidade",
        row_no=RECORD_SORT_KEY,
        fonte="dataset",
        **column_exprs,
    )


def indicator_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    datasets: Sequence[str] | None = None,
    sheet_name: str | None = None,
) -> DataFrame:
    """Read indicator spreadsheets, zipped or not, and filter to the region's public schools.

    Returns one row per non-null measure cell for those schools.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landed = Tables(spark, data_dir).read("landed_files")
    rows = ingest_workbooks(landed, warehouse, datasets=datasets, sheet_name=sheet_name)
    return (
        rows.selectExpr("*", "explode(cells) AS (column_name, cell)")
        .filter(
            f"cell IS NOT NULL AND column_name NOT RLIKE {literal(_DESCRIPTIVE_HEADER_PATTERN)}"
        )
        .selectExpr(
            "file_id",
            "record_no AS sheet_row",
            "column_name",
            "dataset",
            "co_entidade",
            "cell",
        )
    )
