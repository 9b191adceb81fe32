"""Ingest population census files into one regional table per level and theme."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import number
from tractwise.functions.sql import Sql, all_of, is_in, literal
from tractwise.operators.relational import project
from tractwise.plans.ingest.outputs import (
    POSITION_COLUMNS,
    IS_USABLE,
    cells_as_struct,
    report_rejected,
    build_source_table_writers,
)
from tractwise.report import validate_choices
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY, get_latest_files
from tractwise.sources.scans import scan_csv_cells
from tractwise.sources.schemas import DOWNLOADED_THEMES, THEME_COLUMNS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS, NORTHEAST, Region

THEME_TABLES_DIR = "silver/census_themes"

# Candidate headers for the area code column, most granular level first.
_KEY_HEADERS = ("cd_setor", "setor", "cd_bairro", "bairro", "cd_mun", "mun")
# Code columns whose prefix identifies the state when cd_uf is missing, in priority order.
_PREFIXED_HEADERS = ("cd_mun", "cd_setor", "cd_bairro", "setor")


def _choose_by_first_header(branches: Mapping[str, Sql], default: Sql) -> Sql:
    """Build a CASE expression that selects the branch for the first header present in the record."""
    when_clauses = " ".join(
        f"WHEN map_contains_key(cells, {literal(header)}) THEN {value}"
        for header, value in branches.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def scan_themes(files: DataFrame) -> DataFrame:
    """Read the records from census theme archives, plus one error row per unusable archive."""
    return scan_csv_cells(files, _KEY_HEADERS)


def with_area_key(scanned: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Add ``cd_area``, taken from whichever key header the file uses, and a ``regional`` flag."""
    region_predicates = {
        "cd_uf": region.has_state_code("cells['cd_uf']"),
        **{
            header: region.has_area(f"cells['{header}']")
            for header in _PREFIXED_HEADERS
        },
    }
    return project(
        scanned.filter(IS_USABLE),
        *POSITION_COLUMNS,
        "nivel",
        "cells",
        tema="dataset",
        cd_area=_choose_by_first_header(
            {header: f"cells['{header}']" for header in _KEY_HEADERS}, "NULL"
        ),
        regional=_choose_by_first_header(region_predicates, "true"),
    )


def ingest_themes(
    landed: DataFrame,
    warehouse: Warehouse,
    region: Region = NORTHEAST,
    levels: Sequence[str] | None = None,
    themes: Sequence[str] | None = None,
) -> DataFrame:
    """Write one string-typed table per level and theme, and return all of the region's records."""
    validate_choices("level", levels or (), LEVELS)
    validate_choices("theme", themes or (), DOWNLOADED_THEMES)
    allowed_values = {"kind": ["census_theme"], "nivel": levels, "dataset": themes}
    file_filter = all_of(
        is_in(column, values) for column, values in allowed_values.items() if values
    )
    scanned = scan_themes(get_latest_files(landed, file_filter))
    records = with_area_key(scanned, region)
    regional_records = records.filter("regional").drop("regional")
    table_filters = {
        f"{level}/{theme}": f"nivel = '{level}' AND tema = '{theme}'"
        for level in levels or LEVELS
        for theme in themes or DOWNLOADED_THEMES
    }

    def report_counts() -> None:
        counts = project(
            records, records_read="count(*)", records_kept="count_if(regional)"
        )
        warehouse.report.record("census_themes", **counts.first().asDict())

    writers = build_source_table_writers(
        warehouse, THEME_TABLES_DIR, regional_records, "cd_area", table_filters
    )
    report_rejects = partial(report_rejected, warehouse, "census_themes", scanned)
    run_together(warehouse.spark, [report_counts, report_rejects, *writers])
    return regional_records


def to_census_themes_schema(records: DataFrame) -> DataFrame:
    """Convert ingested records to the ``census_themes`` table schema."""
    keys = ("nivel", "tema", "cd_area")
    wide = project(
        records, *keys, row_no=RECORD_SORT_KEY, cells=cells_as_struct(THEME_COLUMNS)
    )
    return wide.filter("cd_area IS NOT NULL").selectExpr("row_no", *keys, "cells.*")


def census_theme_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    levels: Sequence[str] | None = None,
    themes: Sequence[str] | None = None,
) -> DataFrame:
    """Load zipped population census CSV files into one regional table per level and theme.

    Returns each regional record's area with its variable counts and sum, for source reconciliation.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landed = Tables(spark, data_dir).read("landed_files")
    id_columns = (*POSITION_COLUMNS, "nivel", "tema", "cd_area")
    variable_pattern = literal(r"^v[0-9]+\z")
    variable_values = (
        f"map_values(map_filter(cells, (name, cell) -> name RLIKE {variable_pattern}))"
    )
    parsed = project(
        ingest_themes(landed, warehouse, levels=levels, themes=themes),
        *id_columns,
        numbers=f"transform({variable_values}, cell -> {number('cell', decimal_comma=True)})",
    )
    return project(
        parsed,
        *id_columns,
        number_cells="size(array_compact(numbers))",
        missing_cells="size(numbers) - size(array_compact(numbers))",
        cell_total="aggregate(numbers, 0D, (total, cell) -> total + coalesce(cell, 0))",
    )
