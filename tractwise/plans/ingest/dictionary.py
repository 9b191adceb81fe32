"""Ingest the population census variable dictionary from its versioned workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import literal
from tractwise.operators.relational import project
from tractwise.plans.ingest.outputs import IS_USABLE, report_rejected
from tractwise.sources.landing import get_latest_files
from tractwise.sources.sheets import scan_raw_sheet
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

DICTIONARY_TABLE = "silver/variable_dictionary"
DEFAULT_SHEET_NAME = "Dicionário não PCT"

_HEADERS = {
    "tipo": "Tipo",
    "tema": "Tema",
    "variavel": "Variável",
    "descricao": "Descrição",
}


def ingest_dictionary(
    workbooks: DataFrame, warehouse: Warehouse, sheet_name: str = DEFAULT_SHEET_NAME
) -> DataFrame:
    """Write the entries from one sheet of the latest workbooks, including the full ``cells`` map.

    A fully written table for the same sheet is reused until a new workbook arrives.
    """
    (latest_file_id,) = workbooks.selectExpr("max(file_id)").first()
    edition = f"{sheet_name} as of file {latest_file_id}"
    if warehouse.has(DICTIONARY_TABLE):
        stored = warehouse.read(DICTIONARY_TABLE)
        if entry_count := stored.filter(stored.edition == edition).count():
            warehouse.report.record(DICTIONARY_TABLE, rows=entry_count, reused=True)
            return stored
    scanned = scan_raw_sheet(get_latest_files(workbooks), sheet_name)
    report_rejected(warehouse, "variable_dictionary", scanned)
    warehouse.report.record(DICTIONARY_TABLE, reused=False)
    return warehouse.write(
        DICTIONARY_TABLE,
        project(
            scanned.filter(IS_USABLE),
            "file_id",
            sheet_row="record_no",
            **{name: f"cells[{literal(header)}]" for name, header in _HEADERS.items()},
            cells="cells",
            edition=literal(edition),
        ),
    )


def variable_dictionary_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sheet_name: str = DEFAULT_SHEET_NAME,
) -> DataFrame:
    """Load the population census variable dictionary from the given workbook sheet."""
    workbooks = Tables(spark, data_dir).read("dictionary_workbooks")
    entries = ingest_dictionary(
        workbooks, warehouse or Warehouse.scratch(spark), sheet_name
    )
    return project(
        entries, "file_id", "sheet_row", *_HEADERS, filled_cells="size(cells)"
    )
