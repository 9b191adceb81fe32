"""Audit the variables in the delivered census files against the data dictionary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import number, trimmed
from tractwise.functions.sql import array, is_in, literal
from tractwise.operators.relational import aggregate, last_per_key, project
from tractwise.plans.ingest.census_themes import ingest_themes
from tractwise.plans.ingest.dictionary import ingest_dictionary
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS

_VARIABLE_NAME_PATTERN = literal(r"^[Vv][0-9]+\z")
_SUPPRESSION_MARKER = "X"
_COUNT_COLUMNS = ("files", "number_cells", "suppressed_cells", "other_cells")
_VARIABLE_KEY = ["nivel", "variavel"]


def profile_delivered_variables(records: DataFrame) -> DataFrame:
    """Profile theme records per level and variable: file count, cell counts by type and range."""
    cells = project(
        records.filter(is_in("nivel", LEVELS))
        .selectExpr("nivel", "file_id", "explode(cells) AS (name, cell)")
        .filter(f"name RLIKE {_VARIABLE_NAME_PATTERN}"),
        "nivel",
        "file_id",
        variavel="upper(name)",
        value=number("cell", decimal_comma=True),
        suppressed=f"{trimmed('cell')} <=> '{_SUPPRESSION_MARKER}'",
    )
    return aggregate(
        cells,
        _VARIABLE_KEY,
        files="count(DISTINCT file_id)",
        number_cells="count(value)",
        suppressed_cells="count_if(suppressed)",
        other_cells="count_if(value IS NULL AND NOT suppressed)",
        min_value="min(value)",
        max_value="max(value)",
    )


def audit_variables(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Full outer join ``profile_delivered_variables`` with the latest dictionary entries."""
    variable_code = trimmed("variavel")
    entries = project(
        dictionary.filter(f"{variable_code} RLIKE {_VARIABLE_NAME_PATTERN}"),
        *("file_id", "sheet_row", "descricao"),
        variavel=f"upper({variable_code})",
    )
    documented = project(
        last_per_key(entries, ["variavel"], "struct(file_id, sheet_row)"),
        "*",
        nivel=f"explode({array(map(literal, LEVELS))})",
    )
    return project(
        documented.join(profile_delivered_variables(records), _VARIABLE_KEY, "full"),
        *_VARIABLE_KEY,
        "descricao",
        status="CASE WHEN files IS NULL THEN 'undelivered' WHEN sheet_row IS NULL"
        " THEN 'undocumented' ELSE 'documented' END",
        **{name: f"coalesce({name}, 0)" for name in _COUNT_COLUMNS},
        min_value="min_value",
        max_value="max_value",
    )


def census_variable_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find renamed or undelivered census variables and count suppressed cells per variable."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_tasks = [
        partial(ingest_themes, tables.read("landed_files"), warehouse),
        partial(ingest_dictionary, tables.read("dictionary_workbooks"), warehouse),
    ]
    return audit_variables(*run_together(spark, ingest_tasks))
