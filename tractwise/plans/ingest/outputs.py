"""Shared ingest outputs: rejected-file reports and tables that preserve the source columns."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, any_of, identifier, literal
from tractwise.operators.relational import aggregate, project
from tractwise.sources.warehouse import Warehouse

IS_USABLE = "problem IS NULL"
POSITION_COLUMNS = ("file_id", "record_no")


def report_rejected(warehouse: Warehouse, source: str, scanned: DataFrame) -> None:
    """Write each unusable file in a scan, with its rejection reason, to ``rejected/<source>``."""
    table_name = f"rejected/{source}"
    rejected = scanned.filter(f"NOT {IS_USABLE}")
    warehouse.write(
        table_name,
        project(rejected, "file_id", "file_path", "problem", severity="'error'"),
    )
    if rejected_count := warehouse.report.figures[table_name]["rows"]:
        warehouse.report.error(
            source,
            f"{rejected_count} unusable file(s), listed in {warehouse.path(table_name)}",
        )


def with_catch_all_table(table_filters: Mapping[str, Sql]) -> dict[str, Sql]:
    """Add an ``unassigned`` table for unmatched records, so that mislabelled data is not dropped."""
    return {
        **table_filters,
        "unassigned": f"NOT coalesce({any_of(table_filters.values())}, false)",
    }


def cells_as_struct(names: Iterable[str]) -> Sql:
    """Build an expression that extracts the named ``cells`` entries as a struct of strings.

    Looking up hundreds of keys would scan the map once per key; the JSON round trip is linear.
    """
    schema = ", ".join(f"{identifier(name)} string" for name in names)
    return f"from_json(to_json(cells), {literal(schema)})"


def build_source_table_writers(
    warehouse: Warehouse,
    folder: str,
    records: DataFrame,
    key_column: str,
    table_filters: Mapping[str, Sql],
) -> list[Callable[[], DataFrame]]:
    """Return one action per table in ``folder`` that writes it with all of its source columns.

    ``table_filters`` maps each table name to the predicate that selects its records. An empty table
    is written only if it already exists, to clear data from a previous run.
    """
    table_filters = {
        f"{folder}/{name}": predicate
        for name, predicate in with_catch_all_table(table_filters).items()
    }
    headers = _collect_headers(
        records, table_filters, reserved=(*POSITION_COLUMNS, key_column)
    )

    def write_table(name: str) -> DataFrame:
        rows = records.filter(table_filters[name])
        columns = [*POSITION_COLUMNS, key_column]
        if headers.get(name):
            columns.append(f"inline(array({cells_as_struct(headers[name])}))")
        return warehouse.write(name, rows.selectExpr(*columns))

    return [
        partial(write_table, name)
        for name in table_filters
        if name in headers or warehouse.has(name)
    ]


def _collect_headers(
    records: DataFrame, table_filters: Mapping[str, Sql], reserved: Iterable[str]
) -> dict[str, list[str]]:
    """Return each non-empty table's source columns in file order, deduplicated case-insensitively."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {literal(name)}"
        for name, predicate in table_filters.items()
    )
    record_headers = project(
        records, target=f"CASE {when_clauses} END", header="map_keys(cells)"
    )
    exploded = record_headers.filter("target IS NOT NULL").selectExpr(
        "target", "posexplode(header)"
    )
    column_positions = aggregate(
        exploded, ["target", "col"], pos="min(pos)"
    ).selectExpr("pos", "target", "col")
    headers: dict[str, dict[str, str]] = {}
    for _, table, name in sorted(column_positions.collect()):
        header = headers.setdefault(table, {})
        if name and name.lower() not in reserved:
            header.setdefault(name.lower(), name)
    return {table: list(header.values()) for table, header in headers.items()}
