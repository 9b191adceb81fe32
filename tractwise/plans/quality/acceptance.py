"""Acceptance checks that validate a census load against external benchmarks."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tractwise.functions.sql import Sql, array, is_in, literal, record
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import project, union_all
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.ingest.census_themes import THEME_TABLES_DIR
from tractwise.plans.quality.census_inputs import table_inventory
from tractwise.plans.quality.published import compute_block_coverage
from tractwise.plans.socioeconomic.indicators import (
    MAIN_RATES,
    POPULATION,
    area_profiles,
)
from tractwise.plans.socioeconomic.publishing import profile_table, read_stored_profiles
from tractwise.report import Report
from tractwise.session import run_together
from tractwise.sources.schemas import DOWNLOADED_THEMES
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import (
    LEVELS,
    MUNICIPALITY,
    NEIGHBOURHOOD,
    NORTHEAST,
    TRACT,
    Region,
)


@dataclass(frozen=True)
class Expectations:
    """Expected counts and ranges for a region's municipal profiles. All bounds are inclusive."""

    region: Region
    min_municipalities: int
    population: tuple[int, int]
    capitals: Mapping[str, tuple[int, int]]
    municipalities_per_state: Mapping[str, int]
    min_state_percent: int = 95
    percentages: Sequence[str] = MAIN_RATES

    @classmethod
    def from_json(cls, text: str) -> "Expectations":
        """Parse a JSON object with this class's fields; ``region`` has ``name`` and ``states``."""
        fields = json.loads(text)
        region = fields.pop("region")
        return cls(Region(region["name"], tuple(region["states"])), **fields)


# Official counts and population ranges for the Northeast region in the 2022 census.
NORTHEAST_2022 = Expectations(
    region=NORTHEAST,
    min_municipalities=1_794,
    population=(53_000_000, 60_000_000),
    capitals={
        "2304400": (2_400_000, 2_800_000),
        "2507507": (700_000, 900_000),
        "2599999": (500_000, 900_000),
        "2611606": (1_400_000, 1_800_000),
        "2927408": (2_500_000, 3_000_000),
    },
    municipalities_per_state={
        "MA": 217,
        "PI": 224,
        "CE": 184,
        "RN": 167,
        "PB": 223,
        "PE": 185,
        "AL": 102,
        "SE": 75,
        "BA": 417,
    },
)


class AcceptanceError(RuntimeError):
    """Raised when the acceptance check finds errors. ``report`` holds all findings."""

    def __init__(self, report: Report) -> None:
        super().__init__("; ".join(report.messages("error")))
        self.report = report


def reconcile(profiles: DataFrame, expected: Expectations) -> DataFrame:
    """Return one finding per expectation, using a single aggregation over municipal profiles."""
    checks = [
        _build_finding(
            "rows", "ALL", "count(*)", error=f"count(*) < {expected.min_municipalities}"
        ),
        _build_bounds_check(
            "population", "ALL", f"coalesce(sum({POPULATION}), 0)", expected.population
        ),
    ]
    for code, bounds in expected.capitals.items():
        population = f"max({POPULATION}) FILTER (WHERE cd_area = {literal(code)})"
        checks.append(_build_bounds_check("capital", code, population, bounds))
    for state, expected_count in expected.municipalities_per_state.items():
        row_count = f"count_if(uf = {literal(state)})"
        too_few = f"{row_count} * 100 < {expected_count * expected.min_state_percent}"
        checks.append(
            _build_finding(
                "state", state, row_count, error=f"{row_count} = 0", warning=too_few
            )
        )
    for name in expected.percentages:
        invalid_count = f"count_if({name} < 0 OR {name} > 100)"
        checks.append(
            _build_finding(
                "percent",
                name,
                invalid_count,
                f"{invalid_count} > 0",
                f"count({name}) = 0",
                name,
            )
        )
    return _found(profiles, checks)


def _build_bounds_check(
    check: str, subject: str, observed: Sql, bounds: tuple[int, int]
) -> Sql:
    out_of_range = f"{observed} < {bounds[0]} OR {observed} > {bounds[1]}"
    return _build_finding(
        check, subject, observed, error=out_of_range, warning=f"{observed} IS NULL"
    )


def _build_finding(
    check: str,
    subject: str,
    observed: Sql,
    error: Sql,
    warning: Sql = "false",
    range_column: Sql = "NULL",
) -> Sql:
    return record(
        {
            "check_name": literal(check),
            "subject": literal(subject),
            "observed": observed,
            "min_value": f"min(double({range_column}))",
            "max_value": f"max(double({range_column}))",
            "severity": f"CASE WHEN {error} THEN 'error' WHEN {warning} THEN 'warning' ELSE 'ok' END",
        }
    )


def benchmark_reconciliation(
    spark: SparkSession, data_dir: str, expected: Expectations = NORTHEAST_2022
) -> DataFrame:
    """Compare the municipal profiles with expected counts, populations and percentage bounds."""
    themes = Tables(spark, data_dir).read("census_themes")
    indicators = [POPULATION, *expected.percentages]
    return reconcile(
        area_profiles(themes, [MUNICIPALITY], indicators, expected.region), expected
    )


def compute_load_findings(
    warehouse: Warehouse, expected: Expectations = NORTHEAST_2022
) -> DataFrame:
    """Return one finding per ``layer``, check and subject without modifying the stored load."""
    findings_by_layer = {
        "themes": _check_theme_tables(warehouse),
        "indicators": _check_indicator_tables(warehouse, expected),
        "published": _check_area_documents(warehouse, expected),
    }
    return checkpoint(
        union_all(
            df.selectExpr(f"'{layer}' AS layer", "*")
            for layer, df in findings_by_layer.items()
        )
    )


def report_load(report: Report, findings: DataFrame) -> bool:
    """Record the ``compute_load_findings`` output and return True if it contains no errors.

    The findings are collected to the driver; there is only one row per expectation.
    """
    rows = findings.collect()
    for layer in sorted({row.layer for row in rows}):
        _report_findings(report, [row for row in rows if row.layer == layer], layer)
    return all(row.severity != "error" for row in rows)


def accept_load(
    warehouse: Warehouse, expected: Expectations = NORTHEAST_2022
) -> Report:
    """Report all findings for an existing load, then raise ``AcceptanceError`` on any error."""
    if not report_load(warehouse.report, compute_load_findings(warehouse, expected)):
        raise AcceptanceError(warehouse.report)
    return warehouse.report


def _check_theme_tables(warehouse: Warehouse) -> DataFrame:
    subjects = [f"{level}/{theme}" for level in LEVELS for theme in DOWNLOADED_THEMES]
    reader = warehouse.spark.read.schema("file_id bigint")
    theme_tables = [
        project(reader.parquet(warehouse.path(table_name)), source=literal(subject))
        for subject in subjects
        if warehouse.has(table_name := f"{THEME_TABLES_DIR}/{subject}")
    ]
    records = union_all([project(warehouse.spark.range(0), source="''"), *theme_tables])
    return _found(
        records,
        [
            _build_non_empty_check("table", name, f"source = '{name}'")
            for name in subjects
        ],
    )


def _check_indicator_tables(warehouse: Warehouse, expected: Expectations) -> DataFrame:
    profiles = read_stored_profiles(warehouse, [POPULATION, *expected.percentages])
    checks = []
    for level in (NEIGHBOURHOOD, TRACT):
        population = f"coalesce(sum({POPULATION}) FILTER (WHERE nivel = '{level}'), 0)"
        is_empty = f"count_if(nivel = '{level}') = 0"
        checks.append(_build_non_empty_check("rows", level, f"nivel = '{level}'"))
        checks.append(
            _build_finding("population", level, population, "false", warning=is_empty)
        )
    municipal_findings = reconcile(
        profiles.filter(f"nivel = '{MUNICIPALITY}'"), expected
    )
    return municipal_findings.union(_found(profiles, checks))


def _check_area_documents(warehouse: Warehouse, expected: Expectations) -> DataFrame:
    is_municipality = f"nivel = '{MUNICIPALITY}'"
    checks = [
        _build_finding(
            "documents", MUNICIPALITY, f"count_if({is_municipality})", "false"
        )
    ]
    for level in (NEIGHBOURHOOD, TRACT):
        checks.append(_build_non_empty_check("documents", level, f"nivel = '{level}'"))
    for level in LEVELS:
        block_count = f"count_if(nivel = '{level}' AND socioeconomico IS NOT NULL)"
        conditions = [
            f"{block_count} = 0",
            f"{block_count} < {expected.min_municipalities}",
        ]
        conditions = conditions if level == MUNICIPALITY else ["false"]
        checks.append(
            _build_finding("with_socioeconomico", level, block_count, *conditions)
        )
    for code, (low, high) in expected.capitals.items():
        is_capital = f"{is_municipality} AND cd_area = {literal(code)}"
        population = f"max(socioeconomico.populacao.total) FILTER (WHERE {is_capital})"
        in_range = f"coalesce({population} >= {low} AND {population} <= {high}, false)"
        checks.append(
            _build_finding(
                "capital", code, population, "false", warning=f"NOT {in_range}"
            )
        )
    empty_inputs = Tables(warehouse.spark, warehouse.root, only=())
    return _found(AreaDocuments(empty_inputs, warehouse).everything(), checks)


def _build_non_empty_check(check: str, subject: str, condition: Sql) -> Sql:
    row_count = f"count_if({condition})"
    return _build_finding(
        check, subject, row_count, "false", warning=f"{row_count} = 0"
    )


def _found(df: DataFrame, checks: Sequence[Sql]) -> DataFrame:
    return project(df, findings=array(checks)).selectExpr("inline(findings)")


def run_acceptance(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    expected: Expectations = NORTHEAST_2022,
) -> Report:
    """Validate the input tables, municipal profiles and published documents.

    Reports every finding, then raises ``AcceptanceError`` if any is an error. If the warehouse
    holds a census load, that load is validated instead of the input tables.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if not tables.has("census_themes") or any(
        map(warehouse.has, map(profile_table, LEVELS))
    ):
        return accept_load(warehouse, expected)
    report = warehouse.report
    documents = AreaDocuments(tables, warehouse)
    capitals = documents.current(MUNICIPALITY).filter(
        is_in("cd_area", expected.capitals)
    )
    checks = (
        table_inventory(tables.read("census_themes"), expected.region),
        benchmark_reconciliation(spark, data_dir, expected),
        compute_block_coverage(documents.everything()),
        capitals.selectExpr("cd_area", "socioeconomico.populacao.total"),
    )
    # Safe to collect: each result has one row per expected table, expectation, level or capital.
    inventory, findings, coverage, populations = run_together(
        spark, [df.collect for df in checks]
    )
    _report_inventory(report, inventory)
    _report_findings(report, findings, "benchmark")
    _report_documents(report, coverage, dict(populations), expected)
    if report.messages("error"):
        raise AcceptanceError(report)
    return report


def _report_inventory(report: Report, inventory: list[Row]) -> None:
    for table in inventory:
        report.record(
            f"inventory/{table.nivel}/{table.tema}", regional_rows=table.regional_rows
        )
        if table.status != "ok":
            report.warn(
                "inventory", f"{table.nivel}/{table.tema} has no rows of the region"
            )


def _report_findings(report: Report, findings: list[Row], step: str) -> None:
    for *_, check, subject, observed, _, _, severity in findings:
        report.record(f"{step}/{check}/{subject}", observed=observed)
        if severity != "ok":
            log = report.error if severity == "error" else report.warn
            log(step, f"the {check} check of {subject} found {observed}")


def _report_documents(
    report: Report,
    coverage: list[Row],
    populations: dict[str, int | None],
    expected: Expectations,
) -> None:
    for row in coverage:
        report.record(f"coverage/{row.nivel}", **row.asDict())
        if not row.with_socioeconomico:
            report.error("coverage", f"no {row.nivel} document has a census block")
    for code, (low, high) in expected.capitals.items():
        if populations.get(code) is None:
            report.warn("coverage", f"capital {code} has no published population")
        elif not low <= populations[code] <= high:
            report.error(
                "coverage",
                f"capital {code} is published with {populations[code]} people",
            )
