"""Ingest the school census into the regional school table and its nine domain tables."""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import count_not_null, literal
from tractwise.functions.text import equals_ignore_case
from tractwise.operators.relational import project, union_all
from tractwise.plans.ingest.outputs import POSITION_COLUMNS, IS_USABLE, report_rejected
from tractwise.session import run_together
from tractwise.sources.delimited import ColumnPredicates
from tractwise.sources.landing import get_latest_files
from tractwise.sources.scans import scan_csv_columns, scan_csv_folder
from tractwise.sources.schemas import SCHOOL_COLUMNS, SCHOOL_DOMAINS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region

SCHOOL_CENSUS_FILE_FILTER = "kind = 'school_census'"
REGIONAL_SCHOOLS_TABLE = "silver/school_census"

# Columns repeated in every domain table so that it can be queried without a join.
_IDENTITY_COLUMNS = ("no_entidade", "co_entidade", "sg_uf", "no_municipio")


def scan_archives(files: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Read the region's records from the basic education CSV in each census archive."""
    return scan_csv_columns(
        files, "basica", SCHOOL_COLUMNS, keep=_build_region_filter(region)
    )


def scan_unpacked(
    spark: SparkSession, folder: str, region: Region = NORTHEAST
) -> DataFrame:
    """Read the region's records from a folder of extracted census CSV files."""
    pattern = "*{basica,Basica,BASICA}*.csv"
    return scan_csv_folder(
        spark, folder, pattern, SCHOOL_COLUMNS, keep=_build_region_filter(region)
    )


def filter_by_region(census: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Keep the schools whose ``no_regiao`` matches the region name, ignoring case."""
    return census.filter(equals_ignore_case("no_regiao", region.name))


def build_domain_writers(
    warehouse: Warehouse, schools: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return one write action per domain table. Narrower tables are coalesced into fewer files."""
    partitions_per_column = max(schools.rdd.getNumPartitions(), 1) / len(
        schools.columns
    )

    def write_domain(domain: str) -> DataFrame:
        columns = dict.fromkeys([*_IDENTITY_COLUMNS, *SCHOOL_DOMAINS[domain]])
        domain_table = schools.selectExpr(*columns).coalesce(
            ceil(partitions_per_column * len(columns))
        )
        return warehouse.write(f"silver/school_domains/{domain}", domain_table)

    return [partial(write_domain, domain) for domain in SCHOOL_DOMAINS]


def ingest_school_census(
    source: DataFrame | str, warehouse: Warehouse, region: Region = NORTHEAST
) -> DataFrame:
    """Write the regional and domain tables, and return the regional table.

    ``source`` is either a DataFrame of files, whose latest archives are read, or a CSV folder path.
    """
    if isinstance(source, str):
        scanned = scan_unpacked(warehouse.spark, source, region)
    else:
        scanned = scan_archives(
            get_latest_files(source, SCHOOL_CENSUS_FILE_FILTER), region
        )
    schools = scanned.filter(IS_USABLE).selectExpr(*POSITION_COLUMNS, *SCHOOL_COLUMNS)
    writers = [
        partial(warehouse.write, REGIONAL_SCHOOLS_TABLE, schools),
        *build_domain_writers(warehouse, schools),
        partial(report_rejected, warehouse, "school_census", scanned),
    ]
    return run_together(warehouse.spark, writers)[0]


def school_census_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    unpacked_census: str | None = None,
) -> DataFrame:
    """Load zipped school census CSV files into the regional table and its nine domain tables.

    ``unpacked_census`` is an optional folder of CSV files to read instead of the landed archives.
    Returns the main fields of each regional record and its count of non-null cells.
    """
    source = unpacked_census or Tables(spark, data_dir).read("landed_files")
    return project(
        ingest_school_census(source, warehouse or Warehouse.scratch(spark)),
        *POSITION_COLUMNS,
        *(
            "co_entidade",
            "no_entidade",
            "sg_uf",
            "co_municipio",
            "ds_endereco",
            "co_cep",
        ),
        *("in_internet", "in_tablet_aluno", "qt_mat_fund"),
        filled_cells=count_not_null(SCHOOL_COLUMNS),
    )


def school_domain_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the wide regional school table into nine domain tables and return stats for each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    schools = filter_by_region(Tables(spark, data_dir).read("school_census"))
    domain_tables = run_together(spark, build_domain_writers(warehouse, schools))
    return union_all(
        project(
            table,
            domain_name=literal(domain),
            row_count="count(*)",
            column_count=literal(len(table.columns)),
            filled_cells=" + ".join(f"count({column})" for column in table.columns),
        )
        for domain, table in zip(SCHOOL_DOMAINS, domain_tables)
    )


def _build_region_filter(region: Region) -> ColumnPredicates:
    return {"no_regiao": lambda cell: equals_ignore_case(cell, region.name)}
