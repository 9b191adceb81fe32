"""Structured Streaming jobs.

Each job processes the input that has arrived since its last run on the same warehouse, then stops
and returns the current result. Results are independent of batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import is_valid_point
from tractwise.operators.geocoding import ADDRESS_COLUMN
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
)
from tractwise.operators.spatial import COORDINATE_COLUMNS
from tractwise.plans.geography.layers import get_or_build_spatial_index
from tractwise.plans.ingest.outputs import POSITION_COLUMNS, report_rejected
from tractwise.plans.ingest.school_census import (
    SCHOOL_CENSUS_FILE_FILTER,
    filter_by_region,
    scan_archives,
)
from tractwise.plans.yearly.records import PASS_RATE_COLUMN, latest_per_school, measure
from tractwise.sources.landing import RECORD_SORT_KEY
from tractwise.sources.schemas import SCHEMAS, SCHOOL_COLUMNS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.streaming.upserts import UpsertTable
from tractwise.territory import TRACT

FILES_PER_BATCH = 1_000


def stream_school_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert newly landed census archives and errata into the regional school table.

    Returns the latest record for each school, with its version count in ``versions``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def get_latest_records(records_df: DataFrame) -> DataFrame:
        return last_per_key(
            records_df, ["co_entidade"], RECORD_SORT_KEY, versions="sum(versions)"
        )

    def read_archives(files_df: DataFrame, batch_id: int) -> DataFrame:
        scanned_df = scan_archives(files_df)
        report_rejected(warehouse, f"school_census_stream/batch={batch_id}", scanned_df)
        return project(
            filter_by_region(scanned_df),
            *POSITION_COLUMNS,
            *SCHOOL_COLUMNS,
            versions="1L",
        )

    schema = (
        f"file_id bigint, record_no bigint, versions bigint, {SCHEMAS['school_census']}"
    )
    school_table = UpsertTable(warehouse, "school_census", schema, get_latest_records)
    landed_files_df = Tables(spark, data_dir).stream("landed_files", files_per_batch)
    school_table.follow(
        landed_files_df.filter(SCHOOL_CENSUS_FILE_FILTER), read_archives
    )
    return school_table.read().selectExpr(
        "co_entidade",
        *POSITION_COLUMNS,
        "versions",
        "sg_uf",
        "in_internet",
        "qt_mat_fund",
    )


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each school's latest yearly indicators and aggregate them by municipality."""
    warehouse = warehouse or Warehouse.scratch(spark)
    schema = SCHEMAS["yearly_indicators"]
    indicator_table = UpsertTable(
        warehouse, "latest_indicators", schema, latest_per_school
    )
    indicator_table.follow(
        Tables(spark, data_dir).stream("yearly_indicators", files_per_batch)
    )
    return aggregate(
        indicator_table.read().filter("id_municipio IS NOT NULL"),
        ["id_municipio"],
        schools="count(*)",
        newest_year="max(ano)",
        mean_aprovacao=f"avg({measure(PASS_RATE_COLUMN)})",
    )


def stream_geocodes_by_tract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Spatially join incoming geocoder responses to tracts and count the addresses per tract.

    A response that matches no tract is stored with a null tract, so that it still supersedes older
    responses for the same address.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    tract_index = get_or_build_spatial_index(
        tables.read("boundaries"), [TRACT], warehouse
    )

    def assign_tracts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        responses_df = last_per_key(batch_df, [ADDRESS_COLUMN])
        matches_df = tract_index.spots_in_areas(responses_df.filter(is_valid_point()))
        joined_df = skew_safe_join(responses_df, matches_df, COORDINATE_COLUMNS)
        return checkpoint(
            project(joined_df, "row_no", ADDRESS_COLUMN, cd_setor="cd_area")
        )

    def filter_latest_responses(df: DataFrame) -> DataFrame:
        latest_df = aggregate(df, [ADDRESS_COLUMN], row_no="max(row_no)").drop(
            ADDRESS_COLUMN
        )
        return df.join(latest_df, "row_no", "left_semi")

    schema = f"row_no bigint, {ADDRESS_COLUMN} string, cd_setor string"
    address_table = UpsertTable(
        warehouse, "address_tracts", schema, filter_latest_responses
    )
    address_table.follow(tables.stream("geocode_cache", files_per_batch), assign_tracts)
    return aggregate(
        address_table.read().filter("cd_setor IS NOT NULL"),
        ["cd_setor"],
        addresses="count(*)",
        last_row_no="max(row_no)",
    )
