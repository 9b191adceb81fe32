"""End-to-end population census pipeline, from downloaded archives to published area documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.ingest.boundaries import ingest_boundaries
from tractwise.plans.ingest.census_themes import to_census_themes_schema, ingest_themes
from tractwise.plans.quality.census_inputs import municipal_gate_passes
from tractwise.plans.socioeconomic.indicators import (
    FORMULAS,
    PROFILE_INDICATORS,
    area_profiles,
)
from tractwise.plans.socioeconomic.publishing import publish_levels
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS, MUNICIPALITY, NORTHEAST, Region


def load_census(
    tables: Tables,
    warehouse: Warehouse,
    levels: Sequence[str] = LEVELS,
    region: Region = NORTHEAST,
    enforce_gate: bool = True,
    with_dwellings: bool = False,
    map_areas: DataFrame | None = None,
) -> DataFrame:
    """Ingest, compute and publish the given levels, and return an overview of the area documents.

    The municipal themes must pass input validation before anything is published; if
    ``enforce_gate`` is false, a failure is only reported. An interrupted run is safe to rerun.
    The dwelling count has always been published as null; ``with_dwellings`` populates it.
    If there is no ``boundaries`` table, geometries are read from the landed boundary files. Pass
    ``map_areas`` to reuse geometries that have already been prepared for maps.
    """
    report = warehouse.report
    with report.stage("ingest"):
        records_df = ingest_themes(
            tables.read("landed_files"), warehouse, region, levels
        )
        if not tables.has("boundaries"):
            ingest_boundaries(tables.read("landed_files"), warehouse)
    themes_df = to_census_themes_schema(records_df)
    if MUNICIPALITY in levels:
        with report.stage("input_gate"):
            if not municipal_gate_passes(themes_df, report, region) and enforce_gate:
                raise ValueError(
                    "The municipal census themes are incomplete or inconsistent."
                )
    indicator_names = FORMULAS if with_dwellings else PROFILE_INDICATORS
    profiles = {
        level: area_profiles(themes_df, [level], indicator_names, region)
        for level in levels
    }
    with report.stage("publishing"):
        return publish_levels(profiles, tables, warehouse, map_areas)


def run_socioeconomic(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    levels: Sequence[str] = LEVELS,
    region: Region = NORTHEAST,
    enforce_gate: bool = True,
    with_dwellings: bool = False,
) -> DataFrame:
    """Run the census pipeline from raw archives, aborting by default if input validation fails."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_census(tables, warehouse, levels, region, enforce_gate, with_dwellings)


def run_socioeconomic_report_only(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the census pipeline from raw archives, publishing even if the input is incomplete.

    Equivalent to ``run_socioeconomic`` with validation failures reported but not enforced.
    """
    return run_socioeconomic(spark, data_dir, warehouse, enforce_gate=False)
