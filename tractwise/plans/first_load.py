"""Build the full store from landed files only, and run acceptance checks on it."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.operators.geocoding import Geocoder, GeocodingBatchConfig
from tractwise.operators.merge import OUTCOME_COLUMN
from tractwise.operators.relational import project
from tractwise.plans.analysis.rankings import (
    filter_deprived_neighbourhoods,
    select_lowest_water_coverage,
)
from tractwise.plans.education.run import AREA_STAGES, EducationRun
from tractwise.plans.ingest.postal_codes import ingest_postal_codes
from tractwise.plans.quality.acceptance import (
    NORTHEAST_2022,
    Expectations,
    compute_load_findings,
    report_load,
)
from tractwise.plans.schools.locations import PostalCodeGeocoder
from tractwise.plans.socioeconomic.run import load_census
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, NEIGHBOURHOOD, NORTHEAST, Region


def initial_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    region: Region = NORTHEAST,
    geocoder: Geocoder | None = None,
    pace: GeocodingBatchConfig = GeocodingBatchConfig(),
    unpacked_census: str | None = None,
) -> DataFrame:
    """Build the full store from landed files and return an overview of its area documents.

    No other input table is read. Without a geocoder, geocoding falls back to the landed postal
    codes. An interrupted run can be restarted; it reuses completed boundary layers and cached
    geocoder responses.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = Tables(spark, data_dir, only=("landed_files",))
    run = EducationRun(tables, warehouse, region, list(LEVELS), unpacked_census)
    stage = warehouse.report.stage
    with stage("school_census"):
        run.school_census()
    with stage("indicators"):
        run.indicators()
    with stage("boundaries"):
        run.boundaries()
        run.draw_areas()
    with stage("postal_codes"):
        postal_codes = ingest_postal_codes(tables.read("landed_files"), warehouse)
    with stage("geocoding"):
        run.locate_schools(
            geocoder or PostalCodeGeocoder(project(postal_codes, "*", row_no="0L")),
            pace,
        )
    load_census(
        tables, warehouse, region=region, enforce_gate=False, map_areas=run.map_areas
    )
    with stage("schools"):
        run.load_schools()
    for name, level in AREA_STAGES.items():
        with stage(name):
            run.areas(level)

    documents = run.documents.everything()
    deprived = project(
        filter_deprived_neighbourhoods(documents),
        "cd_area",
        nivel=f"'{NEIGHBOURHOOD}'",
        deprived="true",
    )
    water_ranking = project(
        select_lowest_water_coverage(documents), *AREA_KEY, water_place="place"
    )
    overview = run.documents.overview(
        total_escolas="educacao.totalEscolas",
        pct_com_internet="educacao.pctComInternet",
        media_ideb_anos_iniciais="educacao.mediaIdebAnosIniciais",
        populacao_total="socioeconomico.populacao.total",
        pct_agua_rede_geral="socioeconomico.saneamento.pctAguaRedeGeral",
    )
    ranked = overview.join(deprived, list(AREA_KEY), "left").join(
        water_ranking, list(AREA_KEY), "left"
    )
    return ranked.drop(OUTCOME_COLUMN).fillna({"deprived": False})


def load_acceptance(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    expected: Expectations = NORTHEAST_2022,
) -> DataFrame:
    """Run the initial load, then run acceptance checks on the tables and documents it wrote.

    Findings are returned even if the load is rejected. Use ``accept_load`` to check an existing
    store without reloading it.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_load(spark, data_dir, warehouse, expected.region)
    findings = compute_load_findings(warehouse, expected)
    return project(findings, "*", accepted=str(report_load(warehouse.report, findings)))
