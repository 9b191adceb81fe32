"""Coverage checks for the published documents and drift checks against the next load."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import point_coordinates, is_valid_shape
from tractwise.functions.parsing import finite
from tractwise.functions.sql import any_of, record
from tractwise.operators.relational import (
    aggregate,
    create_constant_table,
    project,
    unpivot,
)
from tractwise.plans.readers import published_areas, published_schools
from tractwise.plans.schools.documents import (
    SCHOOL_DOCUMENTS_TABLE,
    SCHOOL_ID,
    build_documents,
)
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.plans.schools.publishing import select_loadable_documents
from tractwise.plans.socioeconomic.indicators import area_profiles
from tractwise.plans.socioeconomic.publishing import read_stored_profiles
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS

_LEGACY_ROOT_FIELDS = (
    "total_escolas",
    "pct_com_internet",
    "ano_referencia",
    "populacao",
)

# Maps each headline census indicator to its field path in the published block.
_MONITORED_FIELDS = {
    "total_populacao": "populacao.total",
    "pct_agua_rede_geral": "saneamento.pctAguaRedeGeral",
    "pct_esgoto_rede_geral": "saneamento.pctEsgotoRedeGeral",
    "pct_lixo_coletado": "saneamento.pctLixoColetado",
    "taxa_analfabetismo_15_mais": "educacaoPopulacao.taxaAnalfabetismo15Mais",
}


def compute_block_coverage(documents: DataFrame) -> DataFrame:
    """Count the area documents with each block, a valid geometry or legacy fields, per level."""
    counts = aggregate(
        documents,
        ["nivel"],
        documents="count(*)",
        with_educacao="count(educacao)",
        with_socioeconomico="count(socioeconomico)",
        with_both="count(educacao, socioeconomico)",
        with_geometry=f"count_if({is_valid_shape('geometria')})",
        with_legacy=f"count_if({any_of(f'{name} IS NOT NULL' for name in _LEGACY_ROOT_FIELDS)})",
        population="sum(socioeconomico.populacao.total)",
    )
    levels = create_constant_table(
        documents.sparkSession, ["nivel"], [(level,) for level in LEVELS]
    )
    return levels.join(counts, "nivel", "left").fillna(0)


def published_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the published documents with each block, a geometry or legacy fields, per level."""
    return compute_block_coverage(published_areas(Tables(spark, data_dir), warehouse))


def lost_indicator_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the published census values that the next load would overwrite with null.

    Falls back to the warehouse's indicator tables if there is no ``census_themes`` table.
    """
    tables = Tables(spark, data_dir)
    if warehouse is None or tables.has("census_themes"):
        incoming = area_profiles(tables.read("census_themes"), names=_MONITORED_FIELDS)
    else:
        incoming = read_stored_profiles(warehouse, _MONITORED_FIELDS)
    published = published_areas(tables, warehouse).selectExpr(
        *AREA_KEY, "socioeconomico"
    )
    lost_value_exprs = {
        name: f"IF({name} IS NULL, {finite(f'socioeconomico.{path}')}, NULL)"
        for name, path in _MONITORED_FIELDS.items()
    }
    comparison = unpivot(
        published.join(incoming, list(AREA_KEY)),
        AREA_KEY,
        lost_value_exprs,
        values_to="old_value",
    )
    return comparison.filter("old_value IS NOT NULL")


def published_school_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify school documents as unpublished, orphaned, duplicated, stale or unchanged.

    Compares against the most recently built documents if there is no ``school_census`` table.
    """
    tables = Tables(spark, data_dir)
    longitude, latitude = map(finite, point_coordinates("localizacao"))
    comparison_struct = record(
        {
            "name": "escola_nome",
            "network": "dependencia_adm",
            "lon": longitude,
            "lat": latitude,
        }
    )
    if warehouse is None or tables.has("school_census"):
        source_documents = build_documents(geocoded_schools(tables, warehouse))
    else:
        source_documents = warehouse.read(SCHOOL_DOCUMENTS_TABLE)
    documents = source_documents.selectExpr(
        "co_entidade", "escola_id_inep", "escola_nome", "dependencia_adm", "localizacao"
    )
    incoming = project(
        select_loadable_documents(documents),
        school_id="escola_id_inep",
        fresh=comparison_struct,
    )
    published = project(
        published_schools(tables, warehouse),
        school_id=SCHOOL_ID,
        stored=comparison_struct,
    )
    published_by_id = aggregate(
        published.filter("school_id IS NOT NULL"),
        ["school_id"],
        documents="count(*)",
        stored="any_value(stored)",
    )
    return project(
        incoming.join(published_by_id, "school_id", "full"),
        "school_id",
        documents="coalesce(documents, 0)",
        status="CASE WHEN documents IS NULL THEN 'unpublished' WHEN fresh IS NULL THEN 'orphaned'"
        " WHEN documents > 1 THEN 'doubled' WHEN fresh <=> stored THEN 'equal' ELSE 'stale' END",
    )
