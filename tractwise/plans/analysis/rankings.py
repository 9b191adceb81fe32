"""Ranking and filter queries on the nested fields of the published area documents."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import finite
from tractwise.operators.ranking import top_k_per_group
from tractwise.operators.relational import project
from tractwise.plans.readers import published_areas
from tractwise.plans.socioeconomic.indicators import (
    ILLITERACY,
    SEWERAGE,
    WATER,
    is_deprived,
)
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NEIGHBOURHOOD


def select_lowest_water_coverage(documents_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` areas per level with the lowest mains water coverage.

    Ties are broken by ascending area code.
    """
    coverage_df = project(
        documents_df,
        *("nivel", "cd_area", "nome"),
        pct_agua_rede_geral=finite("socioeconomico.saneamento.pctAguaRedeGeral"),
        populacao_total="socioeconomico.populacao.total",
    )
    ranked_df = top_k_per_group(
        coverage_df.filter(f"{WATER} IS NOT NULL"), ["nivel"], [WATER, "cd_area"], limit
    )
    return ranked_df.selectExpr(
        "nivel", "place", "cd_area", "nome", WATER, "populacao_total"
    )


def filter_deprived_neighbourhoods(documents_df: DataFrame) -> DataFrame:
    """Return the neighbourhoods with high illiteracy and low sewerage coverage."""
    return project(
        documents_df.filter(f"nivel = '{NEIGHBOURHOOD}'"),
        *("cd_area", "nome", "cd_municipio"),
        taxa_analfabetismo_15_mais=finite(
            "socioeconomico.educacaoPopulacao.taxaAnalfabetismo15Mais"
        ),
        pct_esgoto_rede_geral=finite("socioeconomico.saneamento.pctEsgotoRedeGeral"),
        total_escolas="educacao.totalEscolas",
        pct_com_internet=finite("educacao.pctComInternet"),
    ).filter(is_deprived(ILLITERACY, SEWERAGE))


def worst_water_areas(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the ``limit`` published areas per level with the lowest mains water coverage."""
    return select_lowest_water_coverage(
        published_areas(Tables(spark, data_dir), warehouse), limit
    )


def deprived_neighbourhoods(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return published neighbourhoods with high illiteracy and low sewerage, with school metrics."""
    return filter_deprived_neighbourhoods(
        published_areas(Tables(spark, data_dir), warehouse)
    )
