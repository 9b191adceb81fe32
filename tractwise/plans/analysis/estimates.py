"""Tract and school models: clustering, regression and estimation of missing scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import all_not_null
from tractwise.operators.lineage import checkpoint
from tractwise.operators.models import (
    cluster,
    fit_linear_regression,
    impute_mean,
    standardise_columns,
)
from tractwise.operators.relational import project
from tractwise.plans.schools.indicators import indicator_records
from tractwise.plans.schools.stages import PRIMARY
from tractwise.plans.socioeconomic.indicators import (
    ILLITERACY,
    MAIN_RATES,
    SEWERAGE,
    WATER,
    area_profiles,
)
from tractwise.sources.tables import Tables
from tractwise.territory import TRACT

_ILLITERACY_PREDICTORS = (WATER, SEWERAGE, "pct_lixo_coletado", "pct_idosos_60_mais")

# The pass, failure and dropout rates sum to 100, so they are collinear and need regularisation.
_IDEB_PENALTY = 10.0


def _read_tract_indicators(
    spark: SparkSession, data_dir: str, indicators: Sequence[str]
) -> DataFrame:
    profiles_df = area_profiles(
        Tables(spark, data_dir).read("census_themes"), [TRACT], indicators
    )
    return profiles_df.selectExpr("cd_area AS cd_setor", *indicators)


def tract_typology(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster tracts into socioeconomic types using k-means on their standardised rates."""
    tracts_df = checkpoint(
        _read_tract_indicators(spark, data_dir, MAIN_RATES).filter(
            all_not_null(MAIN_RATES)
        )
    )
    clustered_df = cluster(
        tracts_df, standardise_columns(tracts_df, MAIN_RATES), num_clusters
    )
    return clustered_df.selectExpr("cd_setor", "cluster AS type_id", "distance")


def illiteracy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tract illiteracy on sanitation and age structure; return predictions and residuals."""
    tracts_df = _read_tract_indicators(
        spark, data_dir, [*_ILLITERACY_PREDICTORS, ILLITERACY]
    )
    tracts_df = checkpoint(tracts_df.filter(all_not_null(_ILLITERACY_PREDICTORS)))
    prediction_expr = fit_linear_regression(
        tracts_df, _ILLITERACY_PREDICTORS, ILLITERACY
    )
    return project(
        tracts_df,
        "cd_setor",
        observed=ILLITERACY,
        predicted=prediction_expr,
        residual=f"round({ILLITERACY} - {prediction_expr}, 3)",
    )


def ideb_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the primary-school quality index (IDEB) from a school's other measures.

    Labelled schools whose ID ends in 0 or 5 are held out for evaluation, with the role ``test``.
    """
    feature_cols = PRIMARY.measures
    schools_df = project(
        indicator_records(Tables(spark, data_dir).read("indicator_sheets")),
        f"{PRIMARY.block}.*",
        co_entidade="id_escola",
        observed=PRIMARY.ideb,
        role=f"CASE WHEN {PRIMARY.ideb} IS NULL THEN 'unlabelled'"
        " WHEN right(id_escola, 1) IN ('0', '5') THEN 'test' ELSE 'train' END",
    )
    schools_df = checkpoint(
        schools_df.filter(f"coalesce({', '.join(feature_cols)}) IS NOT NULL")
    )
    train_df = schools_df.filter("role = 'train'")
    prediction_expr = fit_linear_regression(
        train_df, impute_mean(train_df, feature_cols), "observed", _IDEB_PENALTY
    )
    return project(
        project(schools_df, "*", estimate=prediction_expr),
        *("co_entidade", "role", "observed"),
        predicted="CASE WHEN estimate < 0 THEN 0 WHEN estimate > 10 THEN 10 ELSE estimate END",
    )
