"""Cross-domain analysis of school and household indicators by municipality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import percent, snap_to_zero
from tractwise.functions.parsing import whole
from tractwise.functions.sql import all_not_null, literal
from tractwise.operators import statistics
from tractwise.operators.lineage import checkpoint
from tractwise.operators.models import min_max_scale
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import (
    aggregate,
    create_constant_table,
    project,
    unpivot,
)
from tractwise.plans.analysis.distributions import compare_indicators
from tractwise.plans.schools.eligibility import RURAL, filter_eligible_schools
from tractwise.plans.socioeconomic.indicators import (
    ILLITERACY,
    MAIN_INDICATORS,
    POPULATION,
    SEWERAGE,
    WATER,
    area_profiles,
)
from tractwise.sources.tables import Tables
from tractwise.territory import MUNICIPALITY

# Maps each facility percentage to the school census flag it is computed from.
_FACILITY_COLUMNS = {
    "pct_escola_internet": "in_internet",
    "pct_escola_biblioteca": "in_biblioteca",
    "pct_escola_lab_info": "in_laboratorio_informatica",
    "pct_escola_agua": "in_agua_potavel",
    "pct_escola_esgoto": "in_esgoto_rede_publica",
    "pct_escola_lixo": "in_lixo_servico_coleta",
}
_LEARNING_FACILITIES = (
    "pct_escola_internet",
    "pct_escola_biblioteca",
    "pct_escola_lab_info",
)

# The (school indicator, census indicator) pairs to test for correlation.
_CORRELATION_PAIRS = (
    *(
        (name, ILLITERACY)
        for name in ("pct_escolas_rurais", "mat_eja", *_LEARNING_FACILITIES)
    ),
    ("pct_escolas_rurais", WATER),
    ("pct_escola_agua", WATER),
    ("pct_escola_esgoto", SEWERAGE),
    ("pct_escola_lixo", "pct_lixo_coletado"),
)
_QUARTILE_COMPARISON_INDICATORS = (
    *_LEARNING_FACILITIES,
    "pct_escola_esgoto",
    "pct_escolas_rurais",
    WATER,
    SEWERAGE,
    "pct_responsavel_feminino",
)
_STATE_COMPARISON_INDICATORS = (*_LEARNING_FACILITIES, "pct_escola_esgoto", ILLITERACY)
_MOST_VULNERABLE_COUNT = 10


def cross_domain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ten census indicators with ten school indicators by municipality."""
    tables = Tables(spark, data_dir)
    school_metrics_df = aggregate(
        filter_eligible_schools(tables.read("school_census")),
        [f"{whole('co_municipio')} AS code"],
        total_escolas="count(*)",
        total_matriculas_fund=f"coalesce(sum({whole('qt_mat_fund')}), 0)",
        mat_eja=f"coalesce(sum({whole('qt_mat_eja')}), 0)",
        pct_escolas_rurais=percent(
            f"count_if({whole('tp_localizacao')} = {RURAL})", "count(*)"
        ),
        **{
            name: percent(f"count_if({whole(flag)} = 1)", "count(*)")
            for name, flag in _FACILITY_COLUMNS.items()
        },
    )
    profiles_df = area_profiles(
        tables.read("census_themes"), [MUNICIPALITY], MAIN_INDICATORS
    )
    census_df = project(
        profiles_df, "cd_area AS cd_mun", "uf", *MAIN_INDICATORS, code=whole("cd_area")
    )
    return census_df.join(school_metrics_df, "code").drop("code")


def state_mean_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's gap to its state mean for school facilities and illiteracy."""
    long_df = unpivot(
        cross_domain_table(spark, data_dir),
        ["cd_mun", "uf"],
        _STATE_COMPARISON_INDICATORS,
    )
    # Small enough to broadcast: one row per state and indicator.
    state_means_df = aggregate(
        long_df, ["uf", "indicator"], state_mean="avg(value)"
    ).hint("broadcast")
    return project(
        long_df.join(state_means_df, ["uf", "indicator"]),
        *("cd_mun", "indicator", "uf", "value AS area_value", "state_mean"),
        gap=snap_to_zero("value - state_mean"),
    )


def cross_domain_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test correlations between school and household indicators across municipalities."""
    join_keys = ["column_a", "column_b"]
    correlations_df = statistics.compute_correlations(
        cross_domain_table(spark, data_dir), [], _CORRELATION_PAIRS
    )
    return (
        create_constant_table(spark, join_keys, _CORRELATION_PAIRS)
        .join(correlations_df, join_keys, "left")
        .fillna({"n": 0})
        .withColumnsRenamed(
            {"column_a": "school_indicator", "column_b": "census_indicator"}
        )
    )


def illiteracy_quartile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indicators between municipalities in the bottom and top illiteracy quartiles."""
    indicators_df = cross_domain_table(spark, data_dir).selectExpr(
        ILLITERACY, *_QUARTILE_COMPARISON_INDICATORS
    )
    indicators_df = checkpoint(indicators_df)
    quartiles = statistics.compute_quantiles(
        project(indicators_df, value=ILLITERACY), []
    ).first()
    bucketed_df = project(
        indicators_df,
        "*",
        quarter=f"CASE WHEN {ILLITERACY} <= {literal(quartiles.q1)} THEN 'low'"
        f" WHEN {ILLITERACY} > {literal(quartiles.q3)} THEN 'high' END",
    )
    return compare_indicators(
        bucketed_df, _QUARTILE_COMPARISON_INDICATORS, "quarter", ("low", "high")
    ).selectExpr(
        *("indicator", "n_low", "n_high", "mean_low", "mean_high"),
        f"{snap_to_zero('mean_high - mean_low')} AS difference",
        *("h", "p_value"),
    )


def with_composite_score(
    areas_df: DataFrame, risk_cols: Sequence[str], protective_cols: Sequence[str]
) -> DataFrame:
    """Add a 0-100 ``score``: the mean of the min-max scaled columns, inverting ``protective_cols``.

    Rows with a null in any of these columns are dropped.
    """
    complete_df = checkpoint(
        areas_df.filter(all_not_null([*risk_cols, *protective_cols]))
    )
    scaled_exprs = min_max_scale(complete_df, [*risk_cols, *protective_cols])
    terms = [
        *scaled_exprs[: len(risk_cols)],
        *(f"(1 - {expr})" for expr in scaled_exprs[len(risk_cols) :]),
    ]
    return project(
        complete_df, "*", score=f"({' + '.join(terms)}) / {len(terms)} * 100"
    )


def vulnerability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by illiteracy and lack of household water, sewerage and school sewerage."""
    output_cols = ("cd_mun", "uf", POPULATION)
    protective_cols = (WATER, SEWERAGE, "pct_escola_esgoto")
    indicators_df = cross_domain_table(spark, data_dir).selectExpr(
        *output_cols, ILLITERACY, *protective_cols
    )
    scored_df = with_composite_score(indicators_df, [ILLITERACY], protective_cols)
    with_sort_key_df = project(
        scored_df, *output_cols, "score", descending="-round(score, 6)"
    )
    ranked_df = with_running_total(with_sort_key_df, [], ["descending", "cd_mun"])
    return project(
        ranked_df,
        *output_cols,
        "score",
        place="running",
        top_ten=f"running <= {_MOST_VULNERABLE_COUNT}",
    )
