"""Compute the 41 education metrics for any grouping of schools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import exact_mean, share, sum_or_zero
from tractwise.functions.nested import field_paths
from tractwise.functions.parsing import whole
from tractwise.functions.sql import Sql
from tractwise.operators.relational import aggregate, project
from tractwise.plans.schools.eligibility import filter_eligible_schools
from tractwise.plans.schools.indicators import extract_school_measures
from tractwise.plans.schools.stages import (
    LOWER_SECONDARY,
    PRESCHOOL,
    PRIMARY,
    UPPER_SECONDARY,
)
from tractwise.sources.tables import Tables

COUNT_METRICS = ("total_escolas", "total_matriculas")

# Maps each share metric to the school census flag it is computed from.
SHARE_METRICS = {
    "pct_com_agua_potavel": "in_agua_potavel",
    "pct_com_energia_publica": "in_energia_rede_publica",
    "pct_com_esgoto_rede_publica": "in_esgoto_rede_publica",
    "pct_com_coleta_lixo": "in_lixo_servico_coleta",
    "pct_com_internet": "in_internet",
    "pct_com_internet_alunos": "in_internet_alunos",
    "pct_com_biblioteca": "in_biblioteca",
    "pct_com_laboratorio_informatica": "in_laboratorio_informatica",
    "pct_com_laboratorio_ciencias": "in_laboratorio_ciencias",
    "pct_com_quadra_esportes": "in_quadra_esportes",
    "pct_com_cozinha": "in_cozinha",
    "pct_com_refeitorio": "in_refeitorio",
    "pct_sem_acessibilidade": "in_acessibilidade_inexistente",
}

_STAGES_BY_LONG_SUFFIX = {
    "anos_iniciais": PRIMARY,
    "anos_finais": LOWER_SECONDARY,
    "ensino_medio": UPPER_SECONDARY,
}
_STAGES_BY_SHORT_SUFFIX = {"ai": PRIMARY, "af": LOWER_SECONDARY, "em": UPPER_SECONDARY}


def _build_mean_metrics(
    measure: str, metric_name: str, stages_by_suffix: dict
) -> dict[str, str]:
    return {
        f"media_{metric_name}_{suffix}": f"{stage.block}.{measure}"
        for suffix, stage in stages_by_suffix.items()
    }


# Maps each mean metric to the field it averages in a school's indicator record or results.
MEAN_METRICS = {
    **{f"media_{stage.ideb}": stage.ideb for stage in _STAGES_BY_LONG_SUFFIX.values()},
    **_build_mean_metrics("afd", "afd", _STAGES_BY_LONG_SUFFIX),
    **_build_mean_metrics("tdi", "tdi", _STAGES_BY_LONG_SUFFIX),
    "media_inse": "inse_valor",
    **_build_mean_metrics("taxa_aprovacao", "taxa_aprovacao", _STAGES_BY_SHORT_SUFFIX),
    **_build_mean_metrics("taxa_abandono", "taxa_abandono", _STAGES_BY_SHORT_SUFFIX),
    **_build_mean_metrics("horas_aula_diarias", "horas_aula", _STAGES_BY_SHORT_SUFFIX),
    **_build_mean_metrics("alunos_por_turma", "alunos_turma", _STAGES_BY_SHORT_SUFFIX),
    **_build_mean_metrics(
        "docentes_superior",
        "docentes_superior",
        {"ei": PRESCHOOL, **_STAGES_BY_SHORT_SUFFIX},
    ),
}
METRICS = (*COUNT_METRICS, *SHARE_METRICS, *MEAN_METRICS)

# Adult education is excluded from an area's enrolment total.
_ENROLMENT_COLUMNS = ("qt_mat_inf", "qt_mat_fund", "qt_mat_med")
_NETWORK_GROUP_KEYS = ("sg_uf", "dependencia", "zona")


def with_measures(schools_df: DataFrame, source_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left join the ``MEAN_METRICS`` fields available in each source, keyed by ``id_escola``."""
    for source_df in source_dfs:
        available_paths = {
            path
            for field in source_df.schema
            for path, _ in field_paths(field.name, field.dataType)
        }
        measure_paths = {
            name: path for name, path in MEAN_METRICS.items() if path in available_paths
        }
        measures_df = project(source_df, co_entidade="id_escola", **measure_paths)
        schools_df = schools_df.join(measures_df, "co_entidade", "left")
    return schools_df


def get_metric_input_columns(schools_df: DataFrame) -> list[str]:
    """Return the columns of ``schools_df`` that are used to compute the metrics."""
    input_cols = {*_ENROLMENT_COLUMNS, *SHARE_METRICS.values(), *MEAN_METRICS}
    return [column for column in schools_df.columns if column in input_cols]


def compute_education_metrics(
    schools_df: DataFrame, group_cols: Sequence[str], **extra_aggs: Sql
) -> DataFrame:
    """Return one row per group with the aggregates in ``extra_aggs`` and all ``METRICS``.

    Schools with a null grouping key are dropped. Null flags count as false, and null measures are
    ignored. A share or mean metric is null if its input column is missing from the schema.
    """
    available_cols = {column.lower() for column in schools_df.columns}
    enrolment_expr = sum_or_zero(
        ["0L", *(whole(name) for name in _ENROLMENT_COLUMNS if name in available_cols)]
    )
    metric_exprs = dict.fromkeys(METRICS, "double(NULL)")
    metric_exprs |= {
        "total_escolas": "count(*)",
        "total_matriculas": f"sum({enrolment_expr})",
    }
    metric_exprs |= {
        name: share(f"count_if({whole(flag)} = 1)", "count(*)")
        for name, flag in SHARE_METRICS.items()
        if flag in available_cols
    }
    metric_exprs |= {
        name: exact_mean(name, 2) for name in MEAN_METRICS if name in available_cols
    }
    return aggregate(
        schools_df.dropna(subset=list(group_cols)),
        group_cols,
        **extra_aggs,
        **metric_exprs,
    )


def _read_schools_with_network(tables: Tables) -> DataFrame:
    schools_df = filter_eligible_schools(tables.read("school_census"))
    return project(
        schools_df,
        "*",
        dependencia=whole("tp_dependencia"),
        zona=whole("tp_localizacao"),
    )


def school_infrastructure_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute school counts, enrolments and 13 facility shares by state, ownership and zone."""
    metrics_df = compute_education_metrics(
        _read_schools_with_network(Tables(spark, data_dir)), _NETWORK_GROUP_KEYS
    )
    return metrics_df.selectExpr(*_NETWORK_GROUP_KEYS, *COUNT_METRICS, *SHARE_METRICS)


def school_performance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of 26 school performance measures by state, ownership and zone."""
    tables = Tables(spark, data_dir)
    sheets_df = tables.read("indicator_sheets")
    schools_df = _read_schools_with_network(tables).selectExpr(
        "co_entidade", *_NETWORK_GROUP_KEYS
    )
    enriched_df = with_measures(schools_df, [extract_school_measures(sheets_df)])
    return compute_education_metrics(enriched_df, _NETWORK_GROUP_KEYS).selectExpr(
        *_NETWORK_GROUP_KEYS, *MEAN_METRICS
    )
