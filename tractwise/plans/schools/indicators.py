"""Extract per-school performance measures from the indicator spreadsheets."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import as_decimal, sum_or_null
from tractwise.functions.parsing import number, null_if_not_offered, whole
from tractwise.functions.sql import Sql, array, is_in, literal, record
from tractwise.operators.relational import project, pivot_sources
from tractwise.plans.schools.eligibility import PUBLIC_NETWORKS
from tractwise.plans.schools.stages import GRADED_STAGES, MEASURES, STAGES, Stage
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region

INDICATOR_RECORDS_TABLE = "gold/school_indicators"
SCHOOL_RESULTS_TABLE = "gold/school_results"
MANAGEMENT_LEVEL = "icg_nivel_complexidade_gestao_escola"
STAGE_MEASURES = (*MEASURES, "ideb")
EXPECTED_SCHOOLS_PER_STATE = 3_000

# Measure -> (source sheet, *columns to sum); {} is replaced with the stage's sheet_stem.
_MEASURE_CELL_PATTERNS = {
    "alunos_por_turma": ("atu", "{}_cat_0"),
    "horas_aula_diarias": ("had", "{}_cat_0"),
    "docentes_superior": ("dsu", "{}_cat_0"),
    "tdi": ("tdi", "{}_cat_0"),
    "taxa_aprovacao": ("tx_rend", "c1_cat_{}"),
    "taxa_reprovacao": ("tx_rend", "c2_cat_{}"),
    "taxa_abandono": ("tx_rend", "c3_cat_{}"),
    "tnr": ("tnr", "c4_cat_{}"),
    "afd": ("afd", "{}_cat_1", "{}_cat_2"),
    "ied": ("ied", "{}_cat_1", "{}_cat_2"),
}
_SHEET_TEXT_COLUMNS = {
    "dsu": ("nu_ano_censo", "co_municipio", "no_categoria", "no_dependencia"),
    "icg": ("complex",),
}

_OBSERVED = "vl_observado_2023"
_TARGET = "vl_meta_2023"

# Numeric result field -> source column, for each sheet.
_RESULT_COLUMNS_BY_SHEET = {
    "inse": {"inse_valor": "inse_valor_absoluto"},
    "ideb_ai": {"ideb_anos_iniciais": _OBSERVED, "ideb_meta_anos_iniciais": _TARGET},
    "ideb_af": {"ideb_anos_finais": _OBSERVED, "ideb_meta_anos_finais": _TARGET},
}
RESULT_FIELDS = (
    "inse_valor",
    "inse_classificacao",
    *_RESULT_COLUMNS_BY_SHEET["ideb_ai"],
    *_RESULT_COLUMNS_BY_SHEET["ideb_af"],
)


def indicator_records(sheets: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Build one nested record per public school: identity, IDEB scores and a struct per stage.

    The teacher sheet, ``dsu``, covers every school, so it determines which schools are included.
    Each sheet is deduplicated by school, keeping the first row.
    """
    return project(
        _pivot_sheets_by_school(sheets, region, _SHEET_TEXT_COLUMNS).filter(
            "dsu.present"
        ),
        "id_escola",
        ano=whole("dsu.nu_ano_censo"),
        id_municipio=null_if_not_offered("dsu.co_municipio"),
        localizacao=null_if_not_offered("dsu.no_categoria"),
        rede="dsu.no_dependencia",
        **{MANAGEMENT_LEVEL: null_if_not_offered("icg.complex")},
        **_build_record_measures(),
    )


def extract_school_measures(sheets: DataFrame, region: Region = NORTHEAST) -> DataFrame:
    """Extract the ``indicator_records`` measures and the latest ``inse_valor`` in a single pass."""
    measure_exprs = {
        name: f"IF(dsu.present, {expr}, NULL)"
        for name, expr in _build_record_measures().items()
    }
    pivoted = _pivot_sheets_by_school(sheets, region, {}, latest=["inse"])
    result_exprs = {
        name: f"inse.{column}"
        for name, column in _RESULT_COLUMNS_BY_SHEET["inse"].items()
    }
    return project(pivoted, "id_escola", **measure_exprs, **result_exprs)


def _pivot_sheets_by_school(
    sheets: DataFrame,
    region: Region,
    text_columns: Mapping[str, Sequence[str]],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Pivot the sheets to one row per school, filtered to the region's public schools.

    Result sheets listed in ``latest`` bypass the filter and keep each school's last row.
    """
    numeric_columns = defaultdict(
        list, {stage.ideb_sheet: [_OBSERVED] for stage in GRADED_STAGES}
    )
    numeric_columns |= {
        sheet: list(_RESULT_COLUMNS_BY_SHEET[sheet].values()) for sheet in latest
    }
    for stage in STAGES:
        for measure in stage.measures:
            sheet, columns = _get_measure_cells(stage, measure)
            numeric_columns[sheet] += columns
    # The IDEB sheets do not report ownership, so they bypass the public-school check.
    is_public = (
        f"({is_in('no_dependencia', PUBLIC_NETWORKS)} OR startswith(fonte, 'ideb_'))"
    )
    bypasses_filter = is_in("fonte", latest)
    filtered = project(
        sheets.filter(
            f"{region.has_state('sg_uf')} AND {is_public} OR {bypasses_filter}"
        ),
        "*",
        id_escola=f"IF({bypasses_filter}, co_entidade, {null_if_not_offered('co_entidade')})",
    )
    return pivot_sources(
        filtered,
        ["id_escola"],
        "fonte",
        numeric_columns,
        text_columns,
        number,
        keep_last=latest,
    )


def _build_record_measures() -> dict[str, Sql]:
    return {
        stage.ideb: f"{stage.ideb_sheet}.{_OBSERVED}" for stage in GRADED_STAGES
    } | {
        stage.block: record(
            {measure: _build_measure_expr(stage, measure) for measure in stage.measures}
        )
        for stage in STAGES
    }


def _get_measure_cells(stage: Stage, measure: str) -> tuple[str, list[str]]:
    sheet, *patterns = _MEASURE_CELL_PATTERNS[measure]
    return sheet, [pattern.format(stage.sheet_stem) for pattern in patterns]


def _build_measure_expr(stage: Stage, measure: str) -> Sql:
    sheet, columns = _get_measure_cells(stage, measure)
    paths = [f"{sheet}.{column}" for column in columns]
    return (
        paths[0]
        if len(paths) == 1
        else f"double({sum_or_null(map(as_decimal, paths))})"
    )


def school_results(sheets: DataFrame) -> DataFrame:
    """Return each school's latest socioeconomic index and its observed and target IDEB scores."""
    numeric_columns = {
        sheet: list(columns.values())
        for sheet, columns in _RESULT_COLUMNS_BY_SHEET.items()
    }
    text_columns = {"inse": ["inse_classificacao"]}
    return project(
        pivot_sources(
            sheets,
            ["co_entidade"],
            "fonte",
            numeric_columns,
            text_columns,
            number,
            keep_last=_RESULT_COLUMNS_BY_SHEET,
        ),
        "co_entidade",
        inse_classificacao=null_if_not_offered("inse.inse_classificacao"),
        **{
            name: f"{sheet}.{column}"
            for sheet in _RESULT_COLUMNS_BY_SHEET
            for name, column in _RESULT_COLUMNS_BY_SHEET[sheet].items()
        },
    )


def unpivot_stages(records: DataFrame) -> DataFrame:
    """Unpivot each record into four flat rows, one per education stage (``etapa``)."""
    stage_structs = array(
        record(
            {
                "etapa": literal(stage.code),
                **dict.fromkeys(MEASURES, "double(NULL)"),
                **{measure: f"{stage.block}.{measure}" for measure in stage.measures},
                "ideb": stage.ideb or "double(NULL)",
            }
        )
        for stage in STAGES
    )
    return records.selectExpr("*", f"inline({stage_structs})").selectExpr(
        "id_escola AS co_entidade",
        "etapa",
        "ano",
        "id_municipio AS co_municipio",
        "localizacao",
        "rede",
        f"{MANAGEMENT_LEVEL} AS icg",
        *STAGE_MEASURES,
    )


def write_indicator_records(
    sheets: DataFrame,
    warehouse: Warehouse,
    region: Region = NORTHEAST,
    in_buckets: bool = False,
) -> DataFrame:
    """Write the indicator records, warning on a low row count or schools outside the region."""
    records = (warehouse.write_in_buckets if in_buckets else warehouse.write)(
        INDICATOR_RECORDS_TABLE,
        indicator_records(sheets, region),
        in_other_states=f"count_if(NOT {region.has_area('ltrim(id_municipio)')})",
    )
    report = warehouse.report
    metrics = report.figures[INDICATOR_RECORDS_TABLE]
    min_expected_rows = EXPECTED_SCHOOLS_PER_STATE * len(region.states)
    if not metrics["rows"]:
        report.warn(INDICATOR_RECORDS_TABLE, "no school has indicators")
    elif metrics["rows"] < min_expected_rows:
        report.warn(
            INDICATOR_RECORDS_TABLE,
            f"{metrics['rows']} schools, expected at least {min_expected_rows}",
        )
    if metrics["in_other_states"]:
        report.warn(
            INDICATOR_RECORDS_TABLE,
            f"{metrics['in_other_states']} schools in unexpected states",
        )
    return records


def school_indicator_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Combine twelve indicator sheets into one nested record per public school.

    Returns the stored records as one row per school and stage.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sheets = Tables(spark, data_dir).read("indicator_sheets")
    return unpivot_stages(write_indicator_records(sheets, warehouse))
