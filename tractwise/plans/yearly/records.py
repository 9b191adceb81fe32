"""Build nested yearly indicator records, the latest record per school, and municipal trends."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import snap_to_zero
from tractwise.functions.geo import point
from tractwise.functions.parsing import finite, null_if_zero, whole
from tractwise.functions.sql import Sql, count_not_null, record
from tractwise.operators.lineage import broadcast_if_small
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
)
from tractwise.plans.schools.eligibility import filter_eligible_schools
from tractwise.plans.schools.indicators import MANAGEMENT_LEVEL
from tractwise.plans.schools.stages import MEASURES, STAGES
from tractwise.sources.schemas import YEARLY_COLUMNS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

SCHOOL_YEAR_KEY = ("id_escola", "ano")
MUNICIPALITY_YEAR_KEY = ("id_municipio", "ano")
PASS_RATE_COLUMN = "taxa_aprovacao_ef_anos_iniciais"

# Rows with a null year sort as newer than any row with a year.
RECENCY_SORT_KEY = "struct(ano IS NULL AS undated, ano, row_no)"

# First digit of all area codes in the Northeast region.
REGION_CODE_PREFIX = "2"


def measure(column: str) -> Sql:
    """Replace a measure's sentinel values with null: NaN, and 0 for class size and daily hours."""
    return (
        null_if_zero(column) if column.startswith(("atu_", "had_")) else finite(column)
    )


def join_directories(yearly_df: DataFrame, directories_df: DataFrame) -> DataFrame:
    """Add the municipality's name and the school's name and coordinates to each yearly row.

    Identical directory rows are deduplicated; conflicting entries for one code fan out the join.
    """
    municipalities_df = project(
        directories_df.filter("tipo = 'municipio'"),
        id_municipio="codigo",
        nome_municipio="nome",
    )
    schools_df = project(
        directories_df.filter("tipo = 'escola'"),
        id_escola="codigo",
        nome_escola="nome",
        longitude=finite("longitude"),
        latitude=finite("latitude"),
    )
    # Broadcast to avoid a shuffle: Spark would estimate this small lookup at the full directory size.
    enriched_df = skew_safe_join(
        yearly_df, broadcast_if_small(municipalities_df.distinct()), ["id_municipio"]
    )
    return skew_safe_join(enriched_df, schools_df.distinct(), ["id_escola"])


def build_nested_records(flat_df: DataFrame) -> DataFrame:
    """Convert ``join_directories`` output to the spreadsheet record schema, plus a geo point."""
    stage_structs = {
        stage.block: record(
            {
                name: measure(f"{MEASURES[name]}_{stage.yearly_suffix}")
                for name in stage.measures
            }
        )
        for stage in STAGES
    }
    return project(
        flat_df,
        *("row_no", "ano", "id_escola", "localizacao", "rede", MANAGEMENT_LEVEL),
        id_municipio=whole("id_municipio"),
        **stage_structs,
        geo=point("longitude", "latitude"),
    )


def latest_per_school(rows: DataFrame, **totals: Sql) -> DataFrame:
    """Return each school's latest row by year, flat or nested. Ties go to the last row to arrive."""
    return last_per_key(rows, ["id_escola"], RECENCY_SORT_KEY, **totals)


def yearly_indicator_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a nested record for every school and year in the region, with names and coordinates.

    Returns each stored row's identifiers, one measure per stage and its count of non-null measures.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    regional_df = tables.read("yearly_indicators").filter(
        f"startswith(id_municipio, '{REGION_CODE_PREFIX}')"
    )
    flat_df = warehouse.write(
        "silver/yearly_indicators",
        join_directories(regional_df, tables.read("directories")),
    )
    warehouse.write("gold/yearly_indicator_records", build_nested_records(flat_df))
    return project(
        flat_df,
        *("row_no", "ano", f"{whole('id_municipio')} AS id_municipio", "id_escola"),
        *("nome_municipio", "nome_escola", "longitude", "latitude"),
        ei_alunos_por_turma=measure("atu_ei"),
        efi_horas_aula_diarias=measure("had_ef_anos_iniciais"),
        eff_taxa_abandono=measure("taxa_abandono_ef_anos_finais"),
        em_docentes_superior=measure("dsu_em"),
        filled_measures=count_not_null(map(measure, YEARLY_COLUMNS)),
    )


def get_latest_school_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each eligible school to its latest yearly record and its total record count."""
    tables = Tables(spark, data_dir)
    measure_columns = ("atu_ef_anos_iniciais", PASS_RATE_COLUMN, "tdi_ef_anos_finais")
    yearly_df = tables.read("yearly_indicators").selectExpr(
        "row_no", *SCHOOL_YEAR_KEY, "rede", *measure_columns
    )
    schools_df = project(
        filter_eligible_schools(tables.read("school_census")), id_escola="co_entidade"
    )
    return project(
        schools_df.join(
            latest_per_school(yearly_df, records="count(*)"), "id_escola", "left"
        ),
        *(
            "id_escola AS co_entidade",
            "coalesce(records, 0) AS records",
            "row_no",
            "ano",
            "rede",
        ),
        **{name: measure(name) for name in measure_columns},
    )


def compute_yearly_municipal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean primary pass rate, dropout rate and class size per municipality and year.

    Also returns the year-over-year change in the pass rate.
    """
    mean_columns = {
        "mean_aprovacao": PASS_RATE_COLUMN,
        "mean_abandono": "taxa_abandono_ef_anos_iniciais",
        "mean_alunos_turma": "atu_ef_anos_iniciais",
    }
    yearly_df = Tables(spark, data_dir).read("yearly_indicators")
    yearly_df = yearly_df.selectExpr(
        "row_no", *SCHOOL_YEAR_KEY, "id_municipio", *mean_columns.values()
    )
    summary_df = aggregate(
        last_per_key(yearly_df, SCHOOL_YEAR_KEY).filter("id_municipio IS NOT NULL"),
        MUNICIPALITY_YEAR_KEY,
        schools="count(*)",
        **{name: f"avg({measure(column)})" for name, column in mean_columns.items()},
    )
    # Each window partition contains only one row per year.
    previous_year_pass_rate = (
        "max(mean_aprovacao) OVER (PARTITION BY id_municipio ORDER BY bigint(ano)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return project(
        summary_df,
        "*",
        aprovacao_change=snap_to_zero(f"mean_aprovacao - {previous_year_pass_rate}"),
    )
