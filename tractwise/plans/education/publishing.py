"""Build the ``educacao`` block of the area documents, and the jobs that compute and publish it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import round_binary
from tractwise.functions.nested import camel_case
from tractwise.functions.sql import Sql, record
from tractwise.functions.text import clean_name
from tractwise.operators.merge import FieldUpdateRules
from tractwise.operators.relational import project, union_all
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.education.areas import (
    MEMBERSHIP_TABLE,
    AreaInputs,
    build_declared_membership,
    aggregate_by_declared_municipality,
    read_area_inputs,
    build_municipality_rows,
    aggregate_by_containing_area,
    build_containing_area_rows,
)
from tractwise.plans.education.metrics import MEAN_METRICS, METRICS
from tractwise.plans.geography.layers import OUTLINE_COUNT_AGGS
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, MUNICIPALITY, NEIGHBOURHOOD, TRACT

# Downstream consumers depend on the published field names, including this misspelling.
_FIELD_NAME_OVERRIDES = {"media_ideb_anos_finais": "mediaIdebAnosFinals"}
_UNPUBLISHED_METRICS = ("media_docentes_superior_ei",)
_TWO_DECIMAL_MEANS = ("media_ideb_", "media_inse")

# Top-level fields written by older loads; their values now live inside the block.
_LEGACY_FIELDS = (
    "total_escolas",
    "total_matriculas",
    "total_bairros",
    "pct_com_internet",
    "pct_com_biblioteca",
    "pct_com_lab_informatica",
    "pct_com_laboratorio_informatica",
    "pct_sem_acessibilidade",
    "media_ideb_anos_iniciais",
    "media_ideb_anos_finais",
    "media_inse",
)

_MUNICIPALITY_CHILD_FIELDS = {
    "cd_municipio": "cd_mun",
    "nm_municipio": "nm_mun",
    "geometria": "geometria",
}
_ROOT_FIELDS = {
    MUNICIPALITY: {
        "nome": "municipio",
        "sg_uf": "sg_uf",
        "centroide": "centroide",
        "geometria": "geometria",
    },
    NEIGHBOURHOOD: {"nome": "nm_bairro", **_MUNICIPALITY_CHILD_FIELDS},
    TRACT: {
        "nome": "nome_area",
        **_MUNICIPALITY_CHILD_FIELDS,
        "nm_bairro": clean_name("nm_bairro"),
        "situacao": "situacao",
        "tipo_setor": "tipo_setor",
        "tem_bairro_oficial": "tem_bairro_oficial",
    },
}
_MERGE_RULES = {
    MUNICIPALITY: FieldUpdateRules(
        overwrite=("educacao", "nome", "sg_uf"),
        unless_null=("centroide", "geometria"),
        clear=_LEGACY_FIELDS,
    ),
    NEIGHBOURHOOD: FieldUpdateRules(
        overwrite=("educacao",), unless_null=tuple(_ROOT_FIELDS[NEIGHBOURHOOD])
    ),
    TRACT: FieldUpdateRules(
        overwrite=("educacao",),
        unless_null=tuple(_ROOT_FIELDS[TRACT]),
        clear=_LEGACY_FIELDS,
    ),
}


def build_education_block() -> Sql:
    """Build the struct of published metrics, rounding most means to one decimal above tract level."""
    fields = {}
    for metric in METRICS:
        metric_expr = metric
        if metric in MEAN_METRICS and not metric.startswith(_TWO_DECIMAL_MEANS):
            metric_expr = f"IF(nivel = '{TRACT}', {metric}, {round_binary(metric, 1)})"
        if metric not in _UNPUBLISHED_METRICS:
            fields[_FIELD_NAME_OVERRIDES.get(metric, camel_case(metric))] = metric_expr
    return record(fields)


def load_level(
    level: str,
    inputs: AreaInputs,
    warehouse: Warehouse,
    documents: AreaDocuments,
    folder: str,
) -> DataFrame:
    """Write one level's metrics and map outlines, upsert its documents, and return the table."""
    areas = inputs.areas.filter(f"nivel = '{level}'")
    if level == MUNICIPALITY:
        metrics = build_municipality_rows(inputs.facts, areas)
    else:
        metrics = build_containing_area_rows(
            inputs.facts, inputs.members.filter(f"nivel = '{level}'"), areas
        )
    stored = warehouse.write(f"{folder}/{level}", metrics, **OUTLINE_COUNT_AGGS)
    updates = project(
        stored, *AREA_KEY, educacao=build_education_block(), **_ROOT_FIELDS[level]
    )
    documents.upsert(level, updates, _MERGE_RULES[level])
    return stored


def publish_level(
    level: str, inputs: AreaInputs, warehouse: Warehouse, documents: AreaDocuments
) -> DataFrame:
    """Run ``load_level`` as a full load, writing under ``gold/education``."""
    return load_level(level, inputs, warehouse, documents, "gold/education")


def build_education_overview(documents: AreaDocuments) -> DataFrame:
    """Return one row per area document with selected education and socioeconomic fields."""
    return documents.overview(
        total_escolas="educacao.totalEscolas",
        pct_com_internet="educacao.pctComInternet",
        media_ideb_anos_iniciais="educacao.mediaIdebAnosIniciais",
        legacy_total_escolas="total_escolas",
        populacao_total="socioeconomico.populacao.total",
    )


def _publish_from_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    levels: Sequence[str],
) -> tuple[list[DataFrame], AreaDocuments]:
    tables, warehouse = Tables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    inputs = read_area_inputs(tables, warehouse, levels)
    documents = AreaDocuments(tables, warehouse)
    tasks = [
        partial(publish_level, level, inputs, warehouse, documents) for level in levels
    ]
    if levels == LEVELS:
        # Incremental refreshes use the membership table to find which areas to recompute.
        members = union_all([inputs.members, build_declared_membership(inputs.facts)])
        tasks.append(partial(warehouse.write, MEMBERSHIP_TABLE, members))
    return run_together(spark, tasks)[: len(levels)], documents


def education_by_municipality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and publish the 41 metrics, grouping schools by their declared municipality."""
    (stored,), _ = _publish_from_tables(spark, data_dir, warehouse, [MUNICIPALITY])
    area_columns = (
        "municipio_id_ibge",
        "municipio",
        "sg_uf",
        "centro_lon",
        "centro_lat",
    )
    return stored.selectExpr(
        *area_columns, "geometria IS NOT NULL AS has_geometry", *METRICS
    )


def education_by_neighbourhood(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and publish the 41 metrics per neighbourhood, over same-state schools located in it."""
    (stored,), _ = _publish_from_tables(spark, data_dir, warehouse, [NEIGHBOURHOOD])
    return stored.selectExpr("cd_area", "nm_bairro", "nm_mun", "cd_mun", *METRICS)


def education_by_tract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and publish the 41 metrics per census tract, over the schools located in it."""
    (stored,), _ = _publish_from_tables(spark, data_dir, warehouse, [TRACT])
    area_columns = (
        "cd_area",
        "cd_mun",
        "situacao",
        "nome_area",
        "tem_bairro_oficial",
        "tipo_setor",
    )
    return stored.selectExpr(*area_columns, *METRICS)


def publish_education_areas(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the education block into all area documents, leaving the census block unchanged."""
    _, documents = _publish_from_tables(spark, data_dir, warehouse, LEVELS)
    return build_education_overview(documents)


def education_blocks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export each area's education block as JSON, with its published names and rounding.

    Returns one row per area and field, read back from the export. Null metrics are omitted.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    levels = [NEIGHBOURHOOD, TRACT]
    facts, _, members = read_area_inputs(tables, warehouse, levels, for_maps=False)
    metrics = union_all(
        [
            aggregate_by_declared_municipality(facts).selectExpr(*AREA_KEY, *METRICS),
            aggregate_by_containing_area(facts, members),
        ]
    )
    document = record(
        {"nivel": "nivel", "cd_area": "cd_area", "educacao": build_education_block()}
    )
    json_lines = metrics.selectExpr(
        f"to_json({document}, map('ignoreNullFields', 'true')) AS value"
    )
    schema = "nivel string, cd_area string, educacao map<string, double>"
    return (
        warehouse.export("education_blocks", json_lines)
        .selectExpr(f"inline(array(from_json(value, '{schema}')))")
        .selectExpr(*AREA_KEY, "explode(educacao) AS (field_name, field_value)")
    )
