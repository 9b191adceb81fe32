"""Build the school catalog by deduplicating existing and newly loaded school documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.geo import point_coordinates, valid_point_coordinates
from tractwise.functions.parsing import finite
from tractwise.functions.sql import all_not_null
from tractwise.operators.merge import MATCHED_ROWS_COLUMN, OUTCOME_COLUMN
from tractwise.operators.relational import last_per_key, project
from tractwise.plans.schools.documents import (
    SCHOOL_ID,
    to_json_lines,
    build_flat_measures,
    with_published_names,
)
from tractwise.plans.schools.publishing import build_and_load
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse

CATALOG_TABLE = "school_catalog"

_HEADLINE_MEASURES = (
    "ideb_anos_iniciais",
    "dsu_ei",
    "atu_efi",
    "taxa_aprovacao_efi",
    "had_eff",
    "taxa_abandono_em",
)


def build_catalog_documents(merged: DataFrame) -> DataFrame:
    """Standardise field names and deduplicate the documents by ``school_id``.

    Prefers the newly loaded document and falls back to the latest existing one.
    """
    labelled = project(
        with_published_names(merged),
        f"* EXCEPT ({OUTCOME_COLUMN}, {MATCHED_ROWS_COLUMN})",
        school_id=SCHOOL_ID,
        origin=f"IF({OUTCOME_COLUMN} = 'kept', 'kept', 'loaded')",
    )
    # Null out incomplete points: omitting one coordinate on export would shift the next into
    # its position.
    is_complete_point = all_not_null(map(finite, point_coordinates("localizacao")))
    cleaned = labelled.withColumn(
        "localizacao", F.expr(f"IF({is_complete_point}, localizacao, NULL)")
    )
    sort_key = "struct(origin = 'loaded', doc_id, escola_id_inep)"
    return last_per_key(cleaned, ["school_id"], sort_key, documents="count(*)")


def published_school_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the schools, then export one document per school with a uniform key and field names.

    Returns the main fields of each document, read back from the export.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    merged = build_and_load(Tables(spark, data_dir), warehouse)
    catalog = build_catalog_documents(merged)
    json_lines = warehouse.export(CATALOG_TABLE, to_json_lines(catalog))
    total_count, with_id_count = merged.selectExpr(
        "count(*)", f"count({SCHOOL_ID})"
    ).first()
    step = f"exports/{CATALOG_TABLE}"
    duplicate_count = with_id_count - warehouse.report.figures[step]["rows"]
    warehouse.report.record(
        step, repeats=duplicate_count, without_id=total_count - with_id_count
    )
    return project(
        json_lines.select(F.inline(F.array(F.from_json("value", catalog.schema)))),
        *("school_id", "origin", "documents", "escola_nome"),
        total_alunos="matriculas.totalAlunos",
        **valid_point_coordinates("localizacao"),
        **{name: build_flat_measures()[name] for name in _HEADLINE_MEASURES},
    )
