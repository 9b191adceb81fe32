"""Upsert and patch the published school documents."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import trim_to_null, trimmed
from tractwise.functions.sql import record
from tractwise.operators.merge import (
    MATCHED_ROWS_COLUMN,
    FieldUpdateRules,
    has_any_key,
    relabel_matched_outcome,
    replace_rows,
    upsert_fields,
)
from tractwise.operators.relational import last_per_key, project
from tractwise.plans.readers import SCHOOLS_TABLE
from tractwise.plans.schools.documents import (
    SCHOOL_DOCUMENTS_TABLE,
    SCHOOL_ID,
    TOTAL_PUPILS,
    build_documents,
    with_published_names,
)
from tractwise.plans.schools.eligibility import filter_eligible_schools
from tractwise.plans.schools.indicators import (
    RESULT_FIELDS,
    indicator_records,
    school_results,
)
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.session import run_together
from tractwise.sources.published import PARTITIONS, get_state_partition
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region, extract_state_code

_ID_COLUMNS = ("escola_id_inep", "co_entidade")
_IS_LOADABLE = "escola_id_inep != '' AND localizacao IS NOT NULL"

# A document whose two keys map to different states goes in the partition that every merge reads.
_STATE_CODES_SQL = ", ".join(
    extract_state_code(trim_to_null(key)) for key in _ID_COLUMNS
)
_PARTITION_EXPR = get_state_partition(
    f"IF(least({_STATE_CODES_SQL}) = greatest({_STATE_CODES_SQL}), least({_STATE_CODES_SQL}), NULL)"
)


def read_current_school_documents(
    tables: Tables, warehouse: Warehouse, partitions: Collection[str] = PARTITIONS
) -> DataFrame:
    """Read the warehouse's published schools, or the input table before the first load."""
    published = warehouse.documents(SCHOOLS_TABLE).read(partitions)
    return tables.optional("published_schools") if published is None else published


def select_loadable_documents(documents: DataFrame) -> DataFrame:
    """Filter to documents with an id and a location, and deduplicate by id."""
    return last_per_key(
        documents.filter(_IS_LOADABLE), ["escola_id_inep"], order="co_entidade"
    )


def upsert_documents(
    documents: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Delete existing documents with no key, upsert the loadable ones, and publish the result."""
    partitions = warehouse.documents(SCHOOLS_TABLE).reach(
        documents, get_state_partition("escola_id_inep")
    )
    target = read_current_school_documents(tables, warehouse, partitions)
    updates = with_published_names(select_loadable_documents(documents)).drop(
        "co_entidade"
    )
    merged = replace_rows(
        target.filter(has_any_key(_ID_COLUMNS)),
        updates,
        *_ID_COLUMNS,
        identity="doc_id",
    )
    published, purged_count, skipped_count = run_together(
        warehouse.spark,
        [
            partial(
                warehouse.publish, SCHOOLS_TABLE, merged, _PARTITION_EXPR, partitions
            ),
            target.filter(f"NOT {has_any_key(_ID_COLUMNS)}").count,
            documents.filter(f"NOT ({_IS_LOADABLE})").count,
        ],
    )
    warehouse.report.record(
        f"published/{SCHOOLS_TABLE}", purged=purged_count, skipped=skipped_count
    )
    return published


def patch_documents(
    updates: DataFrame, rules: FieldUpdateRules, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Apply updates to every document with a matching ``school_id`` and publish the result.

    Unmatched updates are inserted as new documents. The result includes each document's
    ``school_id``. An update with a padded or blank id matches no school, but does match the
    document it inserted on a previous run.
    """
    updates = project(updates, "*", escola_id_inep="school_id")
    # Only patches insert documents with a padded or blank id, and those have no doc_id.
    merge_key = (
        f"IF(doc_id IS NULL, coalesce(escola_id_inep, {SCHOOL_ID}), {SCHOOL_ID})"
    )
    partitions = warehouse.documents(SCHOOLS_TABLE).reach(
        updates, get_state_partition(trimmed("school_id"))
    )
    target = project(
        read_current_school_documents(tables, warehouse, partitions),
        "*",
        school_id=merge_key,
    )
    rules = replace(rules, on_insert=(*rules.on_insert, "escola_id_inep"))
    merged = upsert_fields(target, updates, ["school_id"], rules).drop("school_id")
    return project(
        warehouse.publish(SCHOOLS_TABLE, merged, _PARTITION_EXPR, partitions),
        "*",
        school_id=SCHOOL_ID,
    )


def build_and_load(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Build, write and upsert the input schools' documents, and return all published documents."""
    records = indicator_records(tables.optional("indicator_sheets"))
    documents = build_documents(geocoded_schools(tables, warehouse), records)
    return upsert_documents(
        warehouse.write(SCHOOL_DOCUMENTS_TABLE, documents), tables, warehouse
    )


def publish_schools(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the school documents, replacing any that match on the current or legacy key."""
    return project(
        build_and_load(Tables(spark, data_dir), warehouse or Warehouse.scratch(spark)),
        *_ID_COLUMNS,
        outcome=relabel_matched_outcome("replaced"),
        escola_nome="escola_nome",
        total_alunos="matriculas.totalAlunos",
        inse_valor="inse_valor",
        replaced_docs=MATCHED_ROWS_COLUMN,
    )


def school_results_enrichment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Patch published schools with the socioeconomic index and IDEB scores, ignoring nulls."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    results = school_results(tables.read("indicator_sheets"))
    enriched = warehouse.write(
        "gold/enriched_schools",
        filter_eligible_schools(tables.read("school_census")).join(
            results, "co_entidade", "left"
        ),
    )
    updates = project(enriched, *RESULT_FIELDS, school_id="co_entidade")
    patched = patch_documents(
        updates, FieldUpdateRules(unless_null=RESULT_FIELDS), tables, warehouse
    )
    outcome_expr = f"{relabel_matched_outcome('patched')} AS outcome"
    return patched.selectExpr("doc_id", "school_id", outcome_expr, *RESULT_FIELDS)


def patch_school_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    region: Region = NORTHEAST,
) -> DataFrame:
    """Overwrite name, state and total enrolment with the census values, including nulls.

    The ``outcome`` column distinguishes changed documents from no-op updates.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    updates = project(
        tables.read("school_census").filter(region.has_state("sg_uf")),
        school_id="co_entidade",
        escola_nome=trimmed("no_entidade"),
        estado_sigla="sg_uf",
        matriculas=record({"totalAlunos": TOTAL_PUPILS}),
    )
    rules = FieldUpdateRules(
        overwrite=("escola_nome", "estado_sigla", "matriculas.totalAlunos")
    )
    return project(
        patch_documents(updates, rules, tables, warehouse),
        *("doc_id", "school_id", "outcome", "escola_nome", "estado_sigla"),
        total_alunos="matriculas.totalAlunos",
    )
