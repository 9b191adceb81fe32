"""Incrementally apply a school-census delivery to a published store.

The store persists previously delivered schools with their area memberships; memberships of all
other schools come from the last full load. Delivered schools are assigned to areas using the stored
spatial index. Only the areas containing them before or after the delivery are recomputed, each from
its member schools.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import trimmed
from tractwise.functions.sql import Sql, literal
from tractwise.operators.lineage import checkpoint, staged, stage_all
from tractwise.operators.merge import OUTCOME_COLUMN, FieldUpdateRules, upsert_fields
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
    union_all,
)
from tractwise.operators.spatial import COORDINATE_COLUMNS
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.education.areas import (
    MEMBERSHIP_TABLE,
    AreaInputs,
    build_declared_membership,
    select_school_facts,
)
from tractwise.plans.education.metrics import with_measures
from tractwise.plans.education.publishing import load_level, publish_education_areas
from tractwise.plans.geography.layers import (
    get_latest_outlines,
    repair_and_simplify,
    get_or_build_spatial_index,
)
from tractwise.plans.geography.placement import BELONGS
from tractwise.plans.ingest.outputs import IS_USABLE, report_rejected
from tractwise.plans.ingest.school_census import (
    SCHOOL_CENSUS_FILE_FILTER,
    scan_archives,
)
from tractwise.plans.schools.documents import build_documents
from tractwise.plans.schools.indicators import (
    indicator_records,
    extract_school_measures,
)
from tractwise.plans.schools.locations import geocoded_schools, select_school_points
from tractwise.plans.schools.publishing import build_and_load, upsert_documents
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY, get_latest_files
from tractwise.sources.published import get_state_partition
from tractwise.sources.schemas import BOUNDARY_ATTRIBUTES, SCHOOL_COLUMNS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, MUNICIPALITY, NEIGHBOURHOOD, TRACT

DELIVERED_SCHOOLS_TABLE = "delivered_schools"

_SCHOOL_KEY = ["co_entidade"]


class RefreshResult(NamedTuple):
    """All school and area documents after a delivery, each with its upsert ``outcome``."""

    schools: DataFrame
    areas: DataFrame


def landed_delivery(
    tables: Tables, warehouse: Warehouse, after_file_id: int | None = None
) -> DataFrame:
    """Return the latest record per school from the current school-census archives.

    If ``after_file_id`` is given, only archives with a greater file id are read.
    """
    file_filter = f"{SCHOOL_CENSUS_FILE_FILTER} AND coalesce(file_id > {literal(after_file_id)}, true)"
    scanned = scan_archives(get_latest_files(tables.read("landed_files"), file_filter))
    report_rejected(warehouse, "school_census", scanned)
    return last_per_key(
        scanned.filter(IS_USABLE), _SCHOOL_KEY, RECORD_SORT_KEY
    ).selectExpr(*SCHOOL_COLUMNS)


def apply_delivery(
    delivery: DataFrame, tables: Tables, warehouse: Warehouse
) -> RefreshResult:
    """Upsert census rows, one per school, and refresh the affected school and area documents.

    The store must have been built by ``publish_schools`` and ``publish_education_areas`` from the
    same tables. The result is equivalent to rerunning both on the updated census. The delivery is
    committed only after all documents are written, so an interrupted run can safely be retried.
    """
    run_parallel = partial(run_together, warehouse.spark)
    members = warehouse.read(MEMBERSHIP_TABLE)
    delivery = staged(delivery)
    census = tables.read("school_census")
    new_members = _assign_schools_to_areas(delivery, tables, warehouse)
    affected_members = [_filter_by_schools(members, delivery), new_members]
    if (prior_deliveries := warehouse.published(DELIVERED_SCHOOLS_TABLE)) is not None:
        census = _replace_school_rows(
            census, prior_deliveries, prior_deliveries.drop("areas")
        )
        members = _replace_school_rows(
            members,
            prior_deliveries,
            prior_deliveries.selectExpr(*_SCHOOL_KEY, "inline(areas)"),
        )
        affected_members.append(_filter_by_schools(members, delivery))
    affected_areas = union_all(affected_members).select(*AREA_KEY).distinct()
    members = _replace_school_rows(members, delivery, new_members)
    members = checkpoint(skew_safe_join(members, affected_areas, AREA_KEY, "left_semi"))
    census = _replace_school_rows(census, delivery, delivery)
    refreshed = run_parallel(
        [
            partial(_refresh_schools, census, delivery, tables, warehouse),
            partial(_refresh_areas, census, members, tables, warehouse),
        ]
    )
    _persist_delivery(delivery, new_members, warehouse)
    return RefreshResult(*refreshed)


def incremental_education_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish schools and areas, then apply the landed census as an incremental delivery.

    Returns each area document and each loaded school with its upsert outcome for the delivery.
    Use ``apply_delivery`` to run only the second step.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    initial_schools, _, delivery = run_together(
        spark,
        [
            partial(build_and_load, tables, warehouse),
            partial(publish_education_areas, spark, data_dir, warehouse),
            partial(landed_delivery, tables, warehouse),
        ],
    )
    schools, areas = apply_delivery(delivery, tables, warehouse)
    loaded_ids = union_all(
        df.filter(f"{OUTCOME_COLUMN} != 'kept'").select("escola_id_inep")
        for df in (initial_schools, schools)
    )
    outcome = f"IF({OUTCOME_COLUMN} = 'kept', 'unchanged', {OUTCOME_COLUMN})"
    return union_all(
        [
            project(
                areas,
                "nivel",
                code="cd_area",
                outcome=outcome,
                nome="nome",
                enrolments="educacao.totalMatriculas",
                total_escolas="educacao.totalEscolas",
                pct_com_internet="educacao.pctComInternet",
                media_ideb_anos_iniciais="educacao.mediaIdebAnosIniciais",
            ),
            project(
                schools.join(loaded_ids, "escola_id_inep", "left_semi"),
                nivel="'escola'",
                code="escola_id_inep",
                outcome=outcome,
                nome="escola_nome",
                enrolments="matriculas.totalAlunos",
            ),
        ]
    )


def _filter_by_schools(
    rows: DataFrame, schools: DataFrame, school_id: Sql = "co_entidade"
) -> DataFrame:
    """Semi-join ``rows`` to ``schools`` on the ``school_id`` expression."""
    school_ids = project(schools, _id=school_id).distinct()
    return skew_safe_join(
        project(rows, "*", _id=school_id), school_ids, ["_id"], "left_semi"
    ).drop("_id")


def _replace_school_rows(
    rows: DataFrame, schools: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace all rows for the given schools with ``new_rows``."""
    return union_all(
        [rows.join(schools.select(_SCHOOL_KEY), _SCHOOL_KEY, "left_anti"), new_rows]
    )


def _assign_schools_to_areas(
    delivery: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Return the area memberships of the delivered schools at all levels."""
    schools = geocoded_schools(tables, warehouse, delivery)
    schools, index = run_together(
        warehouse.spark,
        [
            lambda: checkpoint(
                schools.select(
                    *_SCHOOL_KEY,
                    "sg_uf",
                    "co_municipio",
                    "located",
                    *COORDINATE_COLUMNS,
                )
            ),
            lambda: get_or_build_spatial_index(
                tables.read("boundaries"), [NEIGHBOURHOOD, TRACT], warehouse
            ),
        ],
    )
    points = select_school_points(schools, "sg_uf")
    matched = skew_safe_join(
        points, index.spots_in_areas(points), COORDINATE_COLUMNS, "inner"
    ).filter(BELONGS)
    return checkpoint(
        union_all(
            [
                build_declared_membership(schools),
                matched.select(*_SCHOOL_KEY, *AREA_KEY),
            ]
        )
    )


def _refresh_schools(
    census: DataFrame, delivery: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    # Match on the trimmed id, since ids that differ only in padding map to the same document.
    candidates = staged(_filter_by_schools(census, delivery, trimmed("co_entidade")))
    records = indicator_records(
        _filter_by_schools(tables.optional("indicator_sheets"), candidates)
    )
    documents = build_documents(
        geocoded_schools(tables, warehouse, candidates), records
    )
    return upsert_documents(staged(documents), tables, warehouse)


def _refresh_areas(
    census: DataFrame, members: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Recompute and upsert the areas in ``members``. Areas with no members are left unchanged."""
    schools = select_school_facts(
        geocoded_schools(tables, warehouse, _filter_by_schools(census, members))
    )
    measures = extract_school_measures(
        _filter_by_schools(tables.optional("indicator_sheets"), members)
    )
    affected_areas = members.select(*AREA_KEY).distinct()
    boundaries = skew_safe_join(
        tables.read("boundaries"), affected_areas, AREA_KEY, "left_semi"
    )
    facts, outlines = stage_all(
        with_measures(schools, [measures]),
        repair_and_simplify(
            get_latest_outlines(boundaries, LEVELS, "uf", *BOUNDARY_ATTRIBUTES), LEVELS
        ),
    )
    documents = AreaDocuments(tables, warehouse)

    def refresh_level(level: str) -> None:
        # A school in an affected tract may declare a municipality that is not affected.
        level_facts = (
            _filter_by_schools(facts, members.filter(f"nivel = '{level}'"))
            if level == MUNICIPALITY
            else facts
        )
        inputs = AreaInputs(level_facts, outlines, members)
        load_level(level, inputs, warehouse, documents, "gold/education_refresh")

    run_together(warehouse.spark, [partial(refresh_level, level) for level in LEVELS])
    return documents.everything()


def _persist_delivery(
    delivery: DataFrame, placed: DataFrame, warehouse: Warehouse
) -> None:
    areas = aggregate(
        placed, _SCHOOL_KEY, areas="sort_array(collect_list(struct(nivel, cd_area)))"
    )
    updates = delivery.join(areas, _SCHOOL_KEY, "left")
    table = warehouse.documents(DELIVERED_SCHOOLS_TABLE)
    partition_expr = get_state_partition("co_entidade")
    partitions = table.reach(delivery, partition_expr)
    rules = FieldUpdateRules(overwrite=updates.drop(*_SCHOOL_KEY).columns)
    current = table.read(partitions) or updates.limit(0)
    merged = upsert_fields(current, updates, _SCHOOL_KEY, rules, unique_keys=True)
    warehouse.publish(DELIVERED_SCHOOLS_TABLE, merged, partition_expr, partitions)
