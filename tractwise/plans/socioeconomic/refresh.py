"""Incrementally apply population census corrections to a published store.

A correction replaces the row for one area and theme. An area's indicators depend on several themes,
so its other rows are read from the input table and from previously applied corrections. Only the
affected areas are recomputed, and only state partitions with a changed document are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import array, is_in, literal, struct_of_columns, record
from tractwise.operators.lineage import stage_with_metrics, staged
from tractwise.operators.merge import OUTCOME_COLUMN, FieldUpdateRules, upsert_fields
from tractwise.operators.relational import (
    last_per_key,
    skew_safe_join,
    project,
    union_all,
)
from tractwise.plans.area_documents import AreaDocuments
from tractwise.plans.geography.layers import get_latest_outlines, repair_and_simplify
from tractwise.plans.ingest.census_themes import (
    to_census_themes_schema,
    with_area_key,
    scan_themes,
)
from tractwise.plans.ingest.outputs import report_rejected
from tractwise.plans.socioeconomic.indicators import PROFILE_INDICATORS, area_profiles
from tractwise.plans.socioeconomic.publishing import (
    load_profiles,
    profile_table,
    publish_socioeconomic_areas,
)
from tractwise.session import run_together
from tractwise.sources.landing import get_latest_files
from tractwise.sources.published import get_state_partition
from tractwise.sources.schemas import THEME_COLUMNS, THEMES
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, LEVELS, NEIGHBOURHOOD, NORTHEAST, TRACT

CORRECTIONS_TABLE = "corrected_census_rows"
CHANGES_TABLE = "gold/socioeconomic_refresh/changes"

_ROW_KEY = [*AREA_KEY, "tema"]
_LEVELS_WITH_OUTLINES = (NEIGHBOURHOOD, TRACT)
_NEEDS_OUTLINE = f"previous IS NULL AND {is_in('nivel', _LEVELS_WITH_OUTLINES)}"
_CHANGE_COUNT_AGGS = {
    kind: f"count_if(change = '{kind}')" for kind in ("gained", "lost", "revised")
}


def landed_corrections(
    tables: Tables, warehouse: Warehouse, after_file_id: int | None = None
) -> DataFrame:
    """Read the region's records from the current census theme archives.

    If ``after_file_id`` is given, only archives with a higher file ID are read.
    """
    file_filter = (
        f"kind = 'census_theme' AND coalesce(file_id > {literal(after_file_id)}, true)"
    )
    scanned_df = scan_themes(get_latest_files(tables.read("landed_files"), file_filter))
    report_rejected(warehouse, "census_themes", scanned_df)
    return to_census_themes_schema(with_area_key(scanned_df).filter("regional"))


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest row per area and theme, excluding rows that no published profile uses."""
    is_supported = f"{is_in('nivel', LEVELS)} AND {is_in('tema', THEMES)}"
    relevant_df = corrections_df.filter(
        f"{is_supported} AND {NORTHEAST.has_area('cd_area')}"
    )
    return last_per_key(
        relevant_df.select("row_no", *_ROW_KEY, *THEME_COLUMNS), _ROW_KEY
    ).drop("row_no")


def recompute_profiles(
    themes_df: DataFrame, latest_df: DataFrame, applied_df: DataFrame | None = None
) -> DataFrame:
    """Recompute each corrected area's profile and attach its ``previous`` indicators (null if new).

    The corrections in ``latest_df`` take precedence over those already applied (``applied_df``),
    which take precedence over ``themes_df``.
    """
    version_dfs = [project(themes_df, *_ROW_KEY, *THEME_COLUMNS, "row_no", edition="0")]
    for version, corrections_df in enumerate((applied_df, latest_df), 1):
        if corrections_df is not None:
            version_dfs.append(
                project(corrections_df, "*", row_no="0L", edition=literal(version))
            )
    affected_keys_df = latest_df.select(*AREA_KEY).distinct()
    affected_rows_df = staged(
        skew_safe_join(union_all(version_dfs), affected_keys_df, AREA_KEY, "left_semi")
    )
    ranked_df = project(
        affected_rows_df, "* EXCEPT (row_no)", row_no="struct(edition, row_no)"
    )
    previous_df = area_profiles(ranked_df.filter("edition < 2"))
    previous_df = project(
        previous_df, *AREA_KEY, previous=struct_of_columns(PROFILE_INDICATORS)
    )
    return area_profiles(ranked_df).join(previous_df, list(AREA_KEY), "left")


def compute_indicator_changes(recomputed_df: DataFrame) -> DataFrame:
    """Return one row per gained, lost or revised indicator in the ``recompute_profiles`` output."""
    value_pairs = array(
        record(
            {
                "indicator": literal(name),
                "old_value": f"double(previous.{name})",
                "new_value": f"double({name})",
            }
        )
        for name in PROFILE_INDICATORS
    )
    exploded_df = recomputed_df.selectExpr(*AREA_KEY, "uf", f"inline({value_pairs})")
    return project(
        exploded_df.filter("old_value IS DISTINCT FROM new_value"),
        "*",
        change="CASE WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost'"
        " ELSE 'revised' END",
    )


def apply_corrections(
    corrections_df: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    max_lost_figures: int | None = None,
) -> DataFrame:
    """Upsert corrections in the ``census_themes`` schema and refresh the affected documents.

    The store must have been built by ``publish_socioeconomic_areas`` from the same tables. The
    resulting documents match a full rerun on the corrected themes. Returns all documents, each with
    its ``outcome``. The indicator changes are written first; if more than ``max_lost_figures``
    values would become null, nothing is published. Corrections are recorded as applied only after
    all documents are written, so an interrupted run can be completed by rerunning it.
    """
    if missing_tables := [
        name for name in map(profile_table, LEVELS) if not warehouse.has(name)
    ]:
        raise FileNotFoundError(
            f"{missing_tables[0]} is missing; corrections need a whole load first."
        )
    latest_df = staged(get_latest_corrections(corrections_df))
    corrections_store = warehouse.documents(CORRECTIONS_TABLE)
    partition_expr = get_state_partition("cd_area")
    affected_partitions = corrections_store.reach(latest_df, partition_expr)
    applied_df = corrections_store.read(affected_partitions)
    recomputed_df, metrics = stage_with_metrics(
        recompute_profiles(tables.read("census_themes"), latest_df, applied_df),
        undrawn=f"count_if({_NEEDS_OUTLINE})",
        **{level: f"count_if(nivel = {literal(level)})" for level in LEVELS},
    )
    warehouse.write(
        CHANGES_TABLE, compute_indicator_changes(recomputed_df), **_CHANGE_COUNT_AGGS
    )
    lost_count = warehouse.report.figures[CHANGES_TABLE]["lost"]
    if max_lost_figures is not None and lost_count > max_lost_figures:
        raise ValueError(
            f"The corrections would turn {lost_count} figures into null; see {CHANGES_TABLE}."
        )

    outlines_df = (
        _get_new_area_boundaries(recomputed_df, tables) if metrics["undrawn"] else None
    )
    documents = AreaDocuments(tables, warehouse)

    def load_level(level: str) -> None:
        level_filter = f"nivel = {literal(level)}"
        level_outlines_df = (
            None
            if outlines_df is None
            else outlines_df.filter(level_filter).drop("nivel")
        )
        load_profiles(
            level, recomputed_df.filter(level_filter), level_outlines_df, documents
        )

    run_together(
        warehouse.spark,
        [partial(load_level, level) for level in LEVELS if metrics[level]],
    )
    if metrics["rows"]:
        existing_df = latest_df.limit(0) if applied_df is None else applied_df
        rules = FieldUpdateRules(overwrite=THEME_COLUMNS)
        merged_df = upsert_fields(
            existing_df, latest_df, _ROW_KEY, rules, unique_keys=True
        )
        warehouse.publish(
            CORRECTIONS_TABLE, merged_df, partition_expr, affected_partitions
        )
    return documents.everything()


def incremental_socioeconomic_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the census block, then apply the landed census themes to it as corrections.

    Returns each area document with its upsert outcome. Use ``apply_corrections`` to run only the
    second step.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    tasks = [
        partial(publish_socioeconomic_areas, spark, data_dir, warehouse),
        partial(landed_corrections, tables, warehouse),
    ]
    _, corrections_df = run_together(spark, tasks)
    return project(
        apply_corrections(corrections_df, tables, warehouse),
        *AREA_KEY,
        outcome=f"IF({OUTCOME_COLUMN} = 'kept', 'unchanged', {OUTCOME_COLUMN})",
        populacao_total="socioeconomico.populacao.total",
        pct_agua_rede_geral="socioeconomico.saneamento.pctAguaRedeGeral",
        total_escolas="educacao.totalEscolas",
    )


def compute_census_revision_impact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List every indicator that the landed census themes would change, without publishing."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    latest_df = staged(get_latest_corrections(landed_corrections(tables, warehouse)))
    return compute_indicator_changes(
        recompute_profiles(tables.read("census_themes"), latest_df)
    )


def _get_new_area_boundaries(recomputed_df: DataFrame, tables: Tables) -> DataFrame:
    """Return geometries for newly profiled areas; earlier loads already handled the others."""
    new_areas_df = recomputed_df.filter(_NEEDS_OUTLINE).select(*AREA_KEY)
    boundaries_df = skew_safe_join(
        tables.optional("boundaries"), new_areas_df, AREA_KEY, "left_semi"
    )
    outlines_df = get_latest_outlines(boundaries_df, _LEVELS_WITH_OUTLINES).select(
        *AREA_KEY, "geometria"
    )
    return staged(repair_and_simplify(outlines_df, _LEVELS_WITH_OUTLINES))
