"""Aggregate education metrics by municipality, neighbourhood and tract."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tractwise.functions.arithmetic import exact_mean
from tractwise.functions.geo import point_or_null
from tractwise.functions.parsing import whole
from tractwise.functions.sql import is_in, map_code_to_label, literal
from tractwise.functions.text import clean_name
from tractwise.operators.lineage import checkpoint, staged
from tractwise.operators.relational import disable_broadcast, project
from tractwise.plans.education.metrics import (
    METRICS,
    compute_education_metrics,
    get_metric_input_columns,
    with_measures,
)
from tractwise.plans.geography.layers import get_latest_outlines, repair_and_simplify
from tractwise.plans.geography.placement import store_placement
from tractwise.plans.schools.indicators import extract_school_measures
from tractwise.plans.schools.locations import geocoded_schools
from tractwise.report import Report
from tractwise.session import run_together
from tractwise.sources.schemas import BOUNDARY_ATTRIBUTES
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, MUNICIPALITY

MEMBERSHIP_TABLE = "gold/education/members"

# Maps census tract type codes to labels.
TRACT_TYPES = {
    "0": "comum",
    "1": "aglomerado_subnormal",
    "4": "embarcacao",
    "5": "aldeia_indigena",
    "6": "penitenciaria",
    "7": "asilo_orfanato",
    "8": "hospital_clinica",
    "9": "outro_especial",
}
OTHER_TRACT_TYPE = "outro"

_LOCATION_COLUMNS = (
    "sg_uf",
    "co_municipio",
    "no_municipio",
    "longitude",
    "latitude",
    "located",
)


class AreaInputs(NamedTuple):
    """Input DataFrames for computing education metrics at any level."""

    facts: DataFrame
    """One row per school, with its location and metric input columns."""
    areas: DataFrame
    """The latest boundaries and their attributes, after ``repair_and_simplify`` if used for maps."""
    members: DataFrame | None
    """School-to-area mapping for neighbourhoods and tracts, or None if neither is requested."""


def select_school_facts(schools_df: DataFrame) -> DataFrame:
    """Select the ID, location and metric input columns from geocoded schools."""
    return schools_df.selectExpr(
        "co_entidade", *_LOCATION_COLUMNS, *get_metric_input_columns(schools_df)
    )


def get_outlines_with_attributes(
    boundaries_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Return the latest boundaries for the given levels, with all their attributes."""
    return get_latest_outlines(boundaries_df, levels, "uf", *BOUNDARY_ATTRIBUTES)


def build_area_inputs(
    schools_df: DataFrame,
    measure_dfs: Sequence[DataFrame],
    boundaries_df: DataFrame,
    levels: Sequence[str],
    report: Report,
    is_stored: bool = False,
    for_maps: bool = True,
    map_areas: DataFrame | None = None,
) -> AreaInputs:
    """Build the inputs for the given levels, repairing and simplifying outlines if ``for_maps``.

    The spatial join always uses the original outlines, so map geometries are prepared concurrently
    unless supplied as ``map_areas``. The number of matched schools is recorded in ``report``.
    """
    schools_df = select_school_facts(schools_df)
    outlines_df = get_outlines_with_attributes(boundaries_df, levels)
    spatial_levels = [level for level in levels if level != MUNICIPALITY]
    run_concurrently = partial(run_together, schools_df.sparkSession)

    def prepare_areas() -> DataFrame:
        if map_areas is not None:
            return map_areas
        return (
            staged(repair_and_simplify(outlines_df, levels))
            if for_maps
            else outlines_df
        )

    def checkpoint_membership(matched_df: DataFrame) -> DataFrame:
        return checkpoint(matched_df.select("co_entidade", *AREA_KEY))

    def build_facts_and_membership() -> Sequence[DataFrame | None]:
        if not spatial_levels:
            return checkpoint(with_measures(schools_df, measure_dfs)), None
        join_outlines_df = outlines_df.filter(is_in("nivel", spatial_levels)).drop(
            *BOUNDARY_ATTRIBUTES
        )
        stored_schools_df, staged_outlines_df = run_concurrently(
            [
                lambda: schools_df if is_stored else checkpoint(schools_df),
                partial(staged, join_outlines_df),
            ]
        )
        return run_concurrently(
            [
                lambda: checkpoint(with_measures(stored_schools_df, measure_dfs)),
                partial(
                    store_placement,
                    stored_schools_df,
                    staged_outlines_df,
                    spatial_levels,
                    report,
                    checkpoint_membership,
                ),
            ]
        )

    areas_df, (facts_df, membership_df) = run_concurrently(
        [prepare_areas, build_facts_and_membership]
    )
    return AreaInputs(facts_df, areas_df, membership_df)


def read_area_inputs(
    tables: Tables, warehouse: Warehouse, levels: Sequence[str], for_maps: bool = True
) -> AreaInputs:
    """Read the input tables and pass them to ``build_area_inputs``."""
    sheets_df = tables.optional("indicator_sheets")
    # Municipalities are grouped by declared code, so their boundaries are only needed for maps.
    read_table = tables.optional if list(levels) == [MUNICIPALITY] else tables.read
    return build_area_inputs(
        geocoded_schools(tables, warehouse),
        [extract_school_measures(sheets_df)],
        read_table("boundaries"),
        levels,
        warehouse.report,
        for_maps=for_maps,
    )


def build_declared_membership(schools_df: DataFrame) -> DataFrame:
    """Map each school to the area key of its declared municipality, dropping those without one."""
    area_code_expr = f"string({whole('co_municipio')})"
    membership_df = project(
        schools_df, "co_entidade", nivel=literal(MUNICIPALITY), cd_area=area_code_expr
    )
    return membership_df.filter("cd_area IS NOT NULL")


def aggregate_by_declared_municipality(facts_df: DataFrame) -> DataFrame:
    """Aggregate metrics by declared municipality, so schools without coordinates are included.

    The centroid is the mean position of the geocoded schools, not the centroid of the boundary.
    """

    def first_non_null(column: str) -> str:
        return f"min_by({column}, co_entidade) FILTER (WHERE {column} IS NOT NULL)"

    metrics_df = compute_education_metrics(
        project(facts_df, "*", municipio_id_ibge=whole("co_municipio")),
        ["municipio_id_ibge"],
        municipio=first_non_null("no_municipio"),
        sg_uf=first_non_null("sg_uf"),
        centro_lon=exact_mean("IF(located, longitude, NULL)", 7),
        centro_lat=exact_mean("IF(located, latitude, NULL)", 7),
    )
    return project(
        metrics_df,
        "*",
        nivel=literal(MUNICIPALITY),
        cd_area="string(municipio_id_ibge)",
        centroide=point_or_null("centro_lon", "centro_lat"),
    )


def aggregate_by_containing_area(
    facts_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Aggregate metrics for each area over the schools it contains."""
    return compute_education_metrics(
        membership_df.join(facts_df, "co_entidade"), AREA_KEY
    )


def build_municipality_rows(facts_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Aggregate metrics by declared municipality and left join each municipality's geometry."""
    outlines_df = disable_broadcast(
        areas_df.selectExpr("cd_area", "geometria", "repair_status")
    )
    joined_df = aggregate_by_declared_municipality(facts_df).join(
        outlines_df, "cd_area", "left"
    )
    return joined_df.fillna("absent", "repair_status")


def build_containing_area_rows(
    facts_df: DataFrame, membership_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Aggregate metrics by containing area and add its geometry, attributes and display labels."""
    neighbourhood_name = clean_name("nm_bairro")
    return project(
        aggregate_by_containing_area(facts_df, membership_df).join(
            disable_broadcast(areas_df), list(AREA_KEY)
        ),
        *AREA_KEY,
        *BOUNDARY_ATTRIBUTES,
        *METRICS,
        nome_area=f"coalesce({neighbourhood_name}, {clean_name('nm_mun')})",
        tem_bairro_oficial=f"{neighbourhood_name} IS NOT NULL",
        tipo_setor=map_code_to_label("cd_tipo", TRACT_TYPES, literal(OTHER_TRACT_TYPE)),
        geometria="geometria",
        repair_status="repair_status",
    )
