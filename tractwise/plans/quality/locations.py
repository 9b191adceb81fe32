"""Checks that school coordinates are present and consistent with the declared locations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import percent
from tractwise.functions.geo import in_bbox
from tractwise.functions.parsing import whole
from tractwise.functions.text import match_key
from tractwise.operators.geocoding import ADDRESS_COLUMN
from tractwise.operators.lineage import broadcast_if_small, checkpoint, stage_all
from tractwise.operators.relational import aggregate, skew_safe_join, project
from tractwise.operators.spatial import join_points_to_areas, join_points_to_boxes
from tractwise.plans.geography.layers import BOUNDING_BOX_AGGS, get_latest_outlines
from tractwise.plans.geography.placement import place_schools
from tractwise.plans.schools.locations import geocoded_schools, select_school_points
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.territory import MUNICIPALITY, NEIGHBOURHOOD, TRACT

PLACEHOLDER_COORDINATE = -999


def find_schools_outside_state(schools: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return schools outside the bounding box of their state's tracts, with a likely ``cause``."""
    state_boxes = aggregate(tracts.filter("vertices > 0"), ["uf"], **BOUNDING_BOX_AGGS)
    points, state_boxes = run_together(
        schools.sparkSession,
        [
            partial(checkpoint, select_school_points(schools, "sg_uf")),
            partial(broadcast_if_small, state_boxes),
        ],
    )
    with_state_box = skew_safe_join(
        points, state_boxes.withColumnRenamed("uf", "sg_uf"), ["sg_uf"], "inner"
    )
    out_of_bounds = project(
        with_state_box.filter(f"NOT {in_bbox()}"),
        *points.columns,
        swapped=in_bbox("latitude", "longitude"),
    )
    matched_states = aggregate(
        join_points_to_boxes(out_of_bounds, state_boxes),
        ["co_entidade"],
        found_uf="min(uf)",
    )
    return project(
        out_of_bounds.join(matched_states, "co_entidade", "left"),
        *points.columns,
        cause="CASE WHEN swapped THEN 'swapped' WHEN found_uf IS NOT NULL THEN 'other_state'"
        " ELSE 'outside_region' END",
        found_uf="found_uf",
    )


def coordinates_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools geocoded outside their declared state and classify the likely cause."""
    tables = Tables(spark, data_dir)
    tracts = get_latest_outlines(tables.read("boundaries"), [TRACT], "uf")
    return find_schools_outside_state(geocoded_schools(tables), tracts)


def declared_area_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools geocoded to a municipality or neighbourhood other than the declared one."""
    tables = Tables(spark, data_dir)
    points, areas = stage_all(
        select_school_points(geocoded_schools(tables), "co_municipio", "no_bairro"),
        get_latest_outlines(
            tables.read("boundaries"), [MUNICIPALITY, NEIGHBOURHOOD], "nm_bairro"
        ),
    )
    is_municipality = f"nivel = '{MUNICIPALITY}'"
    code_mismatch = f"{whole('co_municipio')} != {whole('cd_area')}"
    name_mismatch = (
        f"nullif({match_key('no_bairro')}, '') != nullif({match_key('nm_bairro')}, '')"
    )
    return project(
        join_points_to_areas(points, areas).filter(
            f"IF({is_municipality}, {code_mismatch}, {name_mismatch})"
        ),
        *("co_entidade", "nivel", "cd_area"),
        declared=f"IF({is_municipality}, co_municipio, no_bairro)",
        found=f"IF({is_municipality}, cd_area, nm_bairro)",
    )


def geocoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded schools, coordinate sources and area matches, per state and overall."""
    tables = Tables(spark, data_dir)
    location_columns = (
        "co_entidade",
        "sg_uf",
        "origin",
        "longitude",
        "latitude",
        "located",
    )
    schools, areas = stage_all(
        geocoded_schools(tables).selectExpr(*location_columns),
        get_latest_outlines(tables.read("boundaries"), [NEIGHBOURHOOD, TRACT], "uf"),
    )
    area_flags = aggregate(
        place_schools(schools, areas),
        ["co_entidade"],
        in_tract=f"bool_or(nivel = '{TRACT}')",
        in_neighbourhood=f"bool_or(nivel = '{NEIGHBOURHOOD}')",
    )
    count_exprs = {
        "schools": "count(*)",
        "from_known": "count_if(origin = 'known')",
        "from_cache": "count_if(origin = 'cache')",
        "pending": "count_if(origin = 'pending')",
        "located": "count_if(located)",
        "placeholders": f"count_if({PLACEHOLDER_COORDINATE} IN (longitude, latitude))",
        "in_tract": "count_if(in_tract)",
        "in_neighbourhood": "count_if(in_neighbourhood)",
    }
    by_state = aggregate(
        schools.join(area_flags, "co_entidade", "left"), ["sg_uf"], **count_exprs
    )
    overall = project(
        by_state,
        sg_uf="'ALL'",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    return project(
        by_state.unionByName(overall), "*", pct_located=percent("located", "schools")
    )


def shared_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by schools with different addresses.

    A geocoder that cannot resolve a street falls back to the town centre, so all affected schools
    are assigned to the same tract.
    """
    points = select_school_points(
        geocoded_schools(Tables(spark, data_dir)), ADDRESS_COLUMN
    )
    return aggregate(
        points,
        ["longitude", "latitude"],
        schools="count(*)",
        addresses=f"count(DISTINCT {ADDRESS_COLUMN})",
        first_school="min(co_entidade)",
    ).filter("addresses > 1")


def double_counted_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools assigned to multiple areas of the same level because boundaries overlap."""
    tables = Tables(spark, data_dir)
    schools, areas = stage_all(
        select_school_points(geocoded_schools(tables), "sg_uf", "located"),
        get_latest_outlines(tables.read("boundaries"), [NEIGHBOURHOOD, TRACT], "uf"),
    )
    return aggregate(
        place_schools(schools, areas),
        ["co_entidade", "nivel"],
        areas="count(*)",
        first_area="min(cd_area)",
        last_area="max(cd_area)",
    ).filter("areas > 1")
