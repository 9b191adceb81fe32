"""Contiguity analysis on census tracts, where tracts that share a vertex are adjacent."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import whole
from tractwise.operators.adjacency import find_connected_zones, compute_hops_to_nearest
from tractwise.operators.lineage import checkpoint, stage_all
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
)
from tractwise.operators.spatial import spots_in_areas
from tractwise.plans.geography.layers import get_latest_outlines
from tractwise.plans.schools.locations import geocoded_schools, select_school_points
from tractwise.plans.socioeconomic.indicators import (
    ILLITERACY,
    POPULATION,
    SEWERAGE,
    area_profiles,
    is_deprived,
)
from tractwise.sources.tables import Tables
from tractwise.territory import TRACT


def deprived_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent tracts with high illiteracy and low sewerage coverage into intervention zones."""
    tables = Tables(spark, data_dir)
    profiles = area_profiles(
        tables.read("census_themes"), [TRACT], [POPULATION, ILLITERACY, SEWERAGE]
    )
    outlines = get_latest_outlines(tables.read("boundaries"), [TRACT]).filter(
        "geometria IS NOT NULL"
    )
    deprived = profiles.filter(is_deprived(ILLITERACY, SEWERAGE))
    deprived_with_geometry = deprived.join(disable_broadcast(outlines), "cd_area")
    tracts = checkpoint(
        project(deprived_with_geometry, POPULATION, "geometria", cd_setor="cd_area")
    )
    members = find_connected_zones(tracts, "cd_setor")
    zones = aggregate(
        members,
        ["zone_id"],
        zone_tracts="count(*)",
        zone_population=f"coalesce(sum({POPULATION}), 0)",
    )
    return skew_safe_join(members, zones, ["zone_id"]).selectExpr(
        "cd_setor", *zones.columns
    )


def school_access_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each tract to the nearest one with a public upper-secondary school."""
    tables = Tables(spark, data_dir)
    schools, tracts = stage_all(
        select_school_points(
            geocoded_schools(tables).filter(f"{whole('qt_mat_med')} > 0")
        ),
        get_latest_outlines(tables.read("boundaries"), [TRACT]).filter(
            "geometria IS NOT NULL"
        ),
    )
    hop_counts = compute_hops_to_nearest(
        tracts, spots_in_areas(schools, tracts), "cd_area"
    )
    return project(hop_counts, cd_setor="cd_area", hops="hops", source_setor="source")
