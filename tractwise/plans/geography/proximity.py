"""Radius and nearest-neighbour searches, with distances in metres."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import valid_point_coordinates
from tractwise.operators.lineage import staged, stage_all
from tractwise.operators.nearest import find_nearest_site
from tractwise.operators.relational import aggregate, skew_safe_join, project
from tractwise.operators.spatial import (
    COORDINATE_COLUMNS,
    spots_in_areas,
    find_points_near_areas,
)
from tractwise.plans.geography.layers import get_latest_outlines
from tractwise.plans.schools.locations import geocoded_schools, select_school_points
from tractwise.sources.tables import Tables
from tractwise.territory import MUNICIPALITY, TRACT


def tracts_within_radius(
    spark: SparkSession, data_dir: str, radius_m: float = 5_000.0
) -> DataFrame:
    """Find all tracts within ``radius_m`` (default 5 km) of each municipality's published centroid."""
    tables = Tables(spark, data_dir)
    centroids = project(
        tables.read("published_areas").filter(f"nivel = '{MUNICIPALITY}'"),
        cd_municipio="cd_area",
        **valid_point_coordinates("centroide"),
    ).filter("longitude IS NOT NULL")
    tracts = staged(get_latest_outlines(tables.read("boundaries"), [TRACT]))
    nearby_tracts = skew_safe_join(
        centroids,
        find_points_near_areas(centroids, tracts, radius_m, on_sphere=True),
        COORDINATE_COLUMNS,
        "inner",
    )
    return nearby_tracts.selectExpr("cd_municipio", "cd_area AS cd_setor", "distance_m")


def near_boundary_recovery(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Assign schools on a boundary or outside every tract to the nearest tract within ``radius_m``.

    Distances are rounded to the millimetre, and ties are broken by the lowest tract code.
    """
    tables = Tables(spark, data_dir)
    points, tracts = stage_all(
        select_school_points(geocoded_schools(tables)),
        get_latest_outlines(tables.read("boundaries"), [TRACT]),
    )
    rounded_distance = "round(distance_m, 3)"
    matches = aggregate(
        find_points_near_areas(points, tracts, radius_m + 0.001, on_sphere=False),
        COORDINATE_COLUMNS,
        placed="bool_or(inside)",
        nearest=f"min(struct({rounded_distance} AS distance_m, cd_area AS cd_setor))"
        f" FILTER (WHERE {rounded_distance} <= {radius_m})",
    )
    unassigned = skew_safe_join(points, matches, COORDINATE_COLUMNS).filter(
        "placed IS NOT TRUE"
    )
    return unassigned.selectExpr(
        "co_entidade", "nearest.cd_setor", "nearest.distance_m"
    )


def nearest_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest public school for each tract that has none.

    Distance is measured from the centre of the tract's bounding box, with no upper limit.
    """
    tables = Tables(spark, data_dir)
    schools, tracts = stage_all(
        select_school_points(geocoded_schools(tables)),
        get_latest_outlines(tables.read("boundaries"), [TRACT]).filter(
            "geometria IS NOT NULL"
        ),
    )
    tracts_with_schools = (
        spots_in_areas(schools, tracts).selectExpr("cd_area").distinct()
    )
    bbox_centres = project(
        tracts.join(tracts_with_schools, "cd_area", "left_anti"),
        cd_setor="cd_area",
        longitude="(min_lon + max_lon) / 2",
        latitude="(min_lat + max_lat) / 2",
    )
    return find_nearest_site(bbox_centres, "cd_setor", schools, "co_entidade")
