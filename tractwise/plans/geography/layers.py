"""Boundary layers: latest outlines, spatial indexing, validation, repair and simplification."""

from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import geojson, geojson_type, flatten_vertices
from tractwise.functions.sql import all_not_null, is_in, map_code_to_label
from tractwise.operators.area_index import AreaIndex
from tractwise.operators.lineage import broadcast_if_small, staged
from tractwise.operators.outlines import (
    validate_outlines,
    repaired,
    simplify_outlines,
    with_area,
)
from tractwise.operators.overlaps import find_overlapping_areas
from tractwise.operators.relational import (
    aggregate,
    create_constant_table,
    last_per_key,
    project,
)
from tractwise.operators.spatial import with_extent
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import AREA_KEY, NEIGHBOURHOOD, TRACT

# Maximum deviation, in degrees, of a simplified outline from the official one.
SIMPLIFY_TOLERANCES = {TRACT: 0.0005, NEIGHBOURHOOD: 0.0001}

# Counts to report for a table produced by ``repair_and_simplify``.
OUTLINE_COUNT_AGGS = {
    "without_geometry": "count_if(repair_status = 'absent')",
    "repaired": "count_if(repair_status = 'repaired')",
}

BOUNDING_BOX_AGGS = {
    "min_lon": "min(min_lon)",
    "min_lat": "min(min_lat)",
    "max_lon": "max(max_lon)",
    "max_lat": "max(max_lat)",
}


def get_latest_attributes(
    boundaries: DataFrame, levels: Sequence[str], *columns: str
) -> DataFrame:
    """Return the given columns of each area's latest boundary, without reading geometry."""
    rows = boundaries.filter(is_in("nivel", levels)).selectExpr(
        "row_no", *AREA_KEY, *columns
    )
    return last_per_key(rows, AREA_KEY)


def get_latest_outlines(
    boundaries: DataFrame, levels: Sequence[str] | None, *columns: str
) -> DataFrame:
    """Return each area's latest boundary with its geometry and extent, for some or all levels.

    Revised areas are identified from the keys alone; if they are few enough to broadcast, no
    geometry is shuffled. ``columns`` may include ``versions``, the area's boundary version count.
    """
    rows = boundaries.filter(all_not_null(AREA_KEY))
    rows = rows if levels is None else rows.filter(is_in("nivel", levels))
    version_stats = aggregate(
        rows, AREA_KEY, _latest="max(row_no)", _versions="count(*)"
    )
    revised = broadcast_if_small(version_stats.filter("_versions > 1"))
    latest = rows.join(revised, list(AREA_KEY), "left").filter(
        "coalesce(row_no = _latest, true)"
    )
    with_versions = project(latest, "*", versions="coalesce(_versions, 1)")
    return with_extent(
        with_versions.selectExpr("row_no", *AREA_KEY, *columns, "geometria")
    )


def get_or_build_spatial_index(
    boundaries: DataFrame, levels: Sequence[str], warehouse: Warehouse
) -> AreaIndex:
    """Return the spatial index for the levels, cached in the warehouse until their boundaries change.

    Boundaries are append-only, so a hash of their keys is enough to detect changes.
    """
    folder = f"gold/area_index/{'_'.join(levels)}"
    level_boundaries = boundaries.filter(is_in("nivel", levels))
    fingerprint = str(
        level_boundaries.selectExpr(
            "bit_xor(xxhash64(row_no, nivel, cd_area, uf))"
        ).first()[0]
    )
    marker_table = f"{folder}/edition"
    if (
        warehouse.has(marker_table)
        and warehouse.read(marker_table).first()[0] == fingerprint
    ):
        warehouse.report.record(folder, reused=True)
        return AreaIndex(
            *(warehouse.read(f"{folder}/{field.name}") for field in fields(AreaIndex))
        )

    def write_marker(value: str) -> None:
        warehouse.write(
            marker_table, create_constant_table(warehouse.spark, ["edition"], [[value]])
        )

    if warehouse.has(marker_table):
        write_marker("being rebuilt")
    areas = staged(get_latest_outlines(boundaries, levels, "uf"))
    index = AreaIndex.build(
        areas, lambda name, table: warehouse.write(f"{folder}/{name}", table)
    )
    write_marker(fingerprint)
    warehouse.report.record(folder, reused=False)
    return index


def repair_and_simplify(areas: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Repair ``geometria``, simplify it with each level's tolerance, and return it as GeoJSON."""
    tolerances = {
        level: SIMPLIFY_TOLERANCES[level]
        for level in levels
        if level in SIMPLIFY_TOLERANCES
    }
    return repaired(
        areas, map_code_to_label("nivel", tolerances) if tolerances else 0.0
    )


def write_map_outlines(
    boundaries: DataFrame,
    level: str,
    warehouse: Warehouse,
    map_areas: DataFrame | None = None,
) -> DataFrame:
    """Write the repaired and simplified outlines of one level, skipping areas without geometry.

    Pass ``map_areas`` to reuse the latest boundaries already processed by ``repair_and_simplify``.
    """
    if map_areas is None:
        outlines = get_latest_outlines(boundaries, [level]).filter(
            "geometria IS NOT NULL"
        )
        areas = repair_and_simplify(
            outlines.selectExpr(*AREA_KEY, "geometria"), [level]
        )
    else:
        areas = map_areas.filter(f"nivel = '{level}' AND repair_status != 'absent'")
    map_outlines = areas.select("cd_area", "geometria", "repair_status")
    return warehouse.write(
        f"gold/outlines/{level}", map_outlines, repaired=OUTLINE_COUNT_AGGS["repaired"]
    )


def boundary_layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, coverage and bounding box of each boundary layer per state."""
    boundaries = Tables(spark, data_dir).read("boundaries")
    hole_count = "aggregate(geometria.coordinates, 0L, (n, rings) -> n + greatest(size(rings) - 1, 0))"
    return aggregate(
        get_latest_outlines(boundaries, None, "uf", "cd_mun", "versions"),
        ["nivel", "uf"],
        areas="count(*)",
        revised_areas="count_if(versions > 1)",
        without_geometry="count_if(geometria IS NULL)",
        municipalities="count(DISTINCT cd_mun)",
        multi_polygons="count_if(array_size(geometria.coordinates) > 1)",
        holes=f"coalesce(sum({hole_count}), 0)",
        vertices="sum(vertices)",
        **BOUNDING_BOX_AGGS,
    )


def boundary_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the outlines in all layers, including superseded ones, and report their defects."""
    return validate_outlines(
        with_extent(Tables(spark, data_dir).read("boundaries"))
    ).selectExpr(
        "row_no",
        *AREA_KEY,
        *(
            "no_geometry",
            "open_rings",
            "repeated_vertices",
            "flat_rings",
            "crosses",
            "is_valid",
        ),
    )


def overlapping_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-level areas whose latest outlines overlap, with the size of the overlap."""
    areas = get_latest_outlines(Tables(spark, data_dir).read("boundaries"), None)
    return find_overlapping_areas(areas, *AREA_KEY)


def repair_boundaries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair unclosed, degenerate and self-intersecting rings, preserving each area's footprint."""
    warehouse = warehouse or Warehouse.scratch(spark)
    areas = with_area(
        repaired(get_latest_outlines(Tables(spark, data_dir).read("boundaries"), None))
    )
    return warehouse.write(
        "gold/repaired_boundaries",
        areas.selectExpr(
            *AREA_KEY, "repair_status AS status", "area_deg2", "geometria.coordinates"
        ),
        repaired="count_if(status = 'repaired')",
        failed="count_if(status = 'failed')",
    )


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tract and neighbourhood outlines for maps while preserving their validity."""
    areas = get_latest_outlines(
        Tables(spark, data_dir).read("boundaries"), list(SIMPLIFY_TOLERANCES)
    )
    return project(
        simplify_outlines(
            areas.filter("geometria IS NOT NULL"),
            map_code_to_label("nivel", SIMPLIFY_TOLERANCES),
        ),
        *AREA_KEY,
        vertices_before="vertices",
        vertices_after=f"size({flatten_vertices('geometria')})",
        coordinates="geometria.coordinates",
    )


def boundary_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's latest boundary as a GeoJSON string, without simplification or repair."""
    return project(
        get_latest_outlines(Tables(spark, data_dir).read("boundaries"), None),
        *AREA_KEY,
        geometry_type=geojson_type("geometria"),
        polygons="coalesce(array_size(geometria.coordinates), 0)",
        vertices="vertices",
        geojson=geojson("geometria"),
    )
