"""Ingest the three boundary layers from zipped per-state shapefiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import (
    BBOX_COLUMNS,
    is_valid_shape,
    multi_polygon,
    flatten_vertices,
)
from tractwise.functions.sql import any_of, case_of, literal
from tractwise.operators.lineage import staged
from tractwise.operators.relational import project, union_all
from tractwise.operators.spatial import with_bounding_box
from tractwise.operators.unprojection import unproject_coordinates
from tractwise.plans.ingest.outputs import (
    POSITION_COLUMNS,
    IS_USABLE,
    report_rejected,
    with_catch_all_table,
)
from tractwise.session import run_together
from tractwise.sources.landing import RECORD_SORT_KEY, get_latest_files
from tractwise.sources.scans import scan_shapefiles
from tractwise.sources.schemas import BOUNDARY_ATTRIBUTES
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS, MUNICIPALITY, NEIGHBOURHOOD, TRACT

_KEY_ATTRIBUTES = {
    MUNICIPALITY: "cd_mun",
    NEIGHBOURHOOD: "cd_bairro",
    TRACT: "cd_setor",
}

_LAYER_FILTERS = with_catch_all_table({level: f"nivel = '{level}'" for level in LEVELS})
_RING_COUNT = "coalesce(array_size(flatten(geometria.coordinates)), 0)"


def get_layer_table_name(layer: str) -> str:
    """Return the warehouse table name for a consolidated layer."""
    return f"silver/boundaries/{layer}"


def build_boundary_records(scanned: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the standard shapefile attributes into columns, keeping the full ``attributes`` map."""
    area_code_exprs = {
        level: f"attributes['{name}']" for level, name in _KEY_ATTRIBUTES.items()
    }
    return project(
        scanned.filter(IS_USABLE),
        *extra_columns,
        *POSITION_COLUMNS,
        "nivel",
        "uf",
        cd_area=case_of("nivel", area_code_exprs),
        **{name: f"attributes['{name}']" for name in BOUNDARY_ATTRIBUTES},
        attributes="attributes",
        geometria=multi_polygon("coordinates"),
    )


def ingest_boundaries(
    landed: DataFrame, warehouse: Warehouse, refresh: bool = False
) -> DataFrame:
    """Write one table per layer and return the union of all layers.

    Boundaries change only every few years, so a fully written layer with no newly landed files is
    reused unless ``refresh`` is set.
    """
    latest_file_ids = project(
        landed.filter("kind = 'boundary'"),
        **{
            layer: f"max(IF({predicate}, file_id, NULL))"
            for layer, predicate in _LAYER_FILTERS.items()
        },
    ).first()
    stale_layers = [
        layer
        for layer in _LAYER_FILTERS
        if refresh or not _is_complete(warehouse, layer, latest_file_ids[layer])
    ]
    reused_layers = [layer for layer in _LAYER_FILTERS if layer not in stale_layers]
    warehouse.report.record("boundaries", reused_layers=reused_layers)
    actions = [
        partial(warehouse.read, get_layer_table_name(layer)) for layer in reused_layers
    ]
    if stale_layers:
        files = get_latest_files(
            landed,
            f"kind = 'boundary' AND {any_of(map(_LAYER_FILTERS.get, stale_layers))}",
        )
        scanned = scan_shapefiles(files)
        records = build_boundary_records(scanned)
        for layer in stale_layers:
            as_of_expr = f"bigint({literal(latest_file_ids[layer])})"
            rows = project(
                records.filter(_LAYER_FILTERS[layer]), "*", as_of_file_id=as_of_expr
            )
            actions.append(partial(warehouse.write, get_layer_table_name(layer), rows))
        actions.append(partial(report_rejected, warehouse, "boundaries", scanned))
    return union_all(run_together(warehouse.spark, actions)[: len(_LAYER_FILTERS)])


def _is_complete(warehouse: Warehouse, layer: str, latest_file_id: int | None) -> bool:
    if not warehouse.has(get_layer_table_name(layer)):
        return False
    high_water_mark = warehouse.read(get_layer_table_name(layer)).selectExpr(
        "max(as_of_file_id)"
    )
    return high_water_mark.first()[0] == latest_file_id


def to_boundaries_schema(records: DataFrame) -> DataFrame:
    """Convert ingested records to the ``boundaries`` table schema."""
    columns = ("nivel", "cd_area", "uf", *BOUNDARY_ATTRIBUTES, "geometria")
    return project(records, *columns, row_no=RECORD_SORT_KEY)


def read_level_boundaries(
    tables: Tables, warehouse: Warehouse, level: str
) -> DataFrame:
    """Read the ``boundaries`` input table, falling back to the ingested layer for ``level``."""
    if not tables.has("boundaries") and warehouse.has(get_layer_table_name(level)):
        return to_boundaries_schema(warehouse.read(get_layer_table_name(level)))
    return tables.optional("boundaries")


def boundary_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Consolidate zipped per-state shapefiles into municipality, neighbourhood and tract layers.

    Returns each record's codes, names, ring and vertex counts, and bounding box.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records = ingest_boundaries(
        Tables(spark, data_dir).read("landed_files"), warehouse, refresh
    )
    return with_bounding_box(records).selectExpr(
        *POSITION_COLUMNS,
        *("nivel", "uf", "cd_area", "cd_mun", "nm_mun", "nm_bairro"),
        f"{_RING_COUNT} AS rings",
        "vertices",
        *BBOX_COLUMNS,
    )


def reproject_boundaries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reproject shapefiles with projected coordinates to longitude/latitude instead of skipping them.

    Reads the landed boundary files and the optional ``projected_archives`` table, tags each with
    its ``source``, and writes one table per layer, separate from the official layers. Files with an
    unknown coordinate system are rejected. Records with an invalid vertex coordinate are marked
    ``unmappable`` and get a null geometry. Both cases are reported.

    Returns each record's status, ring and vertex counts, bounding box and mean vertex coordinates.
    """
    tables, warehouse = Tables(spark, data_dir), warehouse or Warehouse.scratch(spark)

    def scan_source(source: str, report_name: str, files: DataFrame) -> DataFrame:
        scanned = scan_shapefiles(files, with_system=True)
        report_rejected(warehouse, f"reprojected_{report_name}", scanned)
        return project(scanned, "*", source=literal(source))

    boundary_files = get_latest_files(tables.read("landed_files"), "kind = 'boundary'")
    survey_files = get_latest_files(tables.optional("projected_archives"))
    scan_actions = [
        partial(scan_source, "landed_files", "boundaries", boundary_files),
        partial(scan_source, "projected_archives", "surveys", survey_files),
    ]
    reprojected = _write_reprojected(
        union_all(run_together(spark, scan_actions)), warehouse
    )
    mean_exprs = {
        f"mean_{axis}": f"aggregate({flatten_vertices('geometria')}, 0D, (sum, v) -> sum + v[{index}])"
        " / nullif(vertices, 0)"
        for index, axis in enumerate(("lon", "lat"))
    }
    return project(
        with_bounding_box(reprojected),
        *("source", *POSITION_COLUMNS, "nivel", "uf", "cd_area", "status", "rings"),
        "delivered_vertices AS vertices",
        *BBOX_COLUMNS,
        **mean_exprs,
    )


def _write_reprojected(scanned: DataFrame, warehouse: Warehouse) -> DataFrame:
    reprojected = project(
        build_boundary_records(unproject_coordinates(scanned), "source"),
        "*",
        rings=_RING_COUNT,
        delivered_vertices=f"coalesce(array_size({flatten_vertices('geometria')}), 0)",
        is_mapped=is_valid_shape("geometria"),
    )
    records = staged(
        project(
            reprojected,
            "* EXCEPT (geometria, is_mapped)",
            status="IF(is_mapped, 'ok', IF(delivered_vertices = 0, 'empty', 'unmappable'))",
            geometria="IF(is_mapped, geometria, NULL)",
        )
    )

    def write_layer(layer: str) -> DataFrame:
        table_name = f"silver/reprojected/{layer}"
        rows = records.filter(_LAYER_FILTERS[layer])
        stored = warehouse.write(
            table_name, rows, unmappable="count_if(status = 'unmappable')"
        )
        if unmappable_count := warehouse.report.figures[table_name]["unmappable"]:
            message = (
                f"{unmappable_count} outline(s) have a vertex that is no place on earth"
            )
            warehouse.report.error(table_name, message)
        return stored

    return union_all(
        run_together(
            warehouse.spark, [partial(write_layer, layer) for layer in _LAYER_FILTERS]
        )
    )
