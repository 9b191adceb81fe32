"""Repair missing, placeholder and out-of-state school coordinates, trying free sources first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.geo import BBOX_COLUMNS, in_bbox, is_valid_point
from tractwise.functions.sql import Sql, literal
from tractwise.operators.geocoding import (
    ADDRESS_COLUMN,
    Geocoder,
    GeocodingBatchConfig,
    GeocodeResponseStore,
    geocode_into_store,
)
from tractwise.operators.lineage import new_scratch_path, staged
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
)
from tractwise.plans.geography.layers import BOUNDING_BOX_AGGS, get_latest_outlines
from tractwise.plans.quality.locations import PLACEHOLDER_COORDINATE
from tractwise.plans.schools.locations import (
    PostalCodeGeocoder,
    read_address_cache,
    geocoded_schools,
)
from tractwise.session import run_together
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, TRACT

CLEANED_COORDINATES_TABLE = "silver/cleaned_coordinates"
UNRESOLVED_SCHOOLS_TABLE = "rejected/unresolved_coordinates"

_POINT = "struct(longitude, latitude)"
_IS_UNRESOLVED = "outcome = 'unresolved'"


def is_acceptable(point: Sql) -> Sql:
    """Check that a point is valid and inside the row's bounding box, if any. Never null."""
    coordinates = f"{point}.longitude", f"{point}.latitude"
    return (
        f"({is_valid_point(*coordinates)} AND coalesce({in_bbox(*coordinates)}, true))"
    )


def resolve_from_free_sources(
    schools: DataFrame, tracts: DataFrame, cache: DataFrame, directories: DataFrame
) -> DataFrame:
    """Set ``point`` to each school's first acceptable candidate: original, cache, then directory.

    ``outcome`` records the source used, and ``problem`` why the ``original`` point was rejected.
    """
    region_tracts = tracts.filter(f"vertices > 0 AND {NORTHEAST.has_state('uf')}")
    # Small enough to broadcast: one row per state in the region.
    state_bboxes = F.broadcast(
        aggregate(region_tracts, ["uf AS sg_uf"], **BOUNDING_BOX_AGGS)
    )
    original_points = project(
        schools, "co_entidade", "sg_uf", ADDRESS_COLUMN, "located", original=_POINT
    )
    is_original_acceptable = is_acceptable("original")
    validated = project(
        original_points.join(state_bboxes, "sg_uf", "left"),
        "* EXCEPT (located)",
        point=f"IF({is_original_acceptable}, original, NULL)",
        outcome=f"IF({is_original_acceptable}, 'kept', 'unresolved')",
        problem=f"CASE WHEN {is_original_acceptable} THEN NULL WHEN located THEN 'outside_state'"
        f" WHEN {PLACEHOLDER_COORDINATE} IN (original.longitude, original.latitude) THEN 'placeholder'"
        " ELSE 'no_point' END",
    )
    validated = staged(
        _apply_candidate_points(
            validated, _get_latest_point_by_address(cache), ADDRESS_COLUMN, "cache"
        )
    )
    directory_points = project(
        directories.filter("tipo = 'escola'"), co_entidade="codigo", offer=_POINT
    )
    unresolved = validated.filter(_IS_UNRESOLVED).select("co_entidade", *BBOX_COLUMNS)
    candidates = skew_safe_join(
        directory_points, unresolved, ["co_entidade"], "inner"
    ).filter(is_acceptable("offer"))
    deduplicated_candidates = aggregate(candidates, ["co_entidade"], offer="min(offer)")
    return _apply_candidate_points(
        validated, deduplicated_candidates, "co_entidade", "directory"
    )


def resolve_from_geocoder(
    schools: DataFrame,
    warehouse: Warehouse,
    geocoder: Geocoder,
    batch_config: GeocodingBatchConfig,
) -> DataFrame:
    """Geocode the unresolved rows of materialized ``schools`` once per address, bypassing the cache."""
    spark = warehouse.spark
    store = GeocodeResponseStore(
        spark, new_scratch_path(spark, "replies"), new_scratch_path(spark, "waves")
    )
    lookup_count = geocode_into_store(
        store, schools.filter(_IS_UNRESOLVED), geocoder, 0, batch_config
    )
    warehouse.report.record("geocoder", lookups=lookup_count)
    return (
        _apply_candidate_points(
            schools,
            _get_latest_point_by_address(store.read()),
            ADDRESS_COLUMN,
            "geocoder",
        )
        if lookup_count
        else schools
    )


def school_coordinate_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    geocoder: Geocoder | None = None,
    batch_config: GeocodingBatchConfig = GeocodingBatchConfig(),
) -> DataFrame:
    """Replace invalid school coordinates, trying free sources before the geocoder.

    Writes a drop-in replacement for ``known_coordinates`` and a table of unresolved schools for
    manual correction. ``geocoder`` defaults to a lookup in the postal-code table.
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    partially_repaired = resolve_from_free_sources(
        geocoded_schools(tables, warehouse),
        get_latest_outlines(tables.read("boundaries"), [TRACT], "uf"),
        read_address_cache(tables, warehouse),
        tables.optional("directories"),
    )
    geocoder = geocoder or PostalCodeGeocoder(tables.read("postal_codes"))
    repaired = staged(
        resolve_from_geocoder(
            staged(partially_repaired), warehouse, geocoder, batch_config
        )
    )
    cleaned = repaired.filter(f"NOT {_IS_UNRESOLVED}").selectExpr(
        "xxhash64(co_entidade) >>> 1 AS row_no",
        "co_entidade",
        "point.latitude",
        "point.longitude",
    )
    unresolved = repaired.filter(_IS_UNRESOLVED).select(
        "co_entidade", "sg_uf", ADDRESS_COLUMN, "problem", "original.*"
    )
    *_, outcome_counts = run_together(
        spark,
        [
            partial(warehouse.write, CLEANED_COORDINATES_TABLE, cleaned),
            partial(warehouse.write, UNRESOLVED_SCHOOLS_TABLE, unresolved),
            aggregate(repaired, ["sg_uf", "outcome"], schools="count(*)").collect,
        ],
    )
    for state, outcome, school_count in sorted(outcome_counts):
        warehouse.report.record(f"coordinate_repair/{state}", **{outcome: school_count})
    return repaired.select("co_entidade", "sg_uf", "outcome", "problem", "point.*")


def _get_latest_point_by_address(responses: DataFrame) -> DataFrame:
    return project(
        last_per_key(responses, [ADDRESS_COLUMN]), ADDRESS_COLUMN, offer=_POINT
    )


def _apply_candidate_points(
    schools: DataFrame, candidates: DataFrame, join_key: str, source: str
) -> DataFrame:
    """Fill in unresolved schools with the matching candidate point (``offer``), if acceptable.

    ``candidates`` must have at most one row per join key.
    """
    use_candidate = f"{_IS_UNRESOLVED} AND {is_acceptable('offer')}"
    return project(
        skew_safe_join(schools, candidates, [join_key]),
        "* EXCEPT (point, outcome, offer)",
        point=f"IF({use_candidate}, offer, point)",
        outcome=f"IF({use_candidate}, {literal(source)}, outcome)",
    )
