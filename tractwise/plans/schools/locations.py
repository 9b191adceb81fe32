"""Geocode eligible schools from known coordinates, falling back to the cache, then a geocoder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.geo import is_valid_point
from tractwise.functions.parsing import finite
from tractwise.functions.sql import record
from tractwise.functions.text import format_address, clean_postal_code
from tractwise.operators.geocoding import (
    ADDRESS_COLUMN,
    Geocoder,
    GeocodingBatchConfig,
    GeocodeResponseStore,
    geocode_into_store,
)
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
    union_all,
)
from tractwise.plans.schools.addresses import deduplicate_postal_codes
from tractwise.plans.schools.eligibility import filter_eligible_schools
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NORTHEAST, Region

GEOCODED_SCHOOLS_TABLE = "silver/geocoded_schools"
GEOCODER_REPLIES_PATH = "cache/geocoder_replies"
COMPACTED_REPLIES_PATH = "cache/geocoder_waves"

_ADDRESS_PARTS = (
    "ds_endereco",
    "nu_endereco",
    "no_bairro",
    "no_municipio",
    "sg_uf",
    "co_cep",
)
_POINT = record({"longitude": finite("longitude"), "latitude": finite("latitude")})


@dataclass(frozen=True)
class PostalCodeGeocoder:
    """Offline geocoder that maps an address's trailing postal code to the street's centre point."""

    postal_codes: DataFrame

    def locate_all(self, addresses: DataFrame) -> DataFrame:
        """Add street coordinates; null if the code is missing, unmatched or has no valid point."""
        street_points = deduplicate_postal_codes(
            self.postal_codes, "latitude", "longitude"
        ).filter(is_valid_point())
        postal_code = clean_postal_code(f"substring_index({ADDRESS_COLUMN}, ',', -1)")
        return skew_safe_join(
            project(addresses, "*", cep=postal_code), street_points, ["cep"]
        ).drop("cep")


def with_coordinates(
    schools: DataFrame, known_coordinates: DataFrame, cache: DataFrame
) -> DataFrame:
    """Add each school's formatted address, coordinates, their ``origin`` and a ``located`` flag.

    Known coordinates with a non-null latitude take precedence, followed by the latest cached
    response for the exact address, even if that lookup failed. A school with neither is marked
    ``pending``. Longitude and latitude always come from the same row.
    """
    known_by_id = project(
        last_per_key(known_coordinates, ["co_entidade"]), "co_entidade", _known=_POINT
    )
    cached_by_address = project(
        last_per_key(cache, [ADDRESS_COLUMN]), ADDRESS_COLUMN, _cached=_POINT
    )
    with_address = project(
        schools, "*", **{ADDRESS_COLUMN: format_address(_ADDRESS_PARTS)}
    )
    # The join key is unique, so a shuffle hash join has no skew and avoids sorting wide rows.
    with_known = with_address.join(
        known_by_id.hint("shuffle_hash"), "co_entidade", "left"
    )
    is_known = "_known.latitude IS NOT NULL"
    resolved = project(
        skew_safe_join(with_known, cached_by_address, [ADDRESS_COLUMN]),
        "* EXCEPT (_known, _cached)",
        origin=f"CASE WHEN {is_known} THEN 'known' WHEN _cached IS NULL THEN 'pending'"
        " ELSE 'cache' END",
        longitude=f"IF({is_known}, _known.longitude, _cached.longitude)",
        latitude=f"IF({is_known}, _known.latitude, _cached.latitude)",
    )
    return project(resolved, "*", located=is_valid_point())


def get_reply_store(warehouse: Warehouse) -> GeocodeResponseStore:
    """Return the warehouse's geocoder response store."""
    return GeocodeResponseStore(
        warehouse.spark,
        *map(warehouse.path, (GEOCODER_REPLIES_PATH, COMPACTED_REPLIES_PATH)),
    )


def read_address_cache(tables: Tables, warehouse: Warehouse | None = None) -> DataFrame:
    """Union the input geocode cache with the warehouse's stored responses (flagged ``is_new``)."""
    cache = project(tables.optional("geocode_cache"), "*", is_new="false")
    stored_responses = get_reply_store(warehouse).read() if warehouse else None
    return (
        cache
        if stored_responses is None
        else union_all([cache, project(stored_responses, "*", is_new="true")])
    )


def geocoded_schools(
    tables: Tables,
    warehouse: Warehouse | None = None,
    census: DataFrame | None = None,
    region: Region = NORTHEAST,
) -> DataFrame:
    """Return the eligible schools with coordinates. ``census`` defaults to the input table."""
    schools = filter_eligible_schools(
        tables.read("school_census") if census is None else census, region
    )
    known_coordinates = tables.optional("known_coordinates")
    return with_coordinates(
        schools, known_coordinates, read_address_cache(tables, warehouse)
    )


def select_school_points(schools: DataFrame, *columns: str) -> DataFrame:
    """Select the id, the given columns and the coordinates of schools with a valid location."""
    return schools.filter("located").selectExpr(
        "co_entidade", *columns, "longitude", "latitude"
    )


def write_geocoded_schools(
    schools: DataFrame, warehouse: Warehouse, in_buckets: bool = False
) -> DataFrame:
    """Write the schools with all their census columns, and report how many have coordinates."""
    return (warehouse.write_in_buckets if in_buckets else warehouse.write)(
        GEOCODED_SCHOOLS_TABLE,
        schools.selectExpr("co_entidade", "* EXCEPT (co_entidade)"),
        matched="count_if(origin != 'pending')",
        pending="count_if(origin = 'pending')",
        located="count_if(located)",
    )


def fetch_pending_geocodes(
    schools: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    geocoder: Geocoder,
    pace: GeocodingBatchConfig = GeocodingBatchConfig(),
) -> None:
    """Geocode each pending address and append the response to the warehouse cache."""
    (last_row_no,) = (
        read_address_cache(tables, warehouse)
        .selectExpr("coalesce(max(row_no), 0)")
        .first()
    )
    pending = schools.filter("origin = 'pending'")
    lookup_count = geocode_into_store(
        get_reply_store(warehouse), pending, geocoder, last_row_no, pace
    )
    warehouse.report.record("geocoder", lookups=lookup_count)


def geocode_schools(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add known or cached coordinates to the region's active public schools, with no lookups."""
    warehouse = warehouse or Warehouse.scratch(spark)
    schools = geocoded_schools(Tables(spark, data_dir), warehouse)
    return write_geocoded_schools(schools, warehouse).selectExpr(
        "co_entidade",
        "sg_uf",
        ADDRESS_COLUMN,
        "origin",
        "longitude",
        "latitude",
        "located",
    )


def geocode_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    geocoder: Geocoder | None = None,
    pace: GeocodingBatchConfig = GeocodingBatchConfig(),
) -> DataFrame:
    """Geocode each uncached address once; a rerun on the same warehouse resumes where it stopped.

    Returns the updated cache. ``geocoder`` defaults to a lookup in the postal-code table. ``pace``
    sets how many addresses are saved per batch (100 by default).
    """
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    geocoder = geocoder or PostalCodeGeocoder(tables.read("postal_codes"))
    fetch_pending_geocodes(
        geocoded_schools(tables, warehouse), tables, warehouse, geocoder, pace
    )
    return project(
        last_per_key(read_address_cache(tables, warehouse), [ADDRESS_COLUMN]),
        ADDRESS_COLUMN,
        longitude=finite("longitude"),
        latitude=finite("latitude"),
        is_new="is_new",
    )


def geocode_pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses of schools without valid coordinates, flagging those needing a lookup."""
    tables = Tables(spark, data_dir)
    unlocated_addresses = aggregate(
        geocoded_schools(tables).filter("NOT located"),
        [ADDRESS_COLUMN],
        schools="count(*)",
        first_school="min(co_entidade)",
        needs_lookup="bool_or(origin = 'pending')",
    )
    cache_counts = aggregate(
        read_address_cache(tables), [ADDRESS_COLUMN], cache_rows="count(*)"
    )
    return unlocated_addresses.join(cache_counts, ADDRESS_COLUMN, "left").selectExpr(
        ADDRESS_COLUMN,
        "schools",
        "first_school",
        "coalesce(cache_rows, 0) AS cache_rows",
        "needs_lookup",
    )
