"""Enrich schools with location data derived from their addresses."""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import finite, whole
from tractwise.functions.text import clean_postal_code, match_key, pad_postal_code
from tractwise.operators.relational import (
    aggregate,
    first_per_key,
    skew_safe_join,
    project,
)
from tractwise.plans.geography.layers import get_latest_attributes
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import NEIGHBOURHOOD


def deduplicate_postal_codes(postal_codes: DataFrame, *columns: str) -> DataFrame:
    """Restore leading zeros and return ``columns`` from the first row of each postal code."""
    padded = project(postal_codes, "row_no", *columns, cep=pad_postal_code("cep"))
    return first_per_key(padded, ["cep"]).drop("row_no")


def with_postal_entry(schools: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Left join schools to postal codes on the cleaned ``cep``, adding a ``matched`` flag."""
    postal_lookup = project(
        deduplicate_postal_codes(
            postal_codes, "bairro", "municipio", "id_mundv", "longitude", "latitude"
        ),
        "cep",
        bairro_cep="bairro",
        municipio_cep="municipio",
        id_mundv_cep="id_mundv",
        lon_cep=finite("longitude"),
        lat_cep=finite("latitude"),
        matched="true",
    )
    # The join key can be skewed because a whole town may share one postal code.
    joined = skew_safe_join(
        project(schools, "co_entidade", cep=clean_postal_code("co_cep")),
        postal_lookup,
        ["cep"],
    )
    return joined.selectExpr("co_entidade", *postal_lookup.columns).fillna(
        {"matched": False}
    )


def postal_enrichment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add a standard neighbourhood, municipality and street centroid to schools by postal code."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.write(
        "gold/school_postal_entries",
        with_postal_entry(tables.read("school_census"), tables.read("postal_codes")),
        matched="count_if(matched)",
        unmatched="count_if(NOT matched)",
    ).drop("matched")


def neighbourhood_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the neighbourhood in each school's address to an official one by normalised name.

    Counts the matching ``candidates`` in the school's municipality and picks the lowest code.
    """
    tables = Tables(spark, data_dir)
    declared = project(
        tables.read("school_census"),
        "co_entidade",
        municipality=whole("co_municipio"),
        match_key=match_key("no_bairro"),
    )
    official = aggregate(
        get_latest_attributes(
            tables.read("boundaries"), [NEIGHBOURHOOD], "cd_mun", "nm_bairro"
        ),
        [
            f"{whole('cd_mun')} AS municipality",
            f"{match_key('nm_bairro')} AS match_key",
        ],
        candidates="count(*)",
        cd_bairro="min(cd_area)",
    )
    joined = skew_safe_join(
        declared.filter("match_key != ''"), official, ["municipality", "match_key"]
    )
    return joined.selectExpr(
        "co_entidade", "match_key", "coalesce(candidates, 0) AS candidates", "cd_bairro"
    )
