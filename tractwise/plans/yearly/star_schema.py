"""Star schema for historical analysis: a yearly school fact table and three dimensions.

The school dimension is SCD Type 2: a change of municipality, network, zone or management level
starts a new version. Each surrogate key is a hash of its business key, so it is stable across
loads and needs no central sequence.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.parsing import trimmed
from tractwise.functions.sql import (
    Sql,
    all_of,
    map_code_to_label,
    literal,
    struct_of_columns,
)
from tractwise.operators.lineage import staged
from tractwise.operators.relational import (
    aggregate,
    last_per_key,
    skew_safe_join,
    project,
    union_all,
)
from tractwise.plans.schools.indicators import MANAGEMENT_LEVEL
from tractwise.plans.yearly.records import PASS_RATE_COLUMN, SCHOOL_YEAR_KEY, measure
from tractwise.session import run_together
from tractwise.sources.schemas import YEARLY_COLUMNS
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import STATE_CODES, extract_state_code

FACT_TABLE = "gold/star/fact_school_year"
# Maps each dimension's surrogate key to its table and business key columns.
DIMENSIONS = {
    "year_key": ("gold/star/dim_year", ["ano"]),
    "place_key": ("gold/star/dim_place", ["id_municipio"]),
    "school_key": ("gold/star/dim_school", ["id_escola", "valid_from"]),
}

_LABEL_EXPRESSIONS = {
    "rede": "rede",
    "localizacao": "localizacao",
    "icg": MANAGEMENT_LEVEL,
}
_TRACKED_ATTRIBUTES = ("id_municipio", *_LABEL_EXPRESSIONS)
# A school has at most one row per year here, so window partitions stay small.
_SCHOOL_YEAR_WINDOW = "OVER (PARTITION BY id_escola ORDER BY ano)"


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in each dimension."""


def build_versioned_facts(yearly_df: DataFrame) -> DataFrame:
    """Return the latest cleaned row per school and year, with ``valid_from`` and surrogate keys."""
    cleaned_df = project(
        yearly_df,
        *("row_no", *SCHOOL_YEAR_KEY, "id_municipio"),
        **{
            name: f"lower({trimmed(column)})"
            for name, column in _LABEL_EXPRESSIONS.items()
        },
        **{name: measure(name) for name in YEARLY_COLUMNS},
    )
    is_unchanged = all_of(
        f"{name} <=> lag({name}) {_SCHOOL_YEAR_WINDOW}" for name in _TRACKED_ATTRIBUTES
    )
    flagged_df = project(
        last_per_key(cleaned_df, SCHOOL_YEAR_KEY),
        "* EXCEPT (row_no)",
        starts=f"lag(ano) {_SCHOOL_YEAR_WINDOW} IS NULL OR NOT {is_unchanged}",
    )
    versioned_df = project(
        flagged_df, "*", valid_from=f"max(IF(starts, ano, NULL)) {_SCHOOL_YEAR_WINDOW}"
    )
    surrogate_keys = {
        key: _hash_columns(columns) for key, (_, columns) in DIMENSIONS.items()
    }
    return project(versioned_df, "*", **surrogate_keys)


def write_star_schema(
    yearly_df: DataFrame, directories_df: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the fact table and the three dimensions, then validate referential integrity."""
    facts_df = staged(build_versioned_facts(yearly_df))
    municipalities_df = directories_df.filter("tipo = 'municipio'")
    names_df = aggregate(
        municipalities_df, ["codigo AS id_municipio"], nome_municipio="min(nome)"
    )
    state_by_code = {code: state for state, code in STATE_CODES.items()}
    places_df = facts_df.select("place_key", "id_municipio").distinct()
    places_df = places_df.join(names_df, "id_municipio", "left")
    dimensions = {
        "year_key": facts_df.select("year_key", "ano").distinct(),
        "place_key": project(
            places_df,
            "*",
            sg_uf=map_code_to_label(extract_state_code("id_municipio"), state_by_code),
        ),
        "school_key": project(
            facts_df.filter("starts"),
            *("school_key", "id_escola", "valid_from"),
            f"lead(ano) {_SCHOOL_YEAR_WINDOW} - 1 AS valid_to",
            *("place_key", *_TRACKED_ATTRIBUTES),
        ),
    }
    tables = {
        DIMENSIONS[key][0]: dimension_df for key, dimension_df in dimensions.items()
    }
    tables[FACT_TABLE] = facts_df.select(*DIMENSIONS, *SCHOOL_YEAR_KEY, *YEARLY_COLUMNS)
    run_together(
        warehouse.spark, [partial(warehouse.write, *table) for table in tables.items()]
    )
    validate_referential_integrity(warehouse)


def validate_referential_integrity(warehouse: Warehouse) -> None:
    """Raise unless every stored fact row matches exactly one row in each stored dimension."""
    facts_df = warehouse.read(FACT_TABLE)

    def count_unmatched_facts(key: str, table: str) -> DataFrame:
        dimension_counts_df = aggregate(
            warehouse.read(table), [key], matches="count(*)"
        )
        joined_df = aggregate(facts_df, [key], facts="count(*)").join(
            dimension_counts_df, key, "left"
        )
        unmatched_df = joined_df.filter("NOT matches <=> 1")
        return project(unmatched_df, key=literal(key), facts="nvl(sum(facts), 0)")

    unmatched_counts = dict(
        union_all(
            count_unmatched_facts(key, table) for key, (table, _) in DIMENSIONS.items()
        ).collect()
    )
    warehouse.report.record(FACT_TABLE, unmatched=unmatched_counts)
    if any(unmatched_counts.values()):
        raise ReferentialIntegrityError(
            f"Facts without exactly one dimension row, by key: {unmatched_counts}"
        )


def build_education_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build yearly school facts with year, place and versioned school dimensions.

    Returns one row per school version with a summary of its facts, read from the written tables.
    """
    tables, warehouse = Tables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    write_star_schema(
        tables.read("yearly_indicators"), tables.read("directories"), warehouse
    )
    places_df, schools_df = (
        warehouse.read(DIMENSIONS[key][0]) for key in ("place_key", "school_key")
    )
    summary_df = aggregate(
        warehouse.read(FACT_TABLE),
        ["school_key"],
        facts="count(*)",
        filled_measures=" + ".join(f"count({name})" for name in YEARLY_COLUMNS),
        mean_aprovacao=f"avg({PASS_RATE_COLUMN})",
    )
    enriched_df = skew_safe_join(
        schools_df, places_df.select("place_key", "nome_municipio"), ["place_key"]
    )
    return enriched_df.join(summary_df, "school_key").select(
        *(
            "id_escola",
            "valid_from",
            "valid_to",
            "id_municipio",
            "nome_municipio",
            *_LABEL_EXPRESSIONS,
        ),
        *("facts", "filled_measures", "mean_aprovacao"),
    )


def _hash_columns(columns: list[str]) -> Sql:
    return f"md5(to_json({struct_of_columns(columns)}))"
