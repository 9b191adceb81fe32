"""Key coverage and completeness checks for the school data sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.arithmetic import percent
from tractwise.functions.sql import array, literal, record
from tractwise.operators.relational import aggregate, project, union_all, unpivot
from tractwise.plans.geography.layers import get_latest_attributes
from tractwise.plans.schools.documents import SCHOOL_ID
from tractwise.plans.schools.eligibility import filter_eligible_schools
from tractwise.plans.schools.indicators import (
    STAGE_MEASURES,
    indicator_records,
    unpivot_stages,
)
from tractwise.sources.tables import Tables
from tractwise.territory import TRACT

_SCHOOL_CATEGORIES = (
    "sg_uf",
    "tp_dependencia",
    "tp_localizacao",
    "tp_situacao_funcionamento",
)
_TRACT_CATEGORIES = ("cd_tipo", "situacao")


def compute_key_coverage(left: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, count distinct non-null ``id`` values only in it, only in ``left``, or in both.

    Tables are tagged with a bit flag and unioned, so any number of sources needs only one shuffle.
    """
    tagged = union_all(
        project(df.filter("id IS NOT NULL"), "id", seen=f"shiftleft(1L, {bit})")
        for bit, df in enumerate([left, *sources.values()])
    )
    counts = array(
        record(
            {
                "source_table": literal(name),
                "in_both": f"count_if(bit_get(seen, 0) + bit_get(seen, {bit}) = 2)",
                "left_only": f"count_if(bit_get(seen, 0) > bit_get(seen, {bit}))",
                "right_only": f"count_if(bit_get(seen, 0) < bit_get(seen, {bit}))",
            }
        )
        for bit, name in enumerate(sources, 1)
    )
    id_bitmasks = aggregate(tagged, ["id"], seen="bit_or(seen)")
    return project(id_bitmasks, counts=counts).selectExpr("inline(counts)")


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each raw value's count and percentage per string column, with null as ``(null)``."""
    stack_args = ", ".join(
        f"{literal(name)}, coalesce({name}, '(null)')" for name in columns
    )
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
    )
    counts = aggregate(unpivoted, ["column_name", "category"], row_count="count(*)")
    # Safe to broadcast: the totals have one row per column.
    totals = aggregate(counts, ["column_name"], total="sum(row_count)").hint(
        "broadcast"
    )
    return project(
        counts.join(totals, "column_name"),
        *counts.columns,
        pct=percent("row_count", "total"),
    )


def school_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eligible school IDs with every other source that contains school IDs."""
    tables = Tables(spark, data_dir)
    id_exprs = {
        "indicator_sheets": "co_entidade",
        "yearly_indicators": "id_escola",
        "known_coordinates": "co_entidade",
        "directories": "IF(tipo = 'escola', codigo, NULL)",
        "published_schools": SCHOOL_ID,
    }
    return compute_key_coverage(
        project(
            filter_eligible_schools(tables.read("school_census")), id="co_entidade"
        ),
        {
            name: project(tables.read(name), id=id_expr)
            for name, id_expr in id_exprs.items()
        },
    )


def school_indicator_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and value range of each measure per education stage."""
    stage_records = unpivot_stages(
        indicator_records(Tables(spark, data_dir).read("indicator_sheets"))
    )
    return aggregate(
        unpivot(stage_records, ["etapa"], STAGE_MEASURES, names_to="measure_name"),
        ["etapa", "measure_name"],
        schools="count(*)",
        filled="count(value)",
        pct_filled=percent("count(value)", "count(*)"),
        min_value="min(value)",
        max_value="max(value)",
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each categorical school and tract column.

    Covers state, ownership, zone and status for schools, and type and setting for tracts.
    """
    tables = Tables(spark, data_dir)
    tracts = get_latest_attributes(
        tables.read("boundaries"), [TRACT], *_TRACT_CATEGORIES
    )
    return union_all(
        [
            compute_value_frequencies(tables.read("school_census"), _SCHOOL_CATEGORIES),
            compute_value_frequencies(tracts, _TRACT_CATEGORIES),
        ]
    )
