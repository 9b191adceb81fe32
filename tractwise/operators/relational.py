"""Aggregation, reshaping, deduplication and lookup joins that tolerate key skew."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.sql import (
    Scalar,
    Sql,
    all_not_null,
    array,
    case_of,
    identifier,
    is_in,
    literal,
    alias_columns,
    struct_of_columns,
    record,
)


def aggregate(df: DataFrame, by: Sequence[Sql], /, **aggregates: Sql) -> DataFrame:
    """Compute the named aggregates per ``by`` group, or as a single row if ``by`` is empty."""
    return df.groupBy(*map(F.expr, by)).agg(*map(F.expr, alias_columns(aggregates)))


def compute_totals(df: DataFrame, aggregates: Sequence[Sql]) -> list[float | None]:
    """Evaluate numeric aggregates over the whole DataFrame in one pass."""
    return df.selectExpr(array(f"double({expr})" for expr in aggregates)).first()[0]


def project(df: DataFrame, /, *kept: Sql, **derived: Sql) -> DataFrame:
    """Select the ``kept`` expressions, followed by the ``derived`` ones aliased by keyword."""
    return df.selectExpr(*kept, *alias_columns(derived))


def unpivot(
    df: DataFrame,
    kept: Sequence[Sql],
    values: Sequence[str] | Mapping[str, Sql],
    names_to: str = "indicator",
    values_to: str = "value",
) -> DataFrame:
    """Unpivot numeric columns or named expressions into one row each, keeping null values."""
    if not isinstance(values, Mapping):
        values = {name: identifier(name) for name in values}
    stack_args = ", ".join(
        f"{literal(name)}, double({value})" for name, value in values.items()
    )
    return df.selectExpr(
        *kept, f"stack({len(values)}, {stack_args}) AS ({names_to}, {values_to})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns and nested fields with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as configuration values."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sql = "row_no"
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. Rows with a null key are dropped."""
    return _deduplicate_by_key(df, keys, "min_by", order, {})


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sql = "row_no", **aggregates: Sql
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Rows with a null key are dropped.

    ``aggregates`` are computed over all rows of the key and replace columns of the same name.
    """
    return _deduplicate_by_key(df, keys, "max_by", order, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order: Sql,
    aggregates: Mapping[str, Sql],
) -> DataFrame:
    # Use an aggregate, not a window, so each task reduces a hot key to one row before the shuffle.
    payload = struct_of_columns(
        name for name in df.columns if name not in (*keys, *aggregates)
    )
    valid_rows = df.filter(all_not_null(keys))
    deduplicated = aggregate(
        valid_rows, keys, _winner=f"{agg_func}({payload}, {order})", **aggregates
    )
    return deduplicated.selectExpr(*keys, "_winner.*", *aggregates)


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not the case for a lookup table just deduplicated on the key. Adding the
    key's hash to the join keys forces a separate shuffle. Spark then broadcasts the lookup table
    if it turns out to be small, and otherwise spreads a hot key's facts over several tasks.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = facts.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast a DataFrame whose size it underestimates.

    Spark's size estimates count an array as one element and an ``explode`` as one row.
    """
    return df.hint("merge")


def pivot_sources(
    df: DataFrame,
    keys: Sequence[str],
    source_column: str,
    numeric_columns: Mapping[str, Sequence[str]],
    text_columns: Mapping[str, Sequence[str]],
    parse_number: Callable[[Sql], Sql],
    keep_last: Collection[str],
) -> DataFrame:
    """Pivot unioned sources into one wide row per key, with one shuffle instead of a join each.

    ``numeric_columns`` and ``text_columns`` list the columns to select for each value of
    ``source_column``; numeric ones are parsed with ``parse_number``. Each source becomes a struct
    column of the same name, built from its first row by ``row_no``, or its last row if it is in
    ``keep_last``. A missing source or column yields null fields, and the ``present`` field
    indicates whether the source had a row for the key.
    """
    available_columns = {name.lower() for name in df.columns}
    sources = list({**numeric_columns, **text_columns})

    def pack_columns(columns_by_source: Mapping[str, Sequence[str]]) -> Sql:
        arrays = {
            name: array(
                column if column in available_columns else "NULL" for column in columns
            )
            for name, columns in columns_by_source.items()
        }
        return case_of(source_column, arrays, default="cast(NULL AS array<string>)")

    def unpack_fields(name: str) -> dict[str, Sql]:
        return {"present": f"{name} IS NOT NULL"} | {
            column: f"{name}.{array_field}[{position}]"
            for array_field, columns_by_source in (
                ("numbers", numeric_columns),
                ("texts", text_columns),
            )
            for position, column in enumerate(columns_by_source.get(name, ()))
        }

    # Pack values into arrays so that each row shuffles only the columns of its own source.
    parsed_numbers = (
        f"transform({pack_columns(numeric_columns)}, cell -> {parse_number('cell')})"
    )
    packed = project(
        df.filter(f"{is_in(source_column, sources)} AND {all_not_null(keys)}"),
        *keys,
        source_column,
        "row_no",
        _row=record({"numbers": parsed_numbers, "texts": pack_columns(text_columns)}),
    )
    agg_funcs = {name: "max_by" if name in keep_last else "min_by" for name in sources}
    aggregates = {
        name: f"{agg_func}(_row, row_no) FILTER (WHERE {source_column} = {literal(name)})"
        for name, agg_func in agg_funcs.items()
    }
    structs = {name: record(unpack_fields(name)) for name in sources}
    return project(aggregate(packed, keys, **aggregates), *keys, **structs)
