"""Upserts as pure functions that take a target table and updates and return the new target.

Both upserts are idempotent. They label each result row in the ``outcome`` column as ``inserted``,
``modified``, ``unchanged`` (matched, but equal) or ``kept`` (not matched).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tractwise.functions.sql import (
    Sql,
    all_of,
    any_of,
    array,
    identifier,
    literal,
    struct_of_columns,
    record,
)
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
    union_all,
)

OUTCOME_COLUMN = "outcome"
MATCHED_ROWS_COLUMN = "matched_rows"

OUTCOME_COUNTS = {
    "inserted": f"count_if({OUTCOME_COLUMN} = 'inserted')",
    "modified": f"count_if({OUTCOME_COLUMN} = 'modified')",
    "written": f"count_if({OUTCOME_COLUMN} IN ('inserted', 'modified'))",
}


@dataclass(frozen=True)
class FieldUpdateRules:
    """Per-field update rules for an upsert. Unlisted fields keep their existing values."""

    overwrite: Sequence[str] = ()
    """Always overwritten, even with null. ``struct.field`` updates only that nested field."""
    unless_null: Sequence[str] = ()
    """Overwritten only when the new value is not null."""
    on_insert: Sequence[str] = ()
    """Set on inserted rows only; an existing null stays null."""
    clear: Sequence[str] = ()
    """Set to null on matched rows, if the column exists in the target."""

    @property
    def columns(self) -> list[str]:
        """The top-level columns required in the updates DataFrame."""
        paths = (*self.overwrite, *self.unless_null, *self.on_insert)
        return list(dict.fromkeys(path.partition(".")[0] for path in paths))


def relabel_matched_outcome(label: str) -> Sql:
    """Return an outcome expression that maps ``modified`` and ``unchanged`` to ``label``."""
    return f"IF({OUTCOME_COLUMN} IN ('modified', 'unchanged'), {literal(label)}, {OUTCOME_COLUMN})"


def upsert_fields(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    rules: FieldUpdateRules,
    unique_keys: bool = False,
) -> DataFrame:
    """Apply each update to all target rows with the same key, or insert it if none match.

    ``updates_df`` must have unique, non-null keys. The target may have duplicate or null keys; if
    it is known to have neither, set ``unique_keys`` to save a pass over both tables.
    """
    old_df, new_df = _align_schemas(
        target_df, updates_df.selectExpr(*keys, *rules.columns)
    )
    existing_df = project(old_df, "*", _old="true")
    changes_df = project(new_df, *keys, _new=struct_of_columns(rules.columns))
    if unique_keys:
        joined_df = existing_df.join(changes_df, list(keys), "full")
    else:
        # Spark cannot split a skewed key in a full outer join, but it can in left and anti joins.
        unmatched_df = changes_df.join(
            target_df.selectExpr(*keys).distinct(), list(keys), "left_anti"
        )
        joined_df = union_all(
            [skew_safe_join(existing_df, changes_df, keys), unmatched_df]
        )
    update_exprs = _build_update_expressions(old_df.schema, rules)
    is_unchanged = all_of(
        f"{expr} <=> {identifier(name)}" for name, expr in update_exprs.items()
    )
    columns = {name: identifier(name) for name in old_df.columns}
    for name, expr in update_exprs.items():
        columns[name] = f"IF(_new IS NULL, {columns[name]}, {expr})"
    columns[OUTCOME_COLUMN] = (
        "CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted'"
        f" WHEN {is_unchanged} THEN 'unchanged' ELSE 'modified' END"
    )
    return project(joined_df, **columns)


def has_any_key(keys: Sequence[str]) -> Sql:
    """Return a null-safe predicate that is true if any string key is non-null and non-empty."""
    return any_of(f"coalesce({key}, '') != ''" for key in keys)


def replace_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    legacy_key: str,
    identity: str,
) -> DataFrame:
    """Upsert whole rows, replacing all target rows that match on ``key`` or ``legacy_key``.

    ``updates_df`` must have one row per ``key``. ``matched_rows`` counts the target rows an update
    replaces, and the update inherits only their minimum ``identity``. A target row with both keys
    passes its ``identity`` only to the update that matches its ``key``.
    """
    old_df, new_df = _align_schemas(target_df, updates_df)
    data_columns = [name for name in old_df.columns if name != identity]
    # Match on either key with equi-joins; a single join on an OR condition would compare all pairs.
    exploded_keys_df = project(
        old_df,
        identity,
        _old=struct_of_columns(data_columns),
        _heir=f"coalesce(nullif({key}, ''), {legacy_key})",
        _key=f"explode(array_distinct(array_compact({array([key, legacy_key])})))",
    )
    matches_df = aggregate(
        exploded_keys_df,
        [f"_key AS {key}"],
        _matches="count(*)",
        _identity=f"min({identity}) FILTER (WHERE _key = _heir)",
        _old="any_value(_old)",
    )
    upserted_df = project(
        new_df.join(disable_broadcast(matches_df), key, "left"),
        *map(identifier, data_columns),
        **{
            identity: "_identity",
            MATCHED_ROWS_COLUMN: "coalesce(_matches, 0)",
            OUTCOME_COLUMN: "CASE WHEN _matches IS NULL THEN 'inserted'"
            f" WHEN _matches = 1 AND _old <=> {struct_of_columns(data_columns)} THEN 'unchanged'"
            " ELSE 'modified' END",
        },
    )
    unmatched_df = old_df
    for join_key in (key, legacy_key):
        unmatched_df = skew_safe_join(
            unmatched_df,
            updates_df.selectExpr(f"{key} AS {join_key}"),
            [join_key],
            "left_anti",
        )
    unmatched_df = project(
        unmatched_df,
        *map(identifier, old_df.columns),
        **{MATCHED_ROWS_COLUMN: "0L", OUTCOME_COLUMN: "'kept'"},
    )
    return unmatched_df.unionByName(upserted_df)


def _align_schemas(
    target_df: DataFrame, updates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with a merged schema, including nested fields."""
    target_df = target_df.drop(OUTCOME_COLUMN, MATCHED_ROWS_COLUMN)
    return union_all([target_df, updates_df.limit(0)]), union_all(
        [target_df.limit(0), updates_df]
    )


def _build_update_expressions(
    schema: StructType, rules: FieldUpdateRules
) -> dict[str, Sql]:
    """Map each updatable column to its new value, for rows that have an update in ``_new``."""
    exprs = {name: "NULL" for name in rules.clear if name in schema.names}
    exprs |= {
        name: f"IF(_old IS NULL, _new.{name}, {name})" for name in rules.on_insert
    }
    exprs |= {name: f"coalesce(_new.{name}, {name})" for name in rules.unless_null}
    exprs |= {name: f"_new.{name}" for name in rules.overwrite if "." not in name}
    for struct_name in {
        path.partition(".")[0] for path in rules.overwrite if "." in path
    }:
        paths = {
            field: f"{struct_name}.{field}"
            for field in schema[struct_name].dataType.names
        }
        updated_paths = [path for path in paths.values() if path in rules.overwrite]
        fields = {
            field: f"_new.{path}" if path in updated_paths else path
            for field, path in paths.items()
        }
        is_unchanged = all_of(f"_new.{path} <=> {path}" for path in updated_paths)
        exprs[struct_name] = f"IF({is_unchanged}, {struct_name}, {record(fields)})"
    return exprs
