"""Join helpers that handle data skew, where one key accounts for a large share of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql
from tractwise.llm.scratch import store_with_metrics
from tractwise.operators.relational import project

MAX_BROADCAST_ROWS = 200_000

_FILTER_SLOTS = 1 << 21
_ROWS_PER_SALT = 256
_MAX_SALTS = 1 << 16
_MAX_SALTED_KEYS = 4096


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small, and a shuffle hash join otherwise.

    ``rows`` is the measured row count. The threshold assumes narrow rows of a few numeric columns.
    """
    return df.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, then apply ``broadcast_if_small``."""
    df, metrics = store_with_metrics(df)
    return broadcast_if_small(df, metrics["rows"])


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large DataFrame, without shuffling it, to rows whose key may be in ``wanted``.

    Only the keys' slots in a fixed-size hash table are broadcast. Hash collisions cause false
    positives, so an exact join must follow.
    """
    slot_expr = f"xxhash64({key}) & {_FILTER_SLOTS - 1}"
    slots = F.broadcast(project(wanted, slot=slot_expr).distinct())
    return (
        project(rows, "*", slot=slot_expr).join(slots, "slot", "left_semi").drop("slot")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sql,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with few entries per key, salting the hot keys.

    The ``copies`` column of ``lookup`` must hold each key's row count in ``rows``. Rows with a hot
    key are salted by the hash of ``spread_by``, and their lookup entries are replicated for each
    ``salt``. The hot key list is broadcast and capped at ``_MAX_SALTED_KEYS``, so a key excluded by
    the cap holds less than ``1 / _MAX_SALTED_KEYS`` of the rows.
    """
    frequent_keys = (
        lookup.filter(f"copies > {_ROWS_PER_SALT}").select(*keys, "copies").distinct()
    )
    frequent_keys = frequent_keys.orderBy(F.desc("copies"), *keys)
    num_salts = f"least(ceil(copies / {_ROWS_PER_SALT}), {_MAX_SALTS})"
    hot_keys = F.broadcast(
        project(frequent_keys.limit(_MAX_SALTED_KEYS), *keys, salts=num_salts)
    )
    salted_rows = project(
        rows.join(hot_keys, keys, "left"),
        *rows.columns,
        salt=f"pmod(xxhash64({spread_by}), coalesce(salts, 1))",
    )
    replicated_lookup = project(
        lookup.join(hot_keys, keys, "left"),
        *lookup.columns,
        salt="explode(sequence(0L, coalesce(salts, 1) - 1))",
    )
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash"), [*keys, "salt"], how
    )
