"""Ranks and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, struct_of_columns
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import aggregate, project


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Sql], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)})"
    )
    return project(df, "*", place=row_number).filter(f"place <= {k}")


def collect_lowest_examples(
    df: DataFrame, by: Sequence[str], column: str, k: int
) -> DataFrame:
    """Collect each group's ``k`` lowest values of a string column as comma-separated ``examples``."""
    lowest = top_k_per_group(df.selectExpr(*by, column), by, [column], k)
    return aggregate(
        lowest, by, examples=f"array_join(sort_array(collect_list({column})), ',')"
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weight: Sql = "1"
) -> DataFrame:
    """Add each group's cumulative sum of ``weight`` as ``running`` and its full sum as ``total``.

    Rows are sorted ascending by ``order``; with the default weight, ``running`` is the row number.
    The data is range-partitioned and each partition is summed independently, so only one subtotal
    per partition and group needs to be combined. The ``by`` columns must not be null.
    """
    # Checkpoint to fix the sampled partition bounds, which must match in both branches below.
    range_partitioned = df.repartitionByRange(*by, *order)
    checkpointed = checkpoint(
        project(
            range_partitioned,
            "*",
            _slice="spark_partition_id()",
            _group=struct_of_columns(by) if by else "0",
        )
    )
    subtotal_keys = ["_slice", "_group"]
    offsets = project(
        aggregate(checkpointed, subtotal_keys, _subtotal=f"sum({weight})"),
        *subtotal_keys,
        _before="sum(_subtotal) OVER (PARTITION BY _group ORDER BY _slice) - _subtotal",
        total="sum(_subtotal) OVER (PARTITION BY _group)",
    )
    window_spec = f"PARTITION BY _slice, _group ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    partial_sums = project(
        checkpointed, "*", _within=f"sum({weight}) OVER ({window_spec})"
    ).join(offsets, subtotal_keys)
    return project(partial_sums, *df.columns, "total", running="_before + _within")
