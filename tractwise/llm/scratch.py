"""Materialize corpus-sized intermediate tables in the cluster's shared checkpoint directory."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql
from tractwise.operators.lineage import observed, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet readers decode thousands of rows per batch, but never more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

# Per session: the number of writes in progress, and the cleanup setting to restore afterwards.
_active_writes: Counter[str] = Counter()
_own_setting: dict[str, str] = {}
_lock = Lock()


def store(
    frame: DataFrame, path: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that the result survives executor loss.

    Set ``large_rows`` for tables with megabyte-sized rows. Fails if ``path`` already exists.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    options = _SMALL_ROW_GROUP_OPTIONS if large_rows else {}
    with _eager_shuffle_cleanup(spark):
        frame.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, /, large_rows: bool = False, **figures: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also collect the ``rows`` count and named aggregates in the same pass."""
    frame, observation = observed(frame, **figures)
    return store(frame, large_rows=large_rows), observation.get


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion rather than at garbage collection.

    Executors then need disk for an operator's largest step instead of the sum of its steps.
    With concurrent writes, the last one to finish restores the session's original setting.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if not _active_writes[session_id]:
            _own_setting[session_id] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writes[session_id] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[session_id] -= 1
            if not _active_writes[session_id]:
                del _active_writes[session_id]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _own_setting.pop(session_id))
