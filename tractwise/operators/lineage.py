"""Truncate lineage using shared storage, so that losing an executor reruns only its own tasks."""

import tempfile
from functools import partial
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql, alias_columns, struct_of_columns
from tractwise.session import run_together


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``."""
    return f"{_get_app_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


def observed(frame: DataFrame, /, **figures: Sql) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``rows`` and the named aggregates on the next action."""
    observation = Observation()
    aggregates = map(F.expr, alias_columns({"rows": "count(*)", **figures}))
    return frame.observe(observation, *aggregates), observation


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as a reliable checkpoint."""
    _get_app_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    _get_app_checkpoint_dir(frames[0].sparkSession)
    return run_together(frames[0].sparkSession, [frame.checkpoint for frame in frames])


def checkpoint_with_metrics(
    frame: DataFrame, /, **figures: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, collecting its row count and named aggregates in the same pass."""
    frame, observation = observed(frame, **figures)
    return checkpoint(frame), observation.get


def broadcast_if_small(frame: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its JSON size is at most ``max_bytes``.

    Broadcasting avoids shuffling the other side of the join. A larger DataFrame gets a sort-merge
    hint, so both sides are shuffled regardless of Spark's size estimate.
    """
    size_expr = (
        f"coalesce(sum(octet_length(to_json({struct_of_columns(frame.columns)}))), 0)"
    )
    frame, metrics = checkpoint_with_metrics(frame, size=size_expr)
    return frame.hint("broadcast" if metrics["size"] <= max_bytes else "merge")


def repartition_to_cores(frame: DataFrame) -> DataFrame:
    """Rebalance rows before expensive processing if there are fewer input files than cores."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.hint("rebalance") if len(frame.inputFiles()) < n_cores else frame


def staged(frame: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that downstream reads can prune columns."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "staged")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_with_metrics(
    frame: DataFrame, /, **figures: Sql
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame as Parquet, collecting its row count and named aggregates in one pass."""
    frame, observation = observed(frame, **figures)
    return staged(frame), observation.get


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames as Parquet concurrently."""
    _get_app_checkpoint_dir(frames[0].sparkSession)
    return run_together(
        frames[0].sparkSession, [partial(staged, frame) for frame in frames]
    )


def _get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local run may lack one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tractwise-"))
    return context.getCheckpointDir()
