"""Exactly-once streaming upserts into a keyed table, at a cost proportional to the batch size.

These tables accept arbitrarily late data, so there is no watermark to bound a state store.
Instead, the table itself holds the state: each micro-batch writes its merged rows to a delta
directory, and the deltas are periodically compacted into a full snapshot. Readers merge the latest
snapshot with the deltas written after it (merge-on-read).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources import folders
from tractwise.sources.warehouse import Warehouse

_FULL, _CHANGES = "full-", "changes-"


@dataclass(frozen=True)
class UpsertTable:
    """A warehouse table with a merge function that determines its current rows.

    ``combine`` deduplicates or aggregates rows while preserving the schema. Its result must be
    independent of how the rows were batched, as with "last row per key" and sums.
    """

    warehouse: Warehouse
    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    batches_per_fold: int = 16

    def follow(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> None:
        """Upsert all input since the last call, first applying ``transform(batch, id)`` if set."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(
                transform(batch_df, batch_id) if transform else batch_df, batch_id
            )

        (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.warehouse.path(f"progress/{self.name}"))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch idempotently, skipping committed batches replayed after a restart."""
        should_compact = (batch_id + 1) % self.batches_per_fold == 0
        if any(
            self.warehouse.has(self._part(prefix, batch_id))
            for prefix in (_FULL, _CHANGES)
        ):
            return
        if should_compact:
            df = self._stored(df.sparkSession).unionByName(df)
        self.warehouse.write(
            self._part(_FULL if should_compact else _CHANGES, batch_id),
            self.combine(df),
        )

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent deltas."""
        return self.combine(self._stored(self.warehouse.spark))

    def _stored(self, spark: SparkSession) -> DataFrame:
        snapshot_id = max(self._committed(_FULL), default=-1)
        paths = [
            self._part(_CHANGES, n)
            for n in self._committed(_CHANGES, after=snapshot_id)
        ]
        if snapshot_id >= 0:
            paths.append(self._part(_FULL, snapshot_id))
        return spark.read.schema(self.schema).parquet(*map(self.warehouse.path, paths))

    def _committed(self, prefix: str, after: int = -1) -> list[int]:
        batch_ids = folders.list_child_numbers(
            self.warehouse.spark, self.warehouse.path(f"live/{self.name}"), prefix
        )
        return [
            n
            for n in batch_ids
            if n > after and self.warehouse.has(self._part(prefix, n))
        ]

    def _part(self, prefix: str, batch_id: int) -> str:
        return f"live/{self.name}/{prefix}{batch_id}"
