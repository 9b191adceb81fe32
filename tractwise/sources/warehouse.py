"""Store job output as Parquet tables under one root directory.

``silver/`` holds filtered inputs and ``gold/`` holds derived tables; a rerun overwrites both. The
tables in ``published/`` are merge targets with concurrent readers, so a load rewrites only the
changed partitions and then commits them atomically; see ``published``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tractwise.functions.sql import Sql, literal
from tractwise.operators.lineage import observed, new_scratch_path
from tractwise.report import Report
from tractwise.sources import buckets, folders
from tractwise.sources.published import (
    UNKNOWN_STATE_PARTITION,
    PARTITIONS,
    PublishedTable,
)


@dataclass
class Warehouse:
    """An output directory, with a report of the metrics for every write in this run."""

    spark: SparkSession
    root: str
    report: Report = field(default_factory=Report)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in the shared checkpoint directory, for runs that specify none."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of a table, rejecting names that could escape the warehouse root."""
        if not all(segment.strip(".") for segment in name.split("/")):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table has been fully written and committed."""
        return folders.is_committed(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table written by an earlier step."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path(name)} is missing; run the step that writes it."
            )
        return buckets.read_with_buckets(self.spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        /,
        partition_by: Sequence[str] = (),
        **figures: Sql,
    ) -> DataFrame:
        """Overwrite a table and read it back.

        The row count and the aggregates in ``figures`` are observed during the write and reported.
        """
        observed_df, observation = observed(df, **figures)
        _create_writer(observed_df).parquet(
            self.path(name), "overwrite", list(partition_by) or None
        )
        self.report.record(name, **observation.get)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_in_buckets(
        self, name: str, df: DataFrame, /, **figures: Sql
    ) -> DataFrame:
        """Like ``write``, but bucket by the first column so that joins on it avoid a shuffle."""
        bucket_column = df.columns[0]
        repartitioned_df = df.repartition(
            buckets.get_bucket_count(self.spark), bucket_column
        )
        observed_df, observation = observed(repartitioned_df, **figures)
        buckets.write_in_buckets(
            self.spark, _create_writer(observed_df), self.path(name), bucket_column
        )
        if not observation.get["rows"]:
            # An empty bucketed write produces no files, so readers could not infer the schema.
            return self.write(name, df, **figures)
        self.report.record(name, **observation.get)
        return self.read(name)

    def export(self, name: str, lines_df: DataFrame) -> DataFrame:
        """Overwrite a text export and read its lines back in the ``value`` column."""
        observed_df, observation = observed(lines_df)
        observed_df.write.mode("overwrite").text(self.path(f"exports/{name}"))
        self.report.record(f"exports/{name}", **observation.get)
        return self.spark.read.text(self.path(f"exports/{name}"))

    def documents(self, name: str) -> PublishedTable:
        """Return a handle to a published table, for reading or merging selected partitions."""
        return PublishedTable(self.spark, self.path(f"published/{name}"))

    def publish(
        self,
        name: str,
        merged_df: DataFrame,
        partition_expr: Sql = literal(UNKNOWN_STATE_PARTITION),
        partitions: Collection[str] = PARTITIONS,
    ) -> DataFrame:
        """Commit the result of a merge into ``partitions`` and return the full table.

        ``partition_expr`` computes each document's partition. If the write fails, the error
        propagates and the previous version stays current.
        """
        documents_df, metrics = self.documents(name).replace(
            merged_df, partition_expr, partitions
        )
        self.report.record(f"published/{name}", **metrics)
        return documents_df

    def published(self, name: str) -> DataFrame | None:
        """Return the current documents of a published table, or None before its initial load."""
        return self.documents(name).read()


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that forces a _SUCCESS marker and static overwrite, regardless of defaults."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    return writer.option("partitionOverwriteMode", "static")
