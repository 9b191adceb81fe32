"""Read the input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.sources import folders
from tractwise.sources.schemas import FLEXIBLE_SCHEMA_TABLES, SCHEMAS


@dataclass(frozen=True)
class Tables:
    """A job's input directory. Tables not listed in ``only`` are treated as missing."""

    spark: SparkSession
    folder: str
    only: Collection[str] = tuple(SCHEMAS)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a required table, raising if it is missing. Absent declared columns read as null."""
        reader = (
            self.spark.read
            if name in FLEXIBLE_SCHEMA_TABLES
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Return whether a table exists and is listed in ``only``."""
        return name in self.only and folders.exists(self.spark, self.path(name))

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        return (
            self.read(name) if self.has(name) else create_empty_table(self.spark, name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can also match a single file, which readStream otherwise rejects.
        return reader.parquet(self.path(f"{{{name}}}"))


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of an input table."""
    return spark.sql(
        f"SELECT inline(cast(array() AS array<struct<{SCHEMAS[name]}>>)) LIMIT 0"
    )
