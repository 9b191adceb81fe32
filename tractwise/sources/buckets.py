"""Read and write layer tables bucketed by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Each table is therefore registered as an
external table, and a marker file in its directory lets later sessions register it again.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tractwise.functions.sql import identifier, literal
from tractwise.sources import folders

# The marker stores only the bucket count; the bucket key is the table's first column.
_BUCKET_MARKER_PREFIX = "_buckets-"


def write_in_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, bucket_key: str
) -> None:
    """Overwrite a bucketed table.

    Expects rows already partitioned by the first column into ``get_bucket_count`` partitions.
    """
    num_buckets = get_bucket_count(spark)
    writer = writer.bucketBy(num_buckets, bucket_key).option(
        "path", _qualify_path(spark, path)
    )
    writer.saveAsTable(_get_table_name(path), "parquet", "overwrite")
    filesystem, marker_path = folders.resolve_hadoop_path(
        spark, f"{path}/{_BUCKET_MARKER_PREFIX}{num_buckets}"
    )
    filesystem.createNewFile(marker_path)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, so that buckets align with the other side of a join."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_with_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, restoring its bucketing metadata if it is bucketed."""
    df = spark.read.parquet(path)
    table_name = _get_table_name(path)
    if not (
        bucket_counts := folders.list_child_numbers(spark, path, _BUCKET_MARKER_PREFIX)
    ):
        return df
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(
        f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({identifier(df.columns[0])}) INTO {bucket_counts[0]} BUCKETS"
        f" LOCATION {literal(_qualify_path(spark, path))}"
    )
    return spark.table(table_name)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against its own directory."""
    filesystem, hadoop_path = folders.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _get_table_name(path: str) -> str:
    return f"tractwise_{sha256(path.encode()).hexdigest()[:24]}"
