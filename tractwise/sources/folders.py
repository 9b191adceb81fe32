"""Read-only directory helpers for any Hadoop filesystem that Spark is configured to use."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a write to the directory has committed."""
    return exists(spark, f"{path}/{_COMMIT_MARKER}")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of directory entries named ``<prefix><number>``."""
    if not exists(spark, path):
        return []
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    names = [child.getPath().getName() for child in filesystem.listStatus(hadoop_path)]
    suffixes = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
