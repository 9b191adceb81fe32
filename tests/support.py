"""Build small input tables, and compare results regardless of row order."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.sources.schemas import SCHEMAS

# Make Spark plan and partition a small table as it would a very large one.
MANY_SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


class InputFolder:
    """A folder of test input tables. Each append writes one Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.path = str(folder)
        self._serial = 0

    def add(self, name: str, rows: Iterable[dict]) -> None:
        """Append rows to a table. Missing columns are null, and IDs auto-increment unless provided."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows_with_ids = []
        for row in rows:
            self._serial += 1
            rows_with_ids.append(
                {**dict.fromkeys(("row_no", "file_id", "doc_id"), self._serial), **row}
            )
        self.add_table(name, pa.Table.from_pylist(rows_with_ids, schema))

    def add_table(self, name: str, table: pa.Table) -> None:
        """Append an Arrow table unchanged."""
        folder = self.folder / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"part-{len(list(folder.iterdir()))}.parquet")

    def copy(self, source: Path, *names: str) -> None:
        """Append the named tables from another folder."""
        for name in names:
            self.add_table(name, pq.read_table(source / f"{name}.parquet"))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame through Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def evaluate_expression(
    spark: SparkSession, expression: str, values: list, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each value, which it references as column ``x``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that keys are unique."""
    rows = records(df)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_columns} is not unique"
    return by_key


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(folder) / f"{name}.parquet").exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and small floating-point differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sort_key(row: dict) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(a)
            and math.isnan(b)
        )
    return type(a) is type(b) and a == b
