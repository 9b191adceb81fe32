"""Tests that streaming and incremental loads match a full batch run, however the input is split."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import decoding
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_by_key,
    records,
)
from tractwise import crosscheck
from tractwise.operators.relational import aggregate
from tractwise.plans.yearly.refresh import SUMMARY_TABLE, YearlySummary
from tractwise.sources.tables import Tables
from tractwise.streaming.jobs import (
    stream_geocodes_by_tract,
    stream_latest_indicators,
    stream_school_archives,
)
from tractwise.streaming.upserts import UpsertTable


def run_with_restart(spark, job, source_dir: Path, table_name: str, inputs, warehouse):
    """Stream a table as four shuffled files, one per micro-batch, restarting after the first two."""
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    shuffled_indices = random.Random(10).sample(range(len(table)), len(table))
    for parts in ((0, 1), (2, 3)):
        for part in parts:
            inputs.add_table(table_name, table.take(shuffled_indices[part::4]))
        result_df = job(spark, inputs.path, warehouse, files_per_batch=1)
    return result_df


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (stream_latest_indicators, "yearly_indicators"),
        (stream_geocodes_by_tract, "geocode_cache"),
    ],
)
def test_row_streams_match_reference_sql(
    spark, sample_data, inputs, warehouse, job, name
):
    source_dir = sample_data / "sf0.01"
    inputs.copy(source_dir, "boundaries")
    result_df = run_with_restart(spark, job, source_dir, name, inputs, warehouse)
    expected = (
        connect_duckdb(source_dir)
        .sql(crosscheck.build_statement(job.__name__))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(records(result_df), expected)


def test_archive_stream_matches_decoded_files(spark, sample_data, inputs, warehouse):
    source_dir = sample_data / "sf0.1"
    result_df = run_with_restart(
        spark, stream_school_archives, source_dir, "landed_files", inputs, warehouse
    )
    all_records = decoding.read_school_records(source_dir, current_only=False)
    version_counts = Counter(row["co_entidade"] for row in all_records)
    assert collect_by_key(result_df, "co_entidade") == {
        row["co_entidade"]: {
            name: row.get(name, version_counts[row["co_entidade"]])
            for name in result_df.columns
        }
        for row in all_records
    }
    assert warehouse.report.messages("error")


def test_replayed_batch_is_idempotent_across_compactions(spark, inputs, warehouse):
    def sum_counts(df):
        return aggregate(df, ["k"], n="sum(n)")

    def count_rows(batch_df, batch_id):
        return batch_df.selectExpr("0 AS k", "1L AS n")

    def fail_after_upsert(batch_df, batch_id):
        table.upsert(count_rows(batch_df, batch_id), batch_id)
        if batch_id == 3:
            raise ConnectionError("stopped before the progress was saved")
        return count_rows(batch_df, batch_id)

    table = UpsertTable(
        warehouse, "counts", "k int, n bigint", sum_counts, batches_per_fold=2
    )
    assert table.read().isEmpty()
    for _ in range(5):
        inputs.add("geocode_cache", [{}, {}])
    stream_df = Tables(spark, inputs.path).stream("geocode_cache", files_per_batch=1)
    with pytest.raises(Exception, match="stopped before"):
        table.follow(stream_df, fail_after_upsert)
    table.follow(stream_df, count_rows)
    assert records(table.read()) == [{"k": 0, "n": 10}]


def test_updates_reassign_schools_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    schema = (
        "row_no bigint, id_escola string, ano int, id_municipio string, tdi double,"
        " late boolean"
    )
    initial_rows = [
        (1, "a", 2020, "X", 10.0),
        (2, "a", 2021, "X", 20.0),
        (3, "b", 2021, "X", 40.0),
    ]
    initial_rows += [(4, "c", 2021, "Z", None), (5, "a", 2022, "X", 1.0)]
    late_rows = [
        (6, "b", 2021, "Y", 50.0),
        (7, "a", 2022, None, 1.0),
        (8, "b", 2019, "X", 5.0),
    ]
    summary = YearlySummary(warehouse)
    summary.build(make_df(spark, schema, [(*row, False) for row in initial_rows]))
    unaffected_partition = Path(warehouse.path(SUMMARY_TABLE)) / "ano=2020"
    files_before = sorted(unaffected_partition.iterdir())
    for rows in (late_rows, late_rows, []):
        summary.apply(make_df(spark, schema, [(*row, True) for row in rows]))
        assert sorted(map(tuple, summary.read().collect())) == [
            ("X", 2019, 1, 1, 5.0),
            ("X", 2020, 1, 0, 10.0),
            ("X", 2021, 1, 0, 20.0),
            ("Y", 2021, 1, 1, 50.0),
            ("Z", 2021, 1, 0, None),
        ]
        assert warehouse.report.figures[SUMMARY_TABLE]["recomputed"] == (
            4 if rows else 0
        )
    assert sorted(unaffected_partition.iterdir()) == files_before
