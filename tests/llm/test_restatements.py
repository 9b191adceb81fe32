"""Test that text jobs return the same rows as their reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import random_text, replace_word
from tests.support import assert_same_rows, records
from tractwise import crosscheck
from tractwise.llm import jobs

JOBS_WITH_REFERENCE_SQL = [
    jobs.search_benchmark_items,
    jobs.group_spellings,
    jobs.join_similar_documents,
    jobs.find_contamination,
]


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with blanks, ties, short texts, and chains of near-duplicates and spellings."""
    near_duplicates = [random_text(1, 80)]
    for position in range(5, 45, 8):
        near_duplicates.append(replace_word(near_duplicates[-1], position, "edited"))
    counts = {
        "maçãs": 24,
        "Maças": 12,
        "macas": 6,
        "macias": 3,
        "macaé": 6,
        "MAÇÃS": 3,
        "maca": 9,
    }
    spellings = " ".join(f"{word}," * count for word, count in counts.items())
    short_texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        "One\vtwo",
        "İÉ ß 😀 \x00 x\x1c!",
    ]
    texts = [
        *short_texts,
        *reversed(near_duplicates),
        spellings,
        random_text(2, 5_000),
        *[random_text(3, 30)] * 25,
    ]
    items = [
        None,
        "?!",
        "one ONE two",
        "İÉ",
        "unheard",
        random_text(1, 14),
        random_text(3, 5),
        random_text(2, 13),
    ]
    return {
        "documents": pa.table({"doc_id": range(-3, len(texts) - 3), "text": texts}),
        "benchmark": pa.table({"item_id": range(5, len(items) + 5), "text": items}),
    }


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return sample_data / "sf0.01"
    input_dir = tmp_path_factory.mktemp("awkward")
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return input_dir


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, folder, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    expected = connection.sql(crosscheck.build_statement(job.__name__)).to_arrow_table()
    assert len(expected) > 0
    result_df = job(spark, str(folder)).select(expected.column_names)
    assert_same_rows(records(result_df), expected.to_pylist())
