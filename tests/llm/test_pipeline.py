"""Test the pipeline stages and full-table jobs on a synthetic corpus with injected defects."""

import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    random_text,
    sort_rows,
    with_clashing_columns,
    replace_word,
)
from tests.support import collect_by_key
from tractwise.llm import jobs
from tractwise.llm.scratch import store

BANNER = "Subscribe to our newsletter today"
QUESTION = random_text(1, 40)
ESSAY = random_text(2, 900)
CLEAN_ROWS = [(n, random_text(n, 60 + n)) for n in range(10, 40)]
SPAM_ROWS = [(n, random_text(n, 60).replace(" ", " ### ")) for n in range(40, 50)]
INJECTED_ROWS = [
    (50, f"{BANNER}\n{random_text(50, 70)}"),
    (51, f"{random_text(51, 70)}\n{BANNER.upper()}!"),
    (52, CLEAN_ROWS[0][1]),
    (53, ESSAY),
    (54, ESSAY[:2000] + ESSAY[2000:].replace(" ", "\n", 1)),
    (55, f"{random_text(55, 70)} {QUESTION}"),
    (56, f"{random_text(56, 70)} token = {'ab' * 12}"),
]


def write_input_folder(inputs, rows: list[tuple]) -> str:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    lengths = [len(text or "") for text in texts]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    inputs.add_table("documents", pa.table([ids, texts, lengths], schema=schema))
    labelled_ids = range(20, 46)
    inputs.add_table(
        "labels",
        pa.table(
            {"doc_id": labelled_ids, "quality": [int(n < 40) for n in labelled_ids]}
        ),
    )
    inputs.add_table(
        "benchmark", pa.table({"item_id": [10, 9], "text": [QUESTION] * 2})
    )
    return inputs.path


def test_each_stage_removes_its_injected_defects(spark, inputs):
    input_dir = write_input_folder(
        inputs, CLEAN_ROWS + SPAM_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    )
    docs_df, dropped_ids = (
        with_clashing_columns(jobs.read_table(spark, input_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            row[0]
            for row in docs_df.select("doc_id")
            .exceptAll(output_df[["doc_id"]])
            .collect()
        }
        docs_df = output_df
    assert dropped_ids == {
        "quality_rules": {*range(40, 50), 901, 902, 903, None, -7},
        "line_dedup": {52},
        "simhash_near_dedup": {54, 905},
        "benchmark_decontamination": {55},
    }
    rows = sort_rows(docs_df.filter("doc_id < 52").select("doc_id", "text", "n_chars"))
    assert rows == [
        (*row, len(row[1]))
        for row in [*CLEAN_ROWS, INJECTED_ROWS[0], (51, random_text(51, 70))]
    ]
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, input_dir)
    assert (
        encoded_df.filter("round_trips AND size(piece_ids) > 0").count()
        == docs_df.count()
    )


def test_removes_near_duplicate_with_one_word_changed_per_line(spark, inputs):
    lines = [
        random_text(600 + num_words, num_words) for num_words in range(20, 101, 10)
    ]
    edited = [replace_word(line, 7 * n, "other") for n, line in enumerate(lines)]
    rows = [*CLEAN_ROWS, *SPAM_ROWS, (60, "\n".join(lines)), (61, "\n".join(edited))]
    encoded_df = corpus_pipeline.run(spark, write_input_folder(inputs, rows))
    assert {row.doc_id for row in encoded_df.collect()} == {*dict(CLEAN_ROWS), 60}


def test_handles_empty_corpus(spark, inputs):
    assert corpus_pipeline.run(spark, write_input_folder(inputs, [])).isEmpty()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "text", "expected"),
    [
        (
            jobs.find_contamination,
            QUESTION,
            {"n_items": 2, "items_sha256": sha256("10,9")},
        ),
        (
            jobs.group_near_duplicates,
            None,
            {"fingerprint": "0" * 16, "component_id": 1},
        ),
        (jobs.export_token_files, None, {"start": 0, "n_tokens": 1}),
        (
            jobs.report_secrets,
            f"token={'ab' * 12}",
            {
                "n_assign": 1,
                "n_access": 0,
                "base_sha256": sha256("assign:0:30,hex:6:30"),
            },
        ),
    ],
    ids=range(4),
)
def test_jobs_compute_expected_digests(spark, inputs, job, text, expected):
    row = collect_by_key(job(spark, write_input_folder(inputs, [(1, text)])), "doc_id")[
        1
    ]
    assert {name: row[name] for name in expected} == expected
