"""Test the batch jobs on the sample tables against plain Python reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_jaccard_join import reference_jaccard_groups
from tests.llm.test_near_duplicates import fingerprint
from tests.llm.test_quality import COUNT_COLUMNS, counts
from tests.llm.test_ranked_search import reference_top_k
from tests.llm.test_warc import digest
from tests.llm.texts import sort_rows
from tests.support import collect_by_key
from tractwise.llm import jobs
from tractwise.llm.files import tokenizer_file
from tractwise.llm.main_text import main_text


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> list[str]:
    table = pq.read_table(folder / "documents.parquet").sort_by("doc_id")
    return [text or "" for text in table["text"].to_pylist()]


@pytest.fixture(scope="module")
def pages(folder) -> list[str]:
    table = pq.read_table(folder / "pages.parquet").sort_by("page_id")
    return [page or "" for page in table["html"].to_pylist()]


@pytest.fixture
def run(spark, folder):
    """Return a helper that runs a job and collects given columns, sorted by the job's first column."""

    def run_and_collect(job, *columns: str) -> list[tuple]:
        result_df = job(spark, str(folder))
        rows = sorted(collect_by_key(result_df, result_df.columns[0]).items())
        return [tuple(row[name] for name in columns) for _, row in rows]

    return run_and_collect


def test_archived_payload_sizes_and_digests_match_pages(run, pages):
    assert run(jobs.archive_pages, "payload_bytes", "payload_digest", "problem") == [
        (len(page.encode()), digest(page.encode()), None) for page in pages
    ]


def test_fingerprints_match_reference(run, texts):
    expected = [(f"{fingerprint(text):016x}",) for text in texts]
    assert run(jobs.group_near_duplicates, "fingerprint") == expected


def test_piece_ids_match_sentencepiece_library(run, texts):
    processor = SentencePieceProcessor(str(tokenizer_file(jobs.PIECE_MODEL_FILE)))
    expected = [(processor.encode(text), True) for text in texts]
    assert run(jobs.encode_sentence_pieces, "piece_ids", "round_trips") == expected


def test_token_offsets_and_checksums_match_reference(run, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BYTE_VOCABULARY_FILE)))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert run(jobs.export_token_files, "start", "n_tokens", "ids_crc32") == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(accumulate(map(len, token_ids), initial=0), token_ids)
    ]


def test_quality_statistics_match_reference(run, texts):
    assert run(jobs.judge_quality, *COUNT_COLUMNS) == list(map(counts, texts))


def test_secret_spans_match_reference(run, texts):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = [
        ("assign", rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)"""),
        ("access", "(AKIA[A-Z0-9]+)"),
        ("hex", "([0-9a-f]+)"),
    ]
    expected = []
    for text in texts:
        spans = [
            (kind, *match.span())
            for (kind, pattern), min_length in zip(patterns, (6, 20, 24))
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        expected.append((serialized, hashlib.sha256(serialized.encode()).hexdigest()))
    assert any(serialized for serialized, _ in expected)
    assert run(jobs.report_secrets, "spans", "base_sha256") == expected


def article_of(page: str) -> str:
    body = page.partition("<article>")[2].partition("</article>")[0]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())


def test_extracts_article_text(run, pages):
    expected = [(text, len(text)) for text in map(article_of, pages)]
    assert run(jobs.extract_articles, "text", "n_chars") == expected


def test_extracts_articles_without_semantic_tags_or_classes(pages):
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert list(map(main_text, stripped_pages)) == list(map(article_of, pages))


def read_ids_and_texts(folder, table_name: str) -> list[tuple]:
    columns = pq.read_table(folder / f"{table_name}.parquet").to_pydict()
    return list(zip(next(iter(columns.values())), columns["text"]))


def test_benchmark_search_matches_reference_top_k(spark, folder):
    tables = (read_ids_and_texts(folder, name) for name in ("documents", "benchmark"))
    assert sort_rows(
        jobs.search_benchmark_items(spark, str(folder))
    ) == reference_top_k(*tables, 20)


def test_similar_document_groups_match_reference(spark, folder):
    expected = reference_jaccard_groups(
        read_ids_and_texts(folder, "documents"), length=3, percent=90
    )
    assert sort_rows(jobs.join_similar_documents(spark, str(folder))) == expected
