"""Test ranked search against exhaustive scoring of every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sort_rows,
    with_clashing_columns,
)
from tests.support import make_df
from tractwise.llm import top_documents as evaluation
from tractwise.llm.ranked_search import SearchExecutionConfig, SearchIndex
from tractwise.llm.top_documents import PostingList, find_top_k_documents


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    num_docs = len(doc_terms)
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        t: int(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }

    def bm25_score(tf: Counter, query_terms: list[bytes]) -> int:
        length_norm = 12 * (75 + 25 * tf.total() * num_docs // total_terms)
        matched_terms = filter(tf.get, query_terms)
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
            for t in matched_terms
        )

    results = []
    for item_id, text in set(queries):
        query_terms = terms(text)
        scores = [(doc_id, bm25_score(tf, query_terms)) for doc_id, tf in doc_terms]
        top_hits = sorted(
            scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
        )[:k]
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1]
        ]
    return sort_rows(results)


def make_queries_df(spark, rows: list[tuple]):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", rows))


@pytest.mark.parametrize(
    ("shard_bytes", "effort"),
    [(1 << 20, SearchExecutionConfig()), (3_000, SearchExecutionConfig(3, 0.3))],
)
def test_top_k_matches_exhaustive_scoring(spark, tmp_path, shard_bytes, effort):
    rows = [
        (n * 37 % 300, f"The {random_text(n % 200, 5 + n % 50)} x_{n % 7}")
        for n in range(300)
    ]
    rows += [(n, "the same words") for n in range(400, 420)] + EDGE_CASE_ROWS
    queries = [(n, f"THE {random_text(n, 1 + 3 * n)} {n}, {n}") for n in range(12)]
    queries += [
        (20, "same"),
        (20, "same"),
        (20, "x"),
        (None, random_text(908, 9)),
        (21, None),
        (22, ""),
    ]
    queries += [(23, "unknown"), (24, "İÉ 😀"), (25, random_text(905, 5_000))]
    SearchIndex.build(documents(spark, rows), str(tmp_path / "index"), shard_bytes)
    index = SearchIndex.open(spark, str(tmp_path / "index"))
    result_df = index.search(make_queries_df(spark, queries), 5, effort=effort)
    assert sort_rows(result_df) == reference_top_k(rows, queries, 5)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_handles_empty_index_or_no_queries(spark, rows, queries):
    assert (
        SearchIndex.build(documents(spark, rows))
        .search(make_queries_df(spark, queries), 3)
        .isEmpty()
    )


IMPACTS = st.dictionaries(st.integers(0, 30), st.integers(0, 4), min_size=1)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(IMPACTS, st.integers(1, 3))),
    st.integers(1, 6),
    st.integers(0, 12),
)
def test_pruning_preserves_results_including_ties(
    term_postings, k, max_short_list_length
):
    scores, query = Counter(), []
    for impacts, query_tf in term_postings:
        scores.update({doc: impact * query_tf for doc, impact in impacts.items()})
        query.append(
            (PostingList(*map(np.array, zip(*sorted(impacts.items())))), query_tf)
        )
    expected = sorted((+scores).items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert find_top_k_documents(query, k, max_short_list_length) == expected


def test_probes_long_posting_list_only_for_accumulated_documents(monkeypatch):
    visited = set()
    original_take = evaluation._PostingCursor.take
    monkeypatch.setattr(
        evaluation._PostingCursor,
        "take",
        lambda c, doc: visited.add(doc) or original_take(c, doc),
    )
    common_postings = PostingList(np.arange(10_000), np.full(10_000, 2))
    rare_postings = PostingList(np.array([5, 700, 9_000]), np.array([50, 70, 60]))
    assert find_top_k_documents([(common_postings, 1), (rare_postings, 1)], 2, 100) == [
        (700, 72),
        (9_000, 62),
    ]
    assert visited == {5, 700, 9_000}
