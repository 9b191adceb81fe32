"""Test Stupid Backoff n-gram scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, records
from tractwise.llm.language_model import (
    PartitionConfig,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)

SMALL_PARTITION_CONFIG = PartitionConfig(
    block_bytes=600, partition_ngrams=5_000, passes=3
)


def make_random_documents(seed: int, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "the", "The", "cat", "sat", "on\n", "Öl", "mat", "öl", "a\t"]
    return [
        (n, " ".join(rng.choices([*words, f"rare{n % 9}{seed}"], k=rng.randint(0, 25))))
        for n in range(num_rows)
    ]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple((text or "").lower().split())


def ngrams(text: str | None, order: int) -> Counter:
    words = split_words(text)
    counts = Counter(
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_score(
    doc_id: int | None, text: str | None, order: int, get_count
) -> dict:
    def score(gram: tuple) -> float:
        if len(gram) == 1:
            return (get_count(gram) + 1) / (get_count(()) + 1)
        return (
            get_count(gram) / get_count(gram[:-1])
            if get_count(gram)
            else 0.4 * score(gram[1:])
        )

    words = split_words(text)
    grams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
    log10_score = math.fsum(math.log10(score(gram)) for gram in grams)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_backed_off": sum(len(gram) > 1 and not get_count(gram) for gram in grams),
        "log10_score": log10_score,
        "perplexity": 10 ** (-log10_score / len(words)) if words else None,
    }


def counted(rows: list[tuple], order: int) -> Counter:
    counts = Counter()
    for _, text in rows:
        counts.update(ngrams(text, order))
    return counts


@pytest.mark.parametrize(
    ("order", "layout"),
    [(3, PartitionConfig()), (5, SMALL_PARTITION_CONFIG), (1, PartitionConfig())],
)
def test_leave_one_out_scores_match_reference(spark, order, layout):
    rows = make_random_documents(1, 60) + EDGE_CASE_ROWS
    expected = []
    corpus_counts = counted(rows, order)
    for row in rows:
        doc_counts = ngrams(row[1], order)
        expected.append(
            reference_score(
                *row, order, lambda gram: corpus_counts[gram] - doc_counts[gram]
            )
        )
    scores_df = score_leave_one_out(documents(spark, rows), order, layout=layout)
    assert_same_rows(records(scores_df), expected)


@pytest.mark.parametrize("training", [make_random_documents(2, 30), []])
def test_held_out_corpus_scores_match_reference(spark, training):
    model = count_ngrams(documents(spark, training))
    rows = make_random_documents(3, 30) + EDGE_CASE_ROWS
    scores_df = score_documents(
        documents(spark, rows), model, layout=SMALL_PARTITION_CONFIG
    )
    get_count = counted(training, 3).__getitem__
    assert_same_rows(
        records(scores_df), [reference_score(*row, 3, get_count) for row in rows]
    )


def test_handles_empty_input_and_null_text(spark):
    assert score_leave_one_out(documents(spark, [])).isEmpty()
    (row,) = score_leave_one_out(documents(spark, [(1, None)])).collect()
    assert tuple(row) == (1, 0, 0, 0.0, None)
