"""Test the phrase index and decontamination against a brute-force sliding-window reference."""

import random
import re

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, sort_rows
from tests.support import make_df, settings
from tractwise.llm import joins, phrase_index
from tractwise.llm.decontamination import (
    OverlapConfig,
    measure_contamination,
    drop_contaminated,
)
from tractwise.llm.phrase_index import PhraseIndex

QUESTION = random_text(1, 30)
ANSWER = random_text(2, 13)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (3, ANSWER),
    (3, "Short item?"),
    (4, "la " * 13),
    (5, "Solo"),
    (6, None),
    (7, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (1, f"{random_text(3, 40)} {QUESTION.replace(' ', '_, ')}"),
    (2, f"{ANSWER} {random_text(4, 247)}"),
    (3, f"{ANSWER} {random_text(5, 248)}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, ANSWER.replace(" ", " extra ", 1)),
    (6, "LA " * 20 + "short ITEM solo"),
    (7, "a nameless item"),
    (8, "short"),
    (8, "other item"),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text: str | None) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        size = min(13, len(words(item)))
        windows = [
            words(item)[i : i + size]
            for i in range(len(words(item)) - size + 1)
            if size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(doc_words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_hit_counts_and_matched_items_match_reference(spark):
    actual = measure_contamination(
        documents(spark, ROWS), benchmark(spark), OverlapConfig(slop=1)
    ).collect()
    assert sort_rows(row[:4] + row[5:] for row in actual) == sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS
    )
    assert {row.doc_id for row in actual if row.contaminated} == {1, 2, 6, 7}
    assert {row.doc_id: row.near_items for row in actual if row.near_items} == {
        5: ["3"]
    }


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        row for row in ROWS if row[0] not in (1, 2, 6, 7)
    )


@pytest.mark.parametrize(("slop", "max_broadcast"), [(0, 10**5), (2, 0)])
def test_phrase_search_matches_brute_force_on_small_vocabulary(
    spark, tmp_path, monkeypatch, slop, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(6)
    texts = [rng.choices("aaabbcde", k=rng.randint(0, 40)) for _ in range(25)]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 5)) for _ in range(25)]
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, text in enumerate(texts):
            for start in range(-len(phrase) - slop, len(text)):
                offsets = [
                    [
                        d
                        for d in range(slop + 1)
                        if 0 <= pos + d < len(text) and text[pos + d] == word
                    ]
                    for pos, word in enumerate(phrase, start)
                ]
                if all(offsets) and min(offsets)[0] == 0:
                    expected.append((phrase_id, doc_id, start, max(offsets)[0]))
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        make_df(spark, "phrase bigint, words array<string>", enumerate(phrases)), slop
    )
    assert sort_rows(
        matches_df.select("phrase", "doc_key", "start", "drift")
    ) == sort_rows(expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = measure_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert sort_rows(result_df) == [(1, 2, 0, [], [], False)]
    assert measure_contamination(documents(spark, []), benchmark(spark)).isEmpty()


def test_large_benchmark_filters_postings_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    items = [(n, random_text(10_000 + n, 50)) for n in range(600)]
    rows = [
        (n, f"{random_text(n, 20)} {' '.join(items[n][1].split()[: n % 30])} .")
        for n in range(90)
    ]
    docs_df = documents(spark, rows)
    index = PhraseIndex.build(docs_df)
    original_store = phrase_index.store
    monkeypatch.setattr(
        phrase_index, "store", lambda df: df.explain() or original_store(df)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        actual = measure_contamination(
            docs_df, benchmark(spark, items), index=index
        ).collect()
    assert {row.doc_id: (row.n_hit, row["items"]) for row in actual if row.n_hit} == {
        n: (n % 30, [str(n)]) for n in range(90) if n % 30 >= 13
    }
    # Each postings scan must be filtered by a broadcast join before the next shuffle.
    *scans, _ = capsys.readouterr().out.split("/postings]")
    assert len(scans) == 2
    assert all(
        "BroadcastHashJoin [slot" in scan.rpartition("Exchange")[2] for scan in scans
    )
