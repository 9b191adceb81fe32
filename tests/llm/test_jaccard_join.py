"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    random_text,
    sort_rows,
    replace_word,
)
from tractwise.llm import jaccard_links, joins
from tractwise.llm.jaccard_join import jaccard_groups
from tractwise.llm.set_relations import (
    PostingEntries,
    JaccardThreshold,
    compute_incremental_overlaps,
    probe_index_blocks,
    find_spanning_edges,
)

PROPERTY_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + length])
        for n in range(max(len(words) - length + 1, bool(words)))
    }


def reference_jaccard_groups(
    rows: list[tuple], length: int, percent: int
) -> list[tuple]:
    shingle_sets = [shingles(text, length) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    components = reference_components(range(len(rows)), edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[n]),
            min({rows[m][0] for m in components[n]} - {None}, default=None),
        )
        for n, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate synthetic texts whose similarity is close to the threshold.

    Includes star-shaped clusters with and without their original text, edit chains and excerpts.
    """
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        text = original = random_text(100 + cluster, rng.choice([30, 80, 200]))
        texts += [original, original.upper()] * (cluster % 2)
        for _ in range(rng.choice([3, 40])):
            text = text if cluster % 3 == 0 else original
            for _ in range(rng.randint(1, 3)):
                word = rng.choice(["x", random_text(len(texts), 1)])
                text = replace_word(text, rng.randrange(999), word)
            texts.append(text.rsplit(" ", rng.choice([0, 0, 4]))[0])
    passage = random_text(99, 100)
    return texts + [f"{passage} {random_text(n, n % 25)}" for n in range(60)]


@pytest.mark.parametrize(
    ("length", "percent", "small_tasks"), [(3, 90, False), (5, 80, True)]
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, length, percent, small_tasks
):
    if small_tasks:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "_ROWS_PER_SALT", 8)
        monkeypatch.setattr(jaccard_links, "_CREW_SETS", 3)
        monkeypatch.setattr(jaccard_links, "_TILE_ENTRIES", 4)
        monkeypatch.setattr(jaccard_links, "_TASK_ENTRIES", 500)
    texts = [
        *make_near_duplicate_texts(length),
        "a b",
        "A\tb",
        "a",
        "b a",
        "x " * 9,
        "x " * 30,
        "a\x1cb",
    ]
    rows = [(n * 389 % 887, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    expected = reference_jaccard_groups(rows, length, percent)
    assert 30 < len({component for *_, component in expected}) < len(rows) - 50
    assert (
        sort_rows(jaccard_groups(documents(spark, rows), length, percent)) == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    groups_df = jaccard_groups(documents(spark, rows), shingle_words=1, percent=90)
    assert sort_rows(groups_df) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_handles_empty_input(spark):
    assert jaccard_groups(documents(spark, [])).isEmpty()


TOKEN_SETS = st.lists(st.sets(st.integers(-9, 9)), min_size=1, max_size=5)


@PROPERTY_SETTINGS
@given(TOKEN_SETS, TOKEN_SETS)
def test_incremental_overlaps_match_intersection_sizes(left_sets, right_sets):
    left, right = (
        [np.array(sorted(s), int) for s in side] for side in (left_sets, right_sets)
    )
    overlaps = compute_incremental_overlaps(left[0], left, right)
    assert overlaps.tolist() == [[len(a & b) for b in right_sets] for a in left_sets]


POSTING_ENTRIES = st.lists(
    st.tuples(st.integers(0, 1), st.integers(8, 16), st.integers(0, 7)), min_size=1
)


@PROPERTY_SETTINGS
@given(POSTING_ENTRIES, POSTING_ENTRIES, st.sampled_from([1, 50, 80, 100]))
def test_block_skipping_matches_positional_filter(probes, index, percent):
    sides = (PostingEntries(*np.array(side).T) for side in (probes, index))
    candidates = [
        pair
        for batch in probe_index_blocks(*sides, JaccardThreshold(percent))
        for pair in zip(*batch)
    ]
    assert sorted(candidates) == [
        (i, j)
        for i, (list_a, size_a, pos_a) in enumerate(probes)
        for j, (list_b, size_b, pos_b) in enumerate(index)
        if list_a == list_b
        and (100 + percent) * min(size_a - pos_a, size_b - pos_b)
        >= percent * (size_a + size_b)
    ]


@PROPERTY_SETTINGS
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 6))))
def test_spanning_edges_preserve_connected_components(all_edges):
    adjacency = np.array(
        [[(row, column) in all_edges for column in range(7)] for row in range(6)]
    )
    spanning_edges = list(find_spanning_edges(adjacency))
    components = [
        reference_components(range(13), [(a, b + 6) for a, b in edges])
        for edges in (spanning_edges, all_edges)
    ]
    assert (
        set(spanning_edges) <= all_edges
        and len(spanning_edges) < 13
        and components[0] == components[1]
    )
