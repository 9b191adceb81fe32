"""Test SimHash near-duplicate grouping against a brute-force, all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    random_text,
    sort_rows,
    replace_word,
)
from tests.support import evaluate_expression, make_df
from tractwise.llm.near_duplicates import (
    HammingSearchConfig,
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

ORIGINAL_TEXT = random_text(1, 700)
ROWS = [
    *((n, replace_word(ORIGINAL_TEXT, 37 * n, "other")) for n in range(10, 50)),
    *((n, random_text(n, 80)) for n in range(50, 70)),
    *(
        (n, "One  two\tTHREE four" if n % 2 else "one two three four\n")
        for n in range(100, 700)
    ),
    (1, "two words"),
    (2, "É"),
    (3, "é"),
    *EDGE_CASE_ROWS,
]


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def expected() -> dict:
    """Map each document to its fingerprint and the minimum document ID in its group."""
    fingerprints = {row: fingerprint(row[1]) for row in ROWS}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return {
        row: (
            signed(fingerprints[row]),
            min((n for n, _ in group if n is not None), default=None),
        )
        for row, group in reference_components(fingerprints, edges).items()
    }


def test_groups_match_all_pairs_reference(spark, expected):
    result_df = find_near_duplicate_groups(documents(spark, ROWS))
    assert sort_rows(result_df) == sort_rows(
        (row[0], *result) for row, result in expected.items()
    )


def test_keeps_one_row_per_group_with_all_columns(spark, expected):
    df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(df)
    assert (
        deduplicated_df.columns == df.columns
        and deduplicated_df.first().whole == "whole"
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        row for row, (_, min_doc_id) in expected.items() if row[0] == min_doc_id
    )


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(2, 4, 2),
        HammingSearchConfig(3, 7, 4),
        HammingSearchConfig(0, 1, 1),
    ],
)
def test_hamming_search_finds_all_pairs_within_max_distance(spark, ring):
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1}
    for _ in range(400):
        base = rng.choice(sorted(fingerprints))
        fingerprints.add(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    df = make_df(
        spark, "fingerprint bigint", [(signed(bits),) for bits in fingerprints]
    )
    assert set(map(tuple, find_similar_fingerprint_pairs(df, ring).collect())) == {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= ring.max_distance
    }


def test_chain_filter_prunes_candidates_that_pass_single_segment_match(spark):
    two_bits_in_every_other_segment = 0x0003_0000_0003_0000
    results = [
        evaluate_expression(
            spark,
            config.has_viable_chain("x"),
            [two_bits_in_every_other_segment, 3],
            "bigint",
        )
        for config in (HammingSearchConfig(2, 4, 1), HammingSearchConfig(2, 4, 2))
    ]
    assert results == [[True, True], [False, True]]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_too_few_segments():
    with pytest.raises(ValueError, match="more segments"):
        HammingSearchConfig(max_distance=8)
