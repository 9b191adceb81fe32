"""Test spelling variant detection against a brute-force search of all single-character edits."""

import random
import re
from collections import Counter

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import make_df
from tractwise.llm import spelling_variants as module
from tractwise.llm.spelling_variants import (
    VariantRules,
    find_similar_word_pairs,
    find_spelling_variants,
)


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def single_edits(word: str, alphabet: set[str]) -> set[str]:
    return {
        word[:i] + letter + word[i + n_deleted :]
        for i in range(len(word) + 1)
        for letter in ["", *alphabet]
        for n_deleted in (0, 1)
    } - {word}


def reference_spelling_groups(counts: Counter) -> list[tuple]:
    vocab = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    alphabet = set("".join(vocab))
    neighbours = {
        word: [edit for edit in single_edits(word, alphabet) if edit in vocab]
        for word in vocab
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-vocab[w], w))
        for word in vocab
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if vocab[parent] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in vocab.items()
    )


@pytest.mark.parametrize("block_words", [4_096, 6])
def test_variants_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(module, "_BLOCK_WORDS", block_words)
    monkeypatch.setattr(module, "_TASK_WORDS", 1_000)
    rng = random.Random(1)
    # A small alphabet puts many words within one edit of each other; a third share a long prefix.
    words = [
        rng.choice(["", "", "stemmed"])
        + "".join(rng.choices("abÀé", k=rng.randint(3, 7)))
        for _ in range(900)
    ]
    rows = [
        (n, f"{w}, {w.title()}€" * rng.choice([1, 2, 4, 9]))
        for n, w in enumerate(words)
    ]
    rows += [*EDGE_CASE_ROWS, (1, f"{'z' * 900} " * 7 + f"{'z' * 899} " * 3)]
    expected = reference_spelling_groups(
        Counter(word for _, text in rows for word in extract_words(text))
    )
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 5
    assert sort_rows(find_spelling_variants(documents(spark, rows))) == expected


def test_resolves_variant_chains_and_breaks_ties(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "colon": 12,
        "colós": 3,
        "colos": 12,
        "lorco": 5,
        "colo": 99,
    }
    rows = [(1, f"{word} " * n) for word, n in counts.items()]
    assert sorted(
        map(tuple, find_spelling_variants(documents(spark, rows)).collect())
    ) == [
        ("colon", None, "colon", 12, 2, None),
        ("color", "colon", "colon", 6, 3, 12),
        ("colos", None, "colos", 12, 3, None),
        ("colour", "color", "colon", 3, 1, 6),
        ("colós", "colos", "colos", 3, 1, 12),
        ("lorco", None, "lorco", 5, 0, None),
    ]


def test_finds_similar_word_pairs_in_large_alphabet(spark):
    alphabet = [chr(0x1F600 + n) for n in range(200)]
    words = {a + b for a in alphabet[:2] for b in ["", *alphabet]}
    expected = {
        (a, 1, b, 1)
        for a in words
        for b in single_edits(a, set(alphabet)) & words
        if a < b
    }
    df = make_df(spark, "word string, n long", [(word, 1) for word in words])
    assert sort_rows(find_similar_word_pairs(df)) == sort_rows(expected)


def test_handles_empty_input_and_rejects_rules_that_allow_cycles(spark):
    assert find_spelling_variants(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        VariantRules(dominance=1)
