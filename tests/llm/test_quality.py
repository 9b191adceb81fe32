"""Test text statistics against a Python reference, and learned rules on held-out examples."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, sort_rows
from tests.support import make_df
from tractwise.llm.decision_list import learn_decision_list
from tractwise.llm.quality import (
    apply_rules,
    drop_low_quality,
    learn_rules,
    classify_quality,
    compute_text_statistics,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "é$ ", "\n", "\r\n", "😀<", "\x0b"]
    half_repeated = " ".join(
        [random_text(1, 15), random_text(2, 30), random_text(1, 15)]
    )
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 150)))) for n in range(80)
    ]
    over_half_repeated = " ".join(
        [random_text(1, 15), random_text(2, 29), random_text(1, 15)]
    )
    rows += [
        (80, "a a a a"),
        (81, "a a a"),
        (82, half_repeated),
        (83, over_half_repeated),
    ]
    rows += [(84, random_text(3, 49)), (85, random_text(3, 50)), *EDGE_CASE_ROWS]
    result_df = classify_quality(documents(spark, rows), labels(spark, []))
    expected = [(doc_id, *counts(text)) for doc_id, text in rows]
    assert sort_rows(result_df.select("doc_id", *COUNT_COLUMNS, "kept")) == sort_rows(
        (*row, row[1] >= 50 and 2 * row[5] <= row[1]) for row in expected
    )
    assert {82, 85} == {row.doc_id for row in result_df.filter("kept").collect()} & set(
        range(80, 86)
    )


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(8)

    def generate_examples(size: int) -> tuple[dict, np.ndarray]:
        x = {name: rng.random(size) for name in "abcd"}
        return x, (x["a"] > 0.6) & (x["b"] < 0.4) | (x["c"] > 0.9)

    train_features, train_labels = generate_examples(3_000)
    model = learn_decision_list(
        train_features, train_labels ^ (rng.random(3_000) < 0.03)
    )
    assert len(model.rules) <= 4 and max(map(len, model.rules)) <= 4
    test_features, test_labels = generate_examples(1_000)
    df = make_df(
        spark, "a double, b double, c double, d double", zip(*test_features.values())
    )
    predictions = [
        row[0] is not None for row in df.selectExpr(model.first_match()).collect()
    ]
    assert np.mean(predictions == test_labels) > 0.98


def test_learns_no_rules_from_single_class_or_conflicting_labels():
    constant_features = {"a": np.ones(12)}
    for train_labels in (np.ones(12, bool), np.zeros(12, bool), np.arange(12) % 2 == 0):
        assert learn_decision_list(constant_features, train_labels).rules == ()


def test_drops_unlabelled_spam_and_preserves_clean_rows(spark):
    clean_rows = [(n, random_text(n, 60 + n)) for n in range(40)]
    spam_rows = [
        (n, random_text(n, 20 + n).replace(" ", " $$$ ")) for n in range(40, 60)
    ]
    label_rows = [(n, int(n < 40)) for n in range(20, 50)] + [
        (None, 0),
        (1, None),
        (21, 1),
    ]
    df = documents(spark, clean_rows + spam_rows + EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(df, labels(spark, label_rows))
    assert filtered_df.columns == df.columns
    long_edge_cases = [row for row in EDGE_CASE_ROWS if counts(row[1])[0] >= 50]
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        clean_rows + long_edge_cases
    )


def test_held_out_accuracy_with_capped_training_sample(spark, sample_data):
    docs_df, labels_df = (
        spark.read.parquet(str(sample_data / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    statistics_df = compute_text_statistics(docs_df)
    model = learn_rules(
        statistics_df, labels_df.filter("doc_id % 2 = 0"), max_examples=150
    )
    predictions_df = apply_rules(statistics_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    (accuracy,) = (
        predictions_df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept)=quality))")
        .first()
    )
    assert model.rules and accuracy > 0.98


def test_handles_empty_input(spark):
    assert classify_quality(documents(spark, []), labels(spark, [(1, 0)])).isEmpty()
