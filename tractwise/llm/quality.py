"""Classify document quality with fixed base rules and a decision list learned from labels.

Statistics and classifications are Spark expressions over whole texts. Only training runs on the
driver, on a bounded sample of the labeled documents' statistics.

Each row is classified by its own text, so duplicate rows get the same result and ids may be null.
A null or empty text has no words and fails the base rules. Other columns are never read. Labels
with a null id or quality are ignored; without usable labels only the base rules apply. An empty
corpus gives an empty result. A very long text is processed whole, with all its words in memory.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, literal
from tractwise.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    DOC_ID,
    DOC_KEY_COLUMNS,
    bound,
    select_keyed_texts,
    only,
    extract_words,
)
from tractwise.llm.decision_list import DecisionList, learn_decision_list
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.operators.relational import project

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}

# Ratio features available to learned rules, as (numerator, denominator) columns.
_RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = [*_RATIO_FEATURES, "n_words"]


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that reject a document regardless of the labels."""

    min_words: int = 50
    max_repeated_percent: int = 50

    def failed(self) -> Sql:
        """Return a SQL predicate that matches documents that are too short or too repetitive."""
        is_repetitive = f"100 * n_repeat_words > {self.max_repeated_percent} * n_words"
        return f"(n_words < {self.min_words} OR {is_repetitive})"


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``DOC_KEY_COLUMNS``, materialized counts and ``FEATURES``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts the non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts the words covered by a repeated trigram.
    """
    tokenized = project(
        select_keyed_texts(documents),
        *DOC_KEY_COLUMNS,
        text="coalesce(text, '')",
        words=extract_words("text"),
        lines=rf"filter(split(coalesce(text, ''), '\n'), x -> x RLIKE {literal(NON_WHITESPACE_PATTERN)})",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_trigram_words("words"),
    } | {
        name: f"regexp_count(text, {literal(pattern)})"
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    counts = store(
        project(
            tokenized,
            *DOC_KEY_COLUMNS,
            **{name: f"bigint({expr})" for name, expr in count_exprs.items()},
        )
    )
    ratio_exprs = {
        name: f"{numerator} / greatest({denominator}, 1)"
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return project(counts, f"{DOC_ID} AS doc_id", "*", **ratio_exprs)


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    base_rules: BaseRules = BaseRules(),
    max_examples: int = 20_000,
) -> DecisionList:
    """Fit a decision list that predicts ``quality`` 0 among documents that pass the base rules.

    At most ``max_examples`` labeled documents are sampled by hash, so training is deterministic.
    """
    binary_labels = project(
        labels.filter("quality IS NOT NULL"), "doc_id", bad="quality = 0"
    ).distinct()
    labeled = statistics.filter(f"NOT {base_rules.failed()}").join(
        binary_labels, "doc_id"
    )
    examples, metrics = store_with_metrics(
        project(labeled, *FEATURES, "bad", draw="xxhash64(doc_id)")
    )
    sampled = examples.filter(f"pmod(draw, {max(metrics['rows'], 1)}) < {max_examples}")
    training_rows = (
        sampled.orderBy("draw", "bad", *FEATURES).limit(max_examples).collect()
    )
    features = {
        name: np.array([row[name] for row in training_rows], float) for name in FEATURES
    }
    return learn_decision_list(
        features, np.array([row["bad"] for row in training_rows], bool)
    )


def apply_rules(
    statistics: DataFrame, rules: DecisionList, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add ``base_failed``, ``broken_rule`` (the first learned rule violated) and ``kept``."""
    evaluated = project(
        statistics,
        "*",
        base_failed=base_rules.failed(),
        broken_rule=rules.first_match(),
    )
    return project(evaluated, "*", kept="NOT base_failed AND broken_rule IS NULL")


def classify_quality(
    documents: DataFrame, labels: DataFrame, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Learn rules from the labeled rows and return every row's statistics and classification."""
    statistics = compute_text_statistics(documents)
    return apply_rules(
        statistics, learn_rules(statistics, labels, base_rules), base_rules
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, base_rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as ``kept``, with all their columns."""
    return only(
        documents, classify_quality(documents, labels, base_rules).filter("kept")
    )


def _count_repeated_trigram_words(words: Sql) -> Sql:
    """Return a SQL expression that counts the words covered by a repeated trigram.

    Sorting makes duplicate trigrams adjacent, so the cost is O(n log n) however often they repeat.
    """
    num_trigrams = f"size({words}) - 2"
    starts = f"sequence(0, {num_trigrams} - 1)"
    trigram = f"concat_ws(' ', {words}[i], {words}[i + 1], {words}[i + 2])"
    trigrams = f"transform({starts}, i -> {trigram})"
    is_duplicate = (
        "x.triple = get(ordered, i - 1).triple OR x.triple = get(ordered, i + 1).triple"
    )
    repeated_trigrams = bound(
        "ordered",
        "sort_array(transform(triples, (triple, start) -> struct(triple, start)))",
        f"filter(ordered, (x, i) -> {is_duplicate})",
    )
    covered_positions = (
        f"flatten(transform({repeated_trigrams}, x -> sequence(x.start, x.start + 2)))"
    )
    num_covered = f"IF(size(array_distinct(triples)) = {num_trigrams}, 0, size(array_distinct({covered_positions})))"
    return f"IF({num_trigrams} < 2, 0, {bound('triples', trigrams, num_covered)})"
