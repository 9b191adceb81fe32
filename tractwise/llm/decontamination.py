"""Detect and remove documents that contain benchmark passages, using a ``PhraseIndex``.

A benchmark has ``item_id`` and ``text`` columns. Each item is split into sliding windows (n-grams)
of ``window_words`` words; a shorter item forms a single window. A word in a document counts as a
hit if it is part of an exact match of a window.

See ``corpus`` for how document ids, nulls, duplicate rows and extra columns are handled. Items with
no words match nothing, items that share an id count once, and items with a null id produce hits
but are not listed. An empty benchmark leaves every document uncontaminated, and an empty corpus
gives an empty result. Very long texts are indexed without splitting, which takes roughly ten times
their size in memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tractwise.llm.corpus import (
    DOC_ID,
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    exclude_documents,
)
from tractwise.llm.phrase_index import PhraseIndex, tokenize_for_index
from tractwise.llm.scratch import store
from tractwise.operators.relational import aggregate, skew_safe_join, project


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting benchmark overlap.

    A document is contaminated if it has any hits and at least one word in ``one_word_in`` is a hit.
    Windows that match with up to ``slop`` inserted words are also reported, but produce no hits.
    """

    window_words: int = 13
    one_word_in: int = 20
    slop: int = 0


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's ``item_id``, ``words`` and ``phrase`` id, a hash of its words."""
    items = project(benchmark, "item_id", words=tokenize_for_index("text")).filter(
        "size(words) > 0"
    )
    window_starts = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"
    )
    windows = project(
        project(items, "*", start=window_starts),
        "item_id",
        words=f"slice(words, start, {window_words})",
    )
    return project(windows, "*", phrase="xxhash64(words)")


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and a ``contaminated`` flag for every row.

    ``items`` lists the ids of items with an exact match, sorted as strings, and ``near_items``
    lists those that match only within the slop. Pass a prebuilt ``index`` of the documents to
    reuse it across benchmarks.
    """
    overlap_stats = _compute_overlap_stats(
        index or PhraseIndex.build(documents), benchmark, config
    )
    return project(
        select_keyed_texts(documents)
        .select(*DOC_KEY_COLUMNS)
        .join(overlap_stats, DOC_KEY_COLUMNS, "left"),
        doc_id=DOC_ID,
        n_words="coalesce(n_words, 0L)",
        n_hit="coalesce(n_hit, 0L)",
        items="coalesce(items, array())",
        near_items="coalesce(near_items, array())",
        contaminated="coalesce(contaminated, false)",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    overlap_stats = _compute_overlap_stats(
        PhraseIndex.build(documents), benchmark, config
    )
    return exclude_documents(
        documents, store(overlap_stats.filter("contaminated").select(*DOC_KEY_COLUMNS))
    )


def _compute_overlap_stats(
    index: PhraseIndex, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    windows = store(benchmark_windows(benchmark, config.window_words))
    matches = store(
        index.search(windows.select("phrase", "words").distinct(), config.slop)
    )
    hit_positions = project(
        matches.filter("drift = 0"),
        *DOC_KEY_COLUMNS,
        position="explode(sequence(start, start + length - 1))",
    )
    hit_counts = aggregate(
        hit_positions, DOC_KEY_COLUMNS, n_hit="count(DISTINCT position)"
    )
    phrase_items = project(windows, "phrase", item="string(item_id)").distinct()
    best_matches = aggregate(
        skew_safe_join(matches, phrase_items, ["phrase"]),
        [*DOC_KEY_COLUMNS, "item"],
        drift="min(drift)",
    )
    matched_items = aggregate(
        best_matches,
        DOC_KEY_COLUMNS,
        items="sort_array(collect_list(IF(drift = 0, item, NULL)))",
        near_items="sort_array(collect_list(IF(drift > 0, item, NULL)))",
    )
    return project(
        index.lengths()
        .join(hit_counts, DOC_KEY_COLUMNS, "left")
        .join(matched_items, DOC_KEY_COLUMNS, "left"),
        "*",
        contaminated=f"n_hit * {config.one_word_in} >= n_words",
    )
