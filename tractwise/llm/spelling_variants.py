"""Group spelling variants in a corpus under their most frequent form.

Two words are neighbours if their edit distance is one code point (insertion, deletion or
substitution). Words of two adjacent lengths form a block, which ``letter_grams`` searches for
pairs. Blocks too large for one task are split first. No pairs are lost, because a single edit
leaves either the first or the second half of a word unchanged, so each half serves as a blocking
key. Splitting repeats on the other half until all blocks are small, even if many words share a stem.

Only ``text`` is read. Null or empty texts have no words, duplicate rows are counted each time, and
empty input gives an empty result. Very long texts or words are processed whole and need about
twenty times their size in memory. Frequency ties go to the first form in code-point order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.llm.batches import rebatch_by_bytes
from tractwise.llm.joins import salted_join
from tractwise.llm.letter_grams import find_one_edit_pairs
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.llm.word_runs import latin_letters, split_lowercase_words
from tractwise.operators.relational import aggregate, skew_safe_join, project, union_all

_TEXT_BYTES = 8 << 20
_BLOCK_WORDS = 4_096
_TASK_WORDS = 100_000
_BLOCK_KEY = ["shorter", "block"]
_PAIR_SCHEMA = pa.schema(
    {"a": pa.string(), "a_n": pa.int64(), "b": pa.string(), "b_n": pa.int64()}
)


@dataclass(frozen=True)
class VariantRules:
    """Word eligibility thresholds and the minimum frequency ratio of a form to its variant."""

    min_length: int = 5
    min_count: int = 3
    dominance: int = 2

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "A form must be more frequent than its variants, or forms may cycle."
            )


def count_words(documents: DataFrame) -> DataFrame:
    """Return each ``word`` (a run of Latin-1 letters, with A-Z lowercased) and its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _TEXT_BYTES):
            words, _ = split_lowercase_words(batch["text"], latin_letters)
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    texts_df = documents.selectExpr("coalesce(text, '') AS text")
    return aggregate(
        texts_df.mapInArrow(count_partition, "word string, n long"),
        ["word"],
        n="sum(n)",
    )


def find_spelling_variants(
    documents: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent neighbour if it meets the dominance ratio, otherwise null.
    ``root`` is the last word in the chain of forms. ``n_near`` is the number of neighbours.
    """
    counts_df = count_words(documents)
    words_df = store(
        counts_df.where(
            f"length(word) >= {rules.min_length} AND n >= {rules.min_count}"
        )
    )
    symmetric_pairs = "stack(2, a, b, b_n, b, a, a_n) AS (word, near, near_n)"
    neighbours_df = aggregate(
        find_similar_word_pairs(words_df).selectExpr(symmetric_pairs),
        ["word"],
        n_near="count(*)",
        best="min(struct(-near_n AS rank, near, near_n))",
    )
    is_dominant = f"best.near_n >= {rules.dominance} * n"
    forms_df = store(
        project(
            words_df.join(neighbours_df, "word", "left"),
            "word",
            "n",
            n_near="coalesce(n_near, 0L)",
            form=f"IF({is_dominant}, best.near, NULL)",
            form_n=f"IF({is_dominant}, best.near_n, NULL)",
        )
    )
    return forms_df.join(_resolve_roots(forms_df), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(words: DataFrame) -> DataFrame:
    """Find all one-edit pairs ``a < b``, with counts, in a table of distinct ``word`` and ``n``."""
    members, row_count = _assign_word_blocks(words)
    task_id = f"pmod(block, {row_count // _TASK_WORDS + 1})"
    grouped = project(members, "*", task=task_id).groupBy("shorter", "task")
    return grouped.applyInArrow(
        _find_pairs_in_blocks, from_arrow_schema(_PAIR_SCHEMA)
    ).distinct()


def _assign_word_blocks(words: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per word and block, and the total row count.

    Words in a block differ only in ``rest``, which has ``span`` or ``span + 1`` letters.
    """
    lengths_df = project(
        words, "word", "n", shorter="explode(array(length(word) - 1, length(word)))"
    )
    members = project(lengths_df, "*", block="0L", rest="word", span="shorter")
    final_dfs, row_count = [], 0
    is_oversized = f"copies > {_BLOCK_WORDS} AND span > 1"
    while True:
        sizes_df = aggregate(
            members, _BLOCK_KEY, copies="count(*)", shortest="min(length(word))"
        )
        sizes_df = store(
            sizes_df.where("copies > 1 AND shortest = shorter").drop("shortest")
        )
        sized_df, metrics = store_with_metrics(
            salted_join(members, sizes_df, _BLOCK_KEY, spread_by="word"),
            crowded=f"count_if({is_oversized})",
        )
        final_dfs.append(
            sized_df.where(f"NOT ({is_oversized})").select(*_BLOCK_KEY, "word", "n")
        )
        row_count += metrics["rows"] - metrics["crowded"]
        if not metrics["crowded"]:
            return union_all(final_dfs), row_count
        members = _split_blocks_by_halves(sized_df.where(is_oversized))


def _split_blocks_by_halves(members: DataFrame) -> DataFrame:
    half_lengths_df = project(
        members, "*", head="int(span div 2)", tail="int(span - span div 2)"
    )
    halves = (
        "xxhash64(block, 0, left(rest, head)), substring(rest, head + 1), tail,"
        " xxhash64(block, 1, right(rest, tail)), left(rest, length(rest) - tail), head"
    )
    return half_lengths_df.selectExpr(
        "word", "n", "shorter", f"stack(2, {halves}) AS (block, rest, span)"
    )


def _find_pairs_in_blocks(members: pa.Table) -> pa.Table:
    """Find one-edit pairs per block. Pairs of two longer words belong to the next length's blocks."""
    members = members.sort_by([("block", "ascending"), ("word", "ascending")])
    words = members["word"].to_pylist()
    a, b = map(
        np.concatenate, zip(*find_one_edit_pairs(words, members["block"].to_numpy()))
    )
    is_shorter = np.array(list(map(len, words))) == members["shorter"][0].as_py()
    has_shorter_word = is_shorter[a] | is_shorter[b]
    columns = [
        members[name].take(indices[has_shorter_word])
        for indices in (a, b)
        for name in ("word", "n")
    ]
    return pa.table(columns, schema=_PAIR_SCHEMA)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    pointers_df = project(forms_df.where("form IS NOT NULL"), "word", root="form")
    while True:
        joined_df = skew_safe_join(
            pointers_df, project(pointers_df, root="word", further="root"), ["root"]
        )
        updated_df = project(
            joined_df, "word", root="nvl(further, root)", moved="further IS NOT NULL"
        )
        updated_df, metrics = store_with_metrics(updated_df, moved="count_if(moved)")
        pointers_df = updated_df.drop("moved")
        if not metrics["moved"]:
            return pointers_df
