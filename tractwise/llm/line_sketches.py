"""SimHash sketches of lines and pigeonhole blocking for candidate pair generation.

A sketch consists of three 64-bit SimHashes. Each line has one sketch per feature view:

- distinct words, which are robust to inserted or moved text;
- character bigrams, of which a typo or spelling variant changes only two.

Lines in the same language have similar bigram distributions, which would give them similar
SimHashes. To counter this, bigram hashes are inverted in two of the line's four quarters, so the
language-wide bias cancels out and the line-specific signal remains. The three ways to choose those
quarters give three uncorrelated SimHashes from a single pass over the text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, array, literal
from tractwise.llm.bit_votes import (
    explode_feature_bundles,
    count_votes,
    majority_fingerprints,
    merge_votes,
)
from tractwise.llm.corpus import extract_words
from tractwise.llm.simhash import BITS, bit_mask, segment_masks
from tractwise.operators.relational import project

WORDS, CHARACTER_PAIRS = VIEWS = ("words", "pairs")
SKETCH_COLUMNS = ["simhash0", "simhash1", "simhash2"]

# The third bigram SimHash is the most sensitive to shifted text, so it is used only for comparison.
_BLOCKING_COLUMNS = SKETCH_COLUMNS[:2]
# One bitmask per bigram SimHash, marking which quarters of the line are inverted.
_INVERTED_QUARTERS = (0b1100, 0b0110, 0b1010)
_SIMHASH_KEY_COLUMNS = ["line", "chars", "place"]

_NON_NUMERIC_WORD_PATTERN = "(?<![^ ])[^ 0-9][^ ]*"
_NUMERIC_SHARE_THRESHOLD = 0.4

_LINES_PER_BLOCK_VALUE = 400
_MIN_BLOCK_BITS = 4


def compute_sketches(lines: DataFrame, seed: int) -> DataFrame:
    """Compute ``SKETCH_COLUMNS`` and ``chars`` per ``line`` and ``view`` from normalised ``text``.

    No shuffle is needed if the input is partitioned by line id.
    """
    lines = project(lines, "line", "text", chars="length(text)")
    votes_by_view = {
        WORDS: _compute_word_simhash(lines, seed),
        CHARACTER_PAIRS: _compute_bigram_simhash(lines, seed),
    }
    column_filters = {name: f"place = {i}" for i, name in enumerate(SKETCH_COLUMNS)}
    word_sketches, bigram_sketches = (
        project(
            majority_fingerprints(votes, ["line", "chars"], column_filters),
            "*",
            view=literal(view),
        )
        for view, votes in votes_by_view.items()
    )
    return word_sketches.union(bigram_sketches)


def expected_hamming_distance(changed_fraction: float) -> float:
    """Return the expected Hamming distance of two sketches when this fraction of features differs."""
    return (
        len(SKETCH_COLUMNS)
        * BITS
        * math.acos(max(1.0 - changed_fraction, 0.0))
        / math.pi
    )


@dataclass(frozen=True)
class Blocking:
    """Blocking parameters: the number of ``blocks`` per SimHash and the number of hash ``seeds``.

    By the pigeonhole principle, SimHashes that differ in fewer bits than there are blocks match on
    at least one block. More distant ones usually do too, since differing bits cluster by chance.
    """

    blocks: int
    seeds: int

    @classmethod
    def for_corpus(
        cls, line_count: int, differing_bits: float, recall: float
    ) -> "Blocking":
        """Choose a block width that gives a line a few hundred random collisions at any scale.

        Wider blocks match less often, so they need more seeds. Enough seeds are used to reach
        ``recall`` for lines whose SimHashes differ in a fraction ``differing_bits`` of their bits.
        """
        block_bits = max(
            math.log2(max(line_count, 1) / _LINES_PER_BLOCK_VALUE), _MIN_BLOCK_BITS
        )
        blocks = max(round(BITS / block_bits), 1)
        block_miss_probability = 1.0 - (1.0 - differing_bits) ** (BITS / blocks)
        required_blocks = math.log(1.0 - recall) / math.log(block_miss_probability)
        return cls(
            blocks,
            math.ceil(required_blocks / (blocks * len(_BLOCKING_COLUMNS) * len(VIEWS))),
        )

    def tables(
        self, sketches: DataFrame, seed: int, length_ratio: float
    ) -> list[DataFrame]:
        """Return one table per view and blocking column, with one row per sketch and ``bucket``.

        A bucket combines a block value and a length band. Each block uses a different band offset,
        so lines whose lengths differ by a factor of ``length_ratio`` share half of their bands,
        and lines of nearly equal length share almost all of them.
        """
        band_width = literal(max(-2 * math.log(length_ratio), 1e-9))
        banded = project(sketches, "*", band=f"ln(chars) / {band_width}")
        masks, tables = segment_masks(self.blocks), []
        for view in VIEWS:
            view_sketches = banded.filter(f"view = {literal(view)}")
            for column_index, column in enumerate(_BLOCKING_COLUMNS):
                band_offsets = [
                    (i + column_index / len(_BLOCKING_COLUMNS)) / len(masks)
                    for i in range(len(masks))
                ]
                table_id = (seed * len(VIEWS) + VIEWS.index(view)) * len(
                    _BLOCKING_COLUMNS
                ) + column_index
                buckets = array(
                    f"xxhash64({table_id * BITS + i}, {column} & {bit_mask(mask)},"
                    f" floor(band + {literal(offset)}))"
                    for i, (mask, offset) in enumerate(zip(masks, band_offsets))
                )
                tables.append(
                    project(
                        view_sketches,
                        "* EXCEPT (view, band)",
                        bucket=f"explode({buckets})",
                    )
                )
        return tables


def _compute_word_simhash(lines: DataFrame, seed: int) -> DataFrame:
    """Count SimHash bit votes over the distinct words of each line.

    Boilerplate usually varies only in a date or counter, so numbers are ignored unless they make
    up a large part of the line.
    """
    tokenized = project(lines, "*", words="split(text, ' ')")
    # Digits sort before letters, so the minimum word is a cheap check for numeric tokens.
    non_numeric_words = f"IF(array_min(words) < 'a', {extract_words('text', _NON_NUMERIC_WORD_PATTERN)}, NULL)"
    numeric_chars = "length(array_join(words, '')) - length(array_join(plain, ''))"
    feature_words = f"IF(plain IS NOT NULL AND {numeric_chars} <= chars * {_NUMERIC_SHARE_THRESHOLD}D, plain, words)"
    features = project(
        project(tokenized, "*", plain=non_numeric_words),
        "line",
        "chars",
        words=f"array_distinct({feature_words})",
    )
    bundles = project(
        project(
            explode_feature_bundles(features, "size(words)"),
            "*",
            some="slice(words, first + 1, voters)",
        ),
        *("line", "chars", "voters", "some"),
        place=f"explode({array(map(str, range(len(SKETCH_COLUMNS))))})",
    )
    simhash_seed = f"place | {seed << 2}"
    return count_votes(
        bundles,
        _SIMHASH_KEY_COLUMNS,
        lambda i: f"xxhash64({simhash_seed}, get(some, {i}))",
    )


def _compute_bigram_simhash(lines: DataFrame, seed: int) -> DataFrame:
    """Count SimHash bit votes over the character bigrams of each line.

    In a line that repeats one phrase, nearly all votes cancel out. To keep such lines from
    colliding, the number of votes is odd and the first feature hashes a longer substring.
    """
    # UTF-16 allows constant-time access by index, without scanning the text.
    encoded = project(
        lines, "line", "chars", units="encode(concat(' ', text, ' '), 'UTF-16LE')"
    )
    quarters = project(
        encoded,
        "*",
        pairs="len(units) div 2 - 2 | 1",
        quarter="explode(array(0, 1, 2, 3))",
    )
    bundles = explode_feature_bundles(
        project(quarters, "*", start="int(pairs * quarter div 4)"),
        "int(pairs * (quarter + 1) div 4) - start",
    )
    bundle_bytes = "substring(units, 2 * (start + first) + 1, 2 * voters + 2)"

    def hash_bigram(index: int) -> Sql:
        byte_length = "4" if index else "IF(start + first = 0, 24, 4)"
        return f"xxhash64({seed}, substring(some, {2 * index + 1}, {byte_length}))"

    votes = count_votes(
        project(bundles, "*", some=bundle_bytes),
        ["line", "chars", "quarter"],
        hash_bigram,
    )
    inversion_masks = (
        f"posexplode({array(map(literal, _INVERTED_QUARTERS))}) AS (place, pattern)"
    )
    return merge_votes(
        votes.selectExpr("*", inversion_masks),
        _SIMHASH_KEY_COLUMNS,
        "pattern >> quarter & 1 = 1",
    )
