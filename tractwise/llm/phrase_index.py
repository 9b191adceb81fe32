"""A positional inverted index over a corpus, built and searched with Spark functions only.

Each task sorts the postings of its own documents by term and writes them as one shard. Building
the postings therefore needs no shuffle, and frequent terms cause no skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql
from tractwise.llm import joins
from tractwise.llm.corpus import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    select_keyed_texts,
    extract_words,
)
from tractwise.llm.joins import (
    prefilter_by_keys,
    broadcast_if_small,
    salted_join,
    materialize_join_side,
)
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.operators.lineage import new_scratch_path
from tractwise.operators.relational import aggregate, project

# Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# An empty token indexed after the last word of every document to mark its end.
_END_SENTINEL = "''"

_MATCH_COLUMNS = ["phrase", "length", *DOC_KEY_COLUMNS, "start"]


def tokenize_for_index(text: Sql) -> Sql:
    """Split a text into index tokens, lowercasing A-Z and dropping ASCII punctuation."""
    return extract_words(ascii_lower(text), _WORD_PATTERN)


@dataclass(frozen=True)
class PhraseIndex:
    """The tables of a positional index. A ``term`` is the 64-bit hash of a word.

    ``postings`` holds the ``term``, ``DOC_KEY_COLUMNS`` and zero-based ``position`` of every word.
    ``terms`` holds the ``frequency`` of each term. Null and empty texts contribute only the end
    sentinel. Duplicate rows produce duplicate postings, which do not affect matches.
    """

    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str | None = None) -> "PhraseIndex":
        """Build the index and write it to a new ``folder``, or to scratch space by default."""
        folder = folder or new_scratch_path(documents.sparkSession, "index")
        tokens_expr = f"concat({tokenize_for_index('text')}, array({_END_SENTINEL}))"
        words = select_keyed_texts(documents).selectExpr(
            *DOC_KEY_COLUMNS, f"posexplode({tokens_expr}) AS (position, word)"
        )
        unsorted_postings = words.selectExpr(
            "xxhash64(word) AS term", *DOC_KEY_COLUMNS, "position"
        )
        postings = store(
            unsorted_postings.sortWithinPartitions("term"), f"{folder}/postings"
        )
        terms = store(
            aggregate(postings, ["term"], frequency="count(*)"), f"{folder}/terms"
        )
        return cls(postings, terms)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load an existing index from ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/postings"),
            spark.read.parquet(f"{folder}/terms"),
        )

    def lengths(self) -> DataFrame:
        """Return each document's key and ``n_words``, derived from its end sentinel's position."""
        sentinel_postings = self.postings.filter(f"term = xxhash64({_END_SENTINEL})")
        return aggregate(
            sentinel_postings, DOC_KEY_COLUMNS, n_words="bigint(max(position))"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase`` id and ``words``.

        A phrase matches at ``start`` if each word ``i`` appears at ``start + i`` or up to ``slop``
        positions later, and at least one word is not displaced. ``drift`` is the largest
        displacement, 0 for an exact match. Rows also include ``DOC_KEY_COLUMNS`` and ``length``.

        The postings of each phrase's rarest term generate candidate starts, and the second rarest
        term prunes most of them. Frequent terms are then read only for the remaining documents.
        """
        later_stages = {"second": "rank = 2", "others": "rank > 2"}
        stage_filters = {"first": "rank = 1", **later_stages}
        ranked_terms, stage_sizes = store_with_metrics(
            self._rarest_first(phrases),
            **{stage: f"count_if({stage_filters[stage]})" for stage in stage_filters},
        )
        delay_expr = f"explode(sequence(0, {slop}))"
        seeds = project(
            self._seeds(
                ranked_terms.filter(stage_filters["first"]), stage_sizes["first"]
            ),
            "*",
            delay=delay_expr,
        )
        candidates = project(seeds, "*", start="position - offset - delay")
        matches = aggregate(
            candidates, _MATCH_COLUMNS, lead="min(delay)", drift="min(delay)"
        )
        for stage, required_count in zip(
            later_stages, ("least(length, 2) - 1", "length - 2")
        ):
            stage_terms = ranked_terms.filter(later_stages[stage]).select(
                "phrase", "offset", "term"
            )
            matches = self._intersect(
                store(matches),
                stage_terms,
                stage_sizes[stage],
                required_count,
                delay_expr,
            )
        return matches.filter("lead = 0").drop("lead")

    def _seeds(self, phrase_terms: DataFrame, size: int) -> DataFrame:
        """Join phrase terms to their postings. Postings of other terms are never shuffled."""
        if size <= joins.MAX_BROADCAST_ROWS:
            return self.postings.join(broadcast_if_small(phrase_terms, size), "term")
        postings = prefilter_by_keys(self.postings, phrase_terms, "term")
        return salted_join(
            postings, phrase_terms, ["term"], spread_by="doc_key, position"
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and ``rank`` by ascending frequency."""
        words = phrases.selectExpr(
            "phrase", "size(words) AS length", "posexplode(words) AS (offset, word)"
        )
        terms = project(words, "phrase", "length", "offset", term="xxhash64(word)")
        return project(
            terms.join(self.terms, "term", "left"),
            *terms.columns,
            copies="frequency",
            rank="row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, offset)",
        )

    def _intersect(
        self,
        matches: DataFrame,
        phrase_terms: DataFrame,
        size: int,
        required_count: Sql,
        delay_expr: Sql,
    ) -> DataFrame:
        """Keep the matches whose ``phrase_terms`` all appear at an allowed position."""
        required_terms = project(
            matches.join(broadcast_if_small(phrase_terms, size), "phrase"),
            "*",
            delay=delay_expr,
        )
        expected_positions = project(
            required_terms, "*", position="start + offset + delay"
        )
        candidate_docs = materialize_join_side(matches.select("doc_key").distinct())
        postings = prefilter_by_keys(self.postings, phrase_terms, "term").join(
            candidate_docs, "doc_key", "left_semi"
        )
        term_hits = expected_positions.join(
            postings.hint("merge"), [*DOC_KEY_COLUMNS, "position", "term"], "left_semi"
        )
        nearest_hits = aggregate(
            term_hits, [*_MATCH_COLUMNS, "lead", "drift", "offset"], delay="min(delay)"
        )
        match_stats = aggregate(
            nearest_hits,
            _MATCH_COLUMNS,
            lead="min(least(lead, delay))",
            drift="max(greatest(drift, delay))",
            found="count(*)",
        )
        complete_matches = match_stats.filter(f"found = {required_count}").drop("found")
        return complete_matches.unionByName(matches.filter(f"{required_count} <= 0"))
