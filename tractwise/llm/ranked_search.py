"""BM25 search over a corpus, for any number of queries, with exact top-k results.

The index is sharded by document: each task inverts a few megabytes of its own texts at a time, so
indexing needs no shuffle and frequent terms cause no skew. Queries are hash-partitioned into
blocks. Each block is evaluated against each shard using only the posting lists of its terms.
``find_top_k_documents`` returns the shard's top hits, which are then merged per query.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Every
row is a document, including duplicates; other columns are never read. A null or empty text has no
terms, is excluded from corpus statistics and never matches. Ties are broken by ``doc_id``, nulls
last. A very long text is indexed whole, using about twenty times its size in memory. If there are
no documents or no queries, the result is empty.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.llm.batches import select_id_and_text, rebatch_by_bytes, list_array
from tractwise.llm.corpus import ascii_lower, extract_words
from tractwise.llm.joins import prefilter_by_keys
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.llm.top_documents import PostingList, find_top_k_documents
from tractwise.llm.word_runs import make_word_byte_predicate, split_lowercase_words
from tractwise.operators.relational import aggregate, skew_safe_join, project

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_TERM_PATTERN = (
    "[^" + "".join(rf"\x{ord(character):02x}" for character in _SEPARATORS) + "]+"
)

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "docs": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int32()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class BM25Config:
    """BM25 scoring in integer arithmetic, so that summation order cannot affect the ranking."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, num_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: list[int], num_docs: int, total_tokens: int
    ) -> np.ndarray:
        """Return each document's length normalization, used in the denominator of ``impacts``."""
        relative_lengths = [
            self.b_percent * length * num_docs // total_tokens for length in doc_lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    def impacts(
        self, idf: int, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return a term's contribution to the score of each document that contains it."""
        term_freqs = term_freqs.astype(np.int64)
        return idf * (1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms))


@dataclass(frozen=True)
class SearchExecutionConfig:
    """Performance settings for a search. They do not affect the results."""

    queries_per_block: int = 2_000
    short_list_share: float = 0.1
    """Posting lists with up to this fraction of a shard's documents are scored term-at-a-time."""


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one posting list per ``shard`` and ``term``.

    ``docs`` holds shard-local document indices and ``counts`` the term frequencies. The row with a
    null term is the shard's directory: it holds the ids and lengths of its documents, in order.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        shard_bytes: int = 12 << 20,
    ) -> "SearchIndex":
        """Build the index and write it to a new ``folder``, or to scratch space by default."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, block in enumerate(
                rebatch_by_bytes(batches, shard_bytes), first_shard_id
            ):
                yield from _build_inverted_index(block.sort_by("doc_id"), shard_id)

        rows = select_id_and_text(documents).mapInArrow(
            index_partition, from_arrow_schema(_SHARD_SCHEMA)
        )
        return cls(store(rows, folder, large_rows=True))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "SearchIndex":
        """Load an existing index from ``folder``."""
        return cls(spark.read.parquet(folder))

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: BM25Config = BM25Config(),
        effort: SearchExecutionConfig = SearchExecutionConfig(),
    ) -> DataFrame:
        """Return the ``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's top hits.

        At most ``k`` hits are returned per query, all with a positive score. Terms are weighted by
        their frequency in the query. Queries are deduplicated on ``item_id`` and ``text``, and each
        distinct pair is ranked separately.
        """
        if k < 1:
            raise ValueError(f"At least one document must be asked for, not {k}.")
        distinct_queries = queries.select("item_id", "text").distinct()
        keyed_queries, metrics = store_with_metrics(
            project(distinct_queries, "*", query="monotonically_increasing_id()")
        )
        query_terms = _group_queries_by_term(
            keyed_queries, max(math.ceil(metrics["rows"] / effort.queries_per_block), 1)
        )
        hits = self._best_of_shards(store(query_terms), k, scoring, effort)
        # Spark keeps only the top k rows per query in each task before the shuffle.
        window_spec = "PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST"
        top_hits = project(hits, "*", rank=f"row_number() OVER ({window_spec})").where(
            f"rank <= {k}"
        )
        return top_hits.join(keyed_queries, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _best_of_shards(
        self,
        query_terms: DataFrame,
        k: int,
        scoring: BM25Config,
        effort: SearchExecutionConfig,
    ) -> DataFrame:
        directories = self.rows.where("term IS NULL").drop("term")
        num_docs, total_tokens = directories.selectExpr(
            "sum(size(docs))", "sum(aggregate(counts, 0L, (total, n) -> total + n))"
        ).first()
        posting_lists = store(
            prefilter_by_keys(self.rows, query_terms, "term"), large_rows=True
        )
        doc_freqs = aggregate(posting_lists, ["term"], holding="sum(size(docs))")
        query_postings = skew_safe_join(
            posting_lists, query_terms.join(doc_freqs, "term"), ["term"], "inner"
        )
        shard_block_pairs = skew_safe_join(
            posting_lists.select("shard", "term"), query_terms, ["term"], "inner"
        )
        block_directories = directories.join(
            shard_block_pairs.select("shard", "block").distinct(), "shard"
        )

        def score_shard(posting_rows: pa.Table, directory: pa.Table) -> pa.Table:
            doc_ids = directory["docs"][0].values
            length_norms = scoring.damping(
                directory["counts"][0].as_py(), num_docs, total_tokens
            )
            postings_by_query = defaultdict(list)
            for doc_indices, term_freqs, doc_freq, query_entries in zip(
                *posting_rows.columns[2:]
            ):
                doc_indices = doc_indices.values.to_numpy()
                idf = scoring.weight(num_docs, doc_freq.as_py())
                impacts = scoring.impacts(
                    idf, term_freqs.values.to_numpy(), length_norms[doc_indices]
                )
                postings = PostingList(doc_indices, impacts)
                for entry in query_entries.as_py():
                    postings_by_query[entry["query"]].append(
                        (postings, entry["repeats"])
                    )
            max_short_list_length = int(len(doc_ids) * effort.short_list_share)
            hits = [
                {
                    "query": query_id,
                    "doc_id": doc_ids[doc_index].as_py(),
                    "score": score,
                }
                for query_id, weighted_postings in postings_by_query.items()
                for doc_index, score in find_top_k_documents(
                    weighted_postings, k, max_short_list_length
                )
            ]
            return pa.Table.from_pylist(hits, _HIT_SCHEMA)

        group_keys = ["shard", "block"]
        grouped = query_postings.select(
            *group_keys, "docs", "counts", "holding", "askers"
        ).groupBy(*group_keys)
        cogrouped = grouped.cogroup(
            block_directories.toDF(*block_directories.columns).groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(score_shard, from_arrow_schema(_HIT_SCHEMA))


def _group_queries_by_term(queries: DataFrame, num_blocks: int) -> DataFrame:
    """Group queries by ``block`` and ``term``, collecting (query, term frequency) as ``askers``."""
    terms = project(
        queries,
        "query",
        term=f"explode({extract_words(ascii_lower('text'), _TERM_PATTERN)})",
    )
    term_counts = aggregate(terms, ["query", "term"], repeats="count(*)")
    block_expr = f"pmod(xxhash64(query), {num_blocks}) AS block"
    return aggregate(
        term_counts, [block_expr, "term"], askers="collect_list(struct(query, repeats))"
    )


def _build_inverted_index(block: pa.Table, shard_id: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's directory and posting lists, or nothing if its documents have no terms."""
    words, doc_lengths = split_lowercase_words(
        block["text"], make_word_byte_predicate(_SEPARATORS)
    )
    if not len(words):
        return
    doc_ids = block["doc_id"].filter(doc_lengths > 0).combine_chunks()
    doc_lengths = doc_lengths[doc_lengths > 0]
    words = words.dictionary_encode()
    docs = np.repeat(np.arange(len(doc_ids)), doc_lengths)
    postings, counts = np.unique(
        words.indices.to_numpy().astype(np.int64) << 32 | docs, return_counts=True
    )
    directory = pa.nulls(1, pa.string()), doc_ids, doc_lengths, [len(doc_ids)]
    posting_lists = (
        words.dictionary,
        postings & 0xFFFF_FFFF,
        counts,
        np.bincount(postings >> 32),
    )
    for terms, docs, counts, list_lengths in (directory, posting_lists):
        columns = [
            list_array(docs, list_lengths),
            list_array(counts.astype(np.int32), list_lengths),
        ]
        yield pa.record_batch(
            [np.full(len(terms), shard_id), terms, *columns], schema=_SHARD_SCHEMA
        )
