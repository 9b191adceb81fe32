"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using joins and sums.

A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram ending in that
word, multiplied by ``penalty`` for each longer, unseen n-gram. Unigrams score
``(count + 1) / (total words + 1)``, so unknown words do not score zero. Text is lowercased and
split on whitespace, and n-grams never cross document boundaries.

The count table is partitioned by n-gram hash. Documents are exploded into n-grams, which are
joined to it partition by partition, and the scores are summed per document. Two optimizations
limit the cost. First, documents are batched into blocks that look up each distinct n-gram once,
which avoids hot keys, and n-grams are shuffled in packed runs of about nine bytes per n-gram
instead of one row each. Second, the hash range is processed in ``passes``, each of which shuffles
only its own subrange.

Every row is scored regardless of its id, and duplicate rows count like any other copy. Other
columns are never read. A null or empty text has no words, a score of 0 and a null perplexity.
Empty input produces an empty result. A very long text is scored whole, so all its n-grams must fit
in one task's memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tractwise.llm.batches import select_id_and_text
from tractwise.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    COUNT_COLUMNS,
    HASH_RANGE,
    Block,
    pack_count_runs,
    pack_runs,
    compute_backoff_scores,
    unpack_count_runs,
    unpack_runs,
    lookup_ngram_counts,
    pack_blocks,
    sum_ngram_counts,
)
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.operators.relational import project, union_all

_SCORES_SCHEMA = "doc_id long, n_words long, n_backed_off long, log10_score double"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings that bound memory and scratch disk usage without affecting scores."""

    block_bytes: int = 6 << 20
    partition_ngrams: int = 2_000_000
    passes: int = 4


@dataclass(frozen=True)
class NgramCounts:
    """N-gram model: the ``count`` per hashed ``gram`` of up to ``order`` words, and the word total."""

    table: DataFrame
    order: int
    n_words: int


def count_ngrams(
    documents: DataFrame, order: int = 3, layout: PartitionConfig = PartitionConfig()
) -> NgramCounts:
    """Count all n-grams across all documents."""
    return _Corpus.of(documents, order, layout).counted(min_count=1)


def score_documents(
    documents: DataFrame,
    model: NgramCounts,
    penalty: float = 0.4,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` under a model.

    ``n_backed_off`` counts the words whose longest n-gram, of two or more words, was unseen.
    """
    return _Corpus.of(documents, model.order, layout).scored(
        model, penalty, leave_out=False
    )


def score_leave_one_out(
    documents: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Score each document as in ``score_documents``, using the counts from all other documents.

    A document's own n-grams would always be seen, making any text look fluent. With them excluded,
    an n-gram that occurs once is unseen, so the count table can omit it without changing scores.
    """
    corpus = _Corpus.of(documents, order, layout)
    return corpus.scored(corpus.counted(min_count=2), penalty, leave_out=True)


@dataclass(frozen=True)
class _Corpus:
    """Materialized document blocks, with the hash partition width and each pass's hash range."""

    blocks: DataFrame
    n_words: int
    order: int
    width: int
    passes: list[tuple[int, int]]

    @classmethod
    def of(cls, documents: DataFrame, order: int, layout: PartitionConfig) -> "_Corpus":
        pack = partial(pack_blocks, block_bytes=layout.block_bytes)
        blocks, metrics = store_with_metrics(
            select_id_and_text(documents).mapInArrow(pack, BLOCK_SCHEMA),
            large_rows=True,
            words="coalesce(sum(n_words), 0)",
        )
        num_partitions = max(
            math.ceil(metrics["words"] * order / layout.partition_ngrams), 2
        )
        width = -(-HASH_RANGE // num_partitions)
        pass_width = width * max(math.ceil(num_partitions / layout.passes), 2)
        passes = [
            (low, min(low + pass_width, HASH_RANGE) - 1)
            for low in range(0, HASH_RANGE, pass_width)
        ]
        return cls(blocks, metrics["words"], order, width, passes)

    def counted(self, min_count: int) -> NgramCounts:
        """Build the count table of n-grams that occur at least ``min_count`` times."""

        def sum_partition(runs: pa.Table) -> pa.Table:
            grams, counts = sum_ngram_counts(
                unpack_runs(runs["grams"]), unpack_count_runs(runs)
            )
            is_frequent = counts >= min_count
            return pa.table({"gram": grams[is_frequent], "count": counts[is_frequent]})

        grouped_runs = [
            self._exploded(*hash_range).groupBy("partition")
            for hash_range in self.passes
        ]
        pass_counts = [
            store(runs.applyInArrow(sum_partition, "gram long, count long"))
            for runs in grouped_runs
        ]
        return NgramCounts(union_all(pass_counts), self.order, self.n_words)

    def scored(self, model: NgramCounts, penalty: float, leave_out: bool) -> DataFrame:
        """Join each block to its n-gram counts and sum the word scores per document."""
        order, n_words = model.order, model.n_words

        def score_block(blocks: pa.Table, count_runs: pa.Table) -> pa.Table:
            counts = unpack_count_runs(count_runs.sort_by("partition"))
            block = next(Block.each(blocks))
            return compute_backoff_scores(
                block, counts, order, n_words, penalty, leave_out
            )

        block_counts = union_all(
            store(self._joined(model.table, *hash_range), large_rows=True)
            for hash_range in self.passes
        )
        by_block = self.blocks.groupBy("block").cogroup(block_counts.groupBy("block"))
        return project(
            by_block.applyInArrow(score_block, _SCORES_SCHEMA),
            "*",
            perplexity="pow(10, -log10_score / nullif(n_words, 0))",
        )

    def _exploded(self, low: int, high: int) -> DataFrame:
        """Return the distinct n-grams in a hash range and their counts, per block and partition."""
        emit_runs = partial(
            _emit_ngram_runs, order=self.order, width=self.width, low=low, high=high
        )
        schema = f"partition long, block long, grams binary, {COUNT_COLUMNS}"
        return self.blocks.mapInArrow(emit_runs, schema)

    def _joined(self, count_table: DataFrame, low: int, high: int) -> DataFrame:
        """Look up the model's counts for the n-grams in a hash range, per block and partition."""
        counts_in_range = count_table.filter(f"gram BETWEEN {low}L AND {high}L")
        partitioned_counts = project(
            counts_in_range, "gram", "count", partition=f"gram DIV {self.width}L"
        )
        grouped_runs = self._exploded(low, high).drop("counts").groupBy("partition")
        return grouped_runs.cogroup(
            partitioned_counts.groupBy("partition")
        ).applyInArrow(
            _lookup_run_counts, f"block long, partition long, {COUNT_COLUMNS}"
        )


def _emit_ngram_runs(
    batches: Iterator[pa.RecordBatch], order: int, width: int, low: int, high: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in Block.each(batch):
            hashes_in_range = [
                hashes[(hashes >= low) & (hashes <= high)]
                for _, hashes in block.ngrams(order)
            ]
            grams, counts = np.unique(
                np.concatenate(hashes_in_range), return_counts=True
            )
            partitions, run_lengths = np.unique(grams // width, return_counts=True)
            yield pa.record_batch(
                {
                    "partition": partitions,
                    "block": np.full(len(partitions), block.number),
                    "grams": pack_runs(grams, run_lengths),
                    **pack_count_runs(counts, run_lengths),
                }
            )


def _lookup_run_counts(runs: pa.Table, counts: pa.Table) -> pa.Table:
    count_table = sum_ngram_counts(
        counts["gram"].to_numpy(), counts["count"].to_numpy()
    )
    run_counts = lookup_ngram_counts(unpack_runs(runs["grams"]), *count_table)
    packed_counts = pack_count_runs(
        run_counts, pc.binary_length(runs["grams"]).to_numpy() // 8
    )
    return pa.table(
        {"block": runs["block"], "partition": runs["partition"], **packed_counts}
    )
