"""Vectorised operations on document blocks and hashed n-grams for language-model scoring."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from xxhash import xxh3_64_intdigest

from tractwise.llm.batches import rebatch_by_bytes, lengths_to_offsets

# N-grams of every order are identified by a hash in [0, HASH_RANGE).
HASH_RANGE = 1 << 63

BLOCK_SCHEMA = "block long, n_words long, doc_ids array<long>, lengths binary, vocabulary binary, words binary"
COUNT_COLUMNS = "small binary, large binary"

_COUNT_OVERFLOW_MARKER = 255

# The odd multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Lower-case, tokenize and dictionary-encode the texts once, yielding one row per block."""
    for block_index, rows in enumerate(rebatch_by_bytes(batches, block_bytes)):
        texts = pc.utf8_trim_whitespace(pc.utf8_lower(rows["text"].combine_chunks()))
        tokenized = pc.utf8_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        words = tokenized.flatten().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        doc_ids = rows["doc_id"].combine_chunks()
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "n_words": [len(words)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [
                    tokenized.value_lengths().fill_null(0).to_numpy().tobytes()
                ],
                "vocabulary": [
                    np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).tobytes()
                ],
                "words": [_compress_int32(words.indices.to_numpy())],
            }
        )


def _compress_int32(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd, splitting them into byte planes for a better ratio."""
    byte_planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_int32(data: pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


@dataclass(frozen=True)
class Block:
    """A batch of complete documents, with their ids, word counts and word hashes."""

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def each(cls, rows: pa.RecordBatch | pa.Table) -> Iterator["Block"]:
        """Deserialize each row produced by ``pack_blocks`` into a ``Block``."""
        for i in range(rows.num_rows):
            vocabulary = np.frombuffer(rows["vocabulary"][i].as_py(), np.uint64)
            word_ids = _decompress_int32(
                rows["words"][i].as_buffer(), rows["n_words"][i].as_py()
            )
            yield cls(
                rows["block"][i].as_py(),
                rows["doc_ids"][i].values,
                np.frombuffer(rows["lengths"][i].as_py(), np.int32),
                vocabulary[word_ids],
            )

    def owners(self) -> np.ndarray:
        """Return the index of each word's document within the block."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its document."""
        return np.arange(len(self.words)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield a mask of n-gram end positions and the n-gram hashes."""
        positions, hashes = self.positions(), self.words
        for n in range(1, order + 1):
            if n > 1:
                context_hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER
                hashes = (
                    context_hashes ^ context_hashes >> np.uint64(32)
                ) * _HASH_MULTIPLIER + self.words
            end_mask = positions >= n - 1
            yield end_mask, (hashes[end_mask] >> np.uint64(1)).view(np.int64)


def pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of numbers into binary values, which Spark moves as opaque bytes."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_runs(runs: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode packed runs into a single concatenated array."""
    return np.frombuffer(b"".join(runs.to_numpy()), dtype)


def pack_count_runs(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as ``COUNT_COLUMNS``: one byte each, with rare overflows stored separately."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "small": pack_runs(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), lengths
        ),
        "large": pack_runs(
            counts[overflow_indices],
            np.diff(np.searchsorted(overflow_indices, lengths_to_offsets(lengths))),
        ),
    }


def unpack_count_runs(runs: pa.Table) -> np.ndarray:
    """Decode packed count runs into a single concatenated array."""
    counts = unpack_runs(runs["small"], np.uint8).astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = unpack_runs(runs["large"])
    return counts


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and the total count of each."""
    sort_order = np.argsort(ngrams)
    group_starts = np.flatnonzero(np.diff(ngrams[sort_order], prepend=-1))
    return ngrams[sort_order[group_starts]], np.add.reduceat(
        counts[sort_order], group_starts
    )


def lookup_ngram_counts(
    query_ngrams: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up n-grams in a count table sorted in ascending order, returning 0 for missing ones."""
    if not len(ngrams):
        return np.zeros(len(query_ngrams), np.int64)
    indices = np.minimum(np.searchsorted(ngrams, query_ngrams), len(ngrams) - 1)
    return np.where(ngrams[indices] == query_ngrams, counts[indices], 0)


def compute_backoff_scores(
    block: Block,
    counts: np.ndarray,
    order: int,
    total_words: int,
    backoff_factor: float,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block, given the corpus counts of its distinct n-grams in ascending hash order.

    With ``leave_one_out``, each document's own contribution is subtracted from the counts.
    """
    ngrams_by_order = list(block.ngrams(order))
    doc_indices = block.owners()
    occurrence_counts = _get_occurrence_counts(
        counts,
        np.concatenate([hashes for _, hashes in ngrams_by_order]),
        (
            np.concatenate([doc_indices[end_mask] for end_mask, _ in ngrams_by_order])
            if leave_one_out
            else None
        ),
    )
    adjusted_totals = (
        total_words - block.lengths.astype(np.int64)[doc_indices] * leave_one_out
    )
    backed_off = np.zeros(len(doc_indices), bool)
    scores = lower_order_counts = None
    for end_mask, hashes in ngrams_by_order:
        ngram_counts = np.zeros(len(doc_indices), np.int64)
        ngram_counts[end_mask], occurrence_counts = np.split(
            occurrence_counts, [len(hashes)]
        )
        if lower_order_counts is None:
            scores = (ngram_counts + 1) / (adjusted_totals + 1)
        else:
            scores[end_mask] *= backoff_factor
            np.divide(
                ngram_counts,
                np.roll(lower_order_counts, 1),
                out=scores,
                where=ngram_counts > 0,
            )
            backed_off[end_mask] = ngram_counts[end_mask] == 0
        lower_order_counts = ngram_counts

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(block.lengths)).astype(np.float64)

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths.astype(np.int64),
            "n_backed_off": sum_by_document(backed_off).astype(np.int64),
            "log10_score": sum_by_document(np.log10(scores)),
        }
    )


def _get_occurrence_counts(
    counts: np.ndarray, hashes: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence.

    If ``doc_indices`` is given, occurrences within the same document are excluded from the count.
    """
    sort_order = _stable_argsort(hashes)
    is_new_ngram = np.diff(hashes[sort_order], prepend=-1) != 0
    sorted_counts = counts[np.cumsum(is_new_ngram) - 1]
    if doc_indices is not None:
        is_new_run = is_new_ngram | (np.diff(doc_indices[sort_order], prepend=-1) != 0)
        in_doc_counts = np.diff(np.flatnonzero(is_new_run), append=len(hashes))
        sorted_counts = np.maximum(
            sorted_counts - np.repeat(in_doc_counts, in_doc_counts), 0
        )
    result = np.empty_like(sorted_counts)
    result[sort_order] = sorted_counts
    return result


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``.

    Sorting values is much faster than argsort, so each index is packed into the low bits of its
    hash for a first pass. The final, exact sort then runs on nearly sorted input.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]
