"""Helpers for operators that work on Arrow batches of texts inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_CHUNK_BYTES = 1 << 19


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Just ``doc_id``, as a long, and ``text``, with null as empty."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows so that each block ends with the row whose ``text`` fills ``max_bytes``.

    A task's memory then depends neither on the session's batch size nor on the size of its input.
    """
    pending, room = [], max_bytes
    for batch in batches:
        while batch.num_rows:
            filled = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
            )
            taken = min(int(np.searchsorted(filled, room)) + 1, batch.num_rows)
            pending.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - int(filled[taken - 1])
            if room <= 0:
                yield pa.Table.from_batches(pending)
                pending, room = [], max_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive runs of values as lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def in_chunks(block: pa.Table) -> list[pa.RecordBatch]:
    """A block in pieces small enough for the processor's cache."""
    pieces = rebatch_by_bytes(block.to_batches(), _CHUNK_BYTES)
    return [batch for piece in pieces for batch in piece.to_batches()]


def encode_by_words(
    chunks: Iterable[pa.Array],
    safe_cuts: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """The ids of each array of texts, for which ``encode`` is given each distinct word once.

    ``safe_cuts`` tells for every two bytes whether a word ends between them.
    """
    words, text_bounds = zip(*(_split_words(texts, safe_cuts) for texts in chunks))
    sizes = list(map(len, words))
    words = pa.concat_arrays(words).dictionary_encode()
    encoded = encode(words.dictionary)
    for numbers, bounds in zip(
        np.split(words.indices.to_numpy(), np.cumsum(sizes)), text_bounds
    ):
        gathered = encoded.take(numbers)
        yield pa.ListArray.from_arrays(
            gathered.offsets.take(bounds), gathered.flatten()
        )


def _split_words(texts: pa.Array, safe_cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts, and the number of the first word of each."""
    data = b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False))
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    codes = np.frombuffer(data, np.uint8)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = safe_cuts.take(codes[:-1].astype(np.uint16) << 8 | codes[1:])
    cuts[text_starts] = True
    starts = np.flatnonzero(cuts).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_starts)
