"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending id order, each terminated by an end-of-document token, and
the token stream is split into sequences. Each row of a file is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists, so sequence ``i`` has a known offset
  and supports zero-copy reads. Only the last sequence of a file is padded; the padding is masked.
- ``doc_ids`` and ``doc_offsets`` hold the ids and offsets of documents starting in the sequence.

The output folder holds the files in ``sequences/`` and a Parquet table of their stream offsets in
``manifest/``. The manifest is written last, and only the files it lists are part of the dataset.

All rows are written, including duplicates. Null ids sort last, and rows with the same id are
ordered by text hash. A null or empty text produces only the end token. Other columns are never
read, and empty input gives an empty manifest. A very long text is encoded whole, with all its ids
in one task's memory, and spans as many sequences as needed.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import files
from tractwise.llm.batches import (
    select_id_and_text,
    rebatch_by_bytes,
    in_chunks,
    list_array,
    lengths_to_offsets,
)
from tractwise.llm.scratch import store
from tractwise.llm.text_encoder import TextEncoder, Vocabulary
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import project

_FILES_PER_TASK = 4


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A file is closed once its documents reach ``file_text_bytes``."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 512
    file_text_bytes: int = 32 << 20


class TokenFile:
    """Random-access reader for one token file. Sequences are returned as zero-copy views."""

    def __init__(self, path: str) -> None:
        self._reader = pa.ipc.open_file(files.open_random_access(path))
        self._batch_sequences = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        n_full_batches = self._reader.num_record_batches - 1
        return (
            n_full_batches * self._batch_sequences
            + self._reader.get_batch(n_full_batches).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of a sequence."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch_index, row_index = divmod(number, self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the file's document ids, their token boundaries, and the unpadded tokens."""
        table = self._reader.read_all()
        sequence_length = table.schema.field("input_ids").type.list_size
        n_tokens = pc.sum(pc.list_flatten(table["attention_mask"])).as_py()
        offsets = table["doc_offsets"].combine_chunks()
        doc_starts = (
            offsets.value_parent_indices().to_numpy() * sequence_length
            + offsets.flatten().to_numpy()
        )
        return (
            table["doc_ids"].combine_chunks().flatten(),
            np.append(doc_starts, n_tokens),
            pc.list_flatten(table["input_ids"]).to_numpy()[:n_tokens],
        )


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, packing: PackingConfig
) -> DataFrame:
    """Tokenize all documents, write them to a new folder, and return the manifest."""
    files.require_new_folder(documents.sparkSession, folder)
    sort_cols = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    hashed_df = project(select_id_and_text(documents), "*", text_hash="xxhash64(text)")
    file_stats_df = (
        hashed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(
                _write_token_batches,
                folder=folder,
                vocabulary=vocabulary,
                packing=packing,
            ),
            "file string, n_documents long, n_sequences long, n_tokens long",
        )
    )
    running_totals_df = with_running_total(
        store(file_stats_df), [], ["file"], "n_tokens"
    )
    manifest_df = project(
        running_totals_df, *file_stats_df.columns, first_token="running - n_tokens"
    )
    return store(manifest_df, f"{folder}/manifest")


def read_token_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers. Audits only
    need the checksum and can pass ``with_ids=False``.
    """
    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return manifest_df.repartition(
        manifest_df.count() // _FILES_PER_TASK + 1
    ).mapInArrow(
        partial(_read_token_batches, folder=folder, with_ids=with_ids),
        f"{schema}, ids array<long>" if with_ids else schema,
    )


def _write_token_batches(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    max_token_id = max(len(vocabulary.token_bytes) - 1, packing.end_id)
    encoder = TextEncoder(
        vocabulary, np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    )
    for file_index, rows in enumerate(
        rebatch_by_bytes(batches, packing.file_text_bytes)
    ):
        encoded = pa.concat_arrays(
            encoder.encode(chunk["text"] for chunk in in_chunks(rows))
        )
        lengths = encoded.value_lengths().to_numpy()
        tokens = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), packing.end_id
        )
        doc_starts = lengths_to_offsets(lengths + 1)[:-1]
        table = _build_sequence_table(
            tokens, rows["doc_id"].combine_chunks(), doc_starts, packing
        )
        # Zero-pad so that file names sort in token stream order.
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.arrow"
        )
        with files.created(f"{folder}/sequences/{file_name}") as stream:
            with pa.ipc.new_file(stream, table.schema) as writer:
                writer.write_table(table, packing.batch_sequences)
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [rows.num_rows],
                "n_sequences": [table.num_rows],
                "n_tokens": [len(tokens)],
            }
        )


def _build_sequence_table(
    tokens: np.ndarray,
    doc_ids: pa.Array,
    doc_starts: np.ndarray,
    packing: PackingConfig,
) -> pa.Table:
    sequence_length = packing.sequence_length
    padding = -len(tokens) % sequence_length
    input_ids = np.pad(tokens, (0, padding), constant_values=packing.end_id)
    attention_mask = np.repeat([True, False], [len(tokens), padding])
    starts_per_sequence = np.bincount(
        doc_starts // sequence_length, minlength=len(input_ids) // sequence_length
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(input_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                attention_mask, sequence_length
            ),
            "doc_ids": list_array(doc_ids, starts_per_sequence),
            "doc_offsets": list_array(
                (doc_starts % sequence_length).astype(np.int32), starts_per_sequence
            ),
        }
    )


def _read_token_batches(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        doc_ids, bounds, tokens = TokenFile(
            f"{folder}/sequences/{entry['file']}"
        ).documents()
        checksums = [
            zlib.crc32(tokens[start:end].astype("<u4"))
            for start, end in pairwise(bounds.tolist())
        ]
        columns = {
            "doc_id": doc_ids,
            "start": entry["first_token"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": checksums,
        }
        if with_ids:
            columns["ids"] = list_array(tokens.astype(np.int64), np.diff(bounds))
        yield pa.record_batch(columns)
