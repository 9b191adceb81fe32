"""Encode documents to SentencePiece ids and decode them again, without a shuffle.

Each task normalizes a block of texts, splits them into words, and segments each distinct word once
with a ``PieceLattice``. The SentencePiece library is used only for normalization.

Each input row produces one output row regardless of its id, and other columns are never read. Null
and empty texts encode to no ids. Null and empty lists decode to the empty string, and
out-of-vocabulary ids decode as the unknown piece. An empty table gives an empty result. A very
long text is encoded whole, with all its words and ids in one task's memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tractwise.llm.batches import (
    encode_by_words,
    select_id_and_text,
    rebatch_by_bytes,
    in_chunks,
    list_array,
)
from tractwise.llm.piece_lattice import PieceLattice
from tractwise.llm.piece_model import SPACE_MARKER, PieceModel

_BLOCK_BYTES = 32 << 20
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_DECODE_BATCH_ROWS = 512
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece_ids": pa.list_(pa.int32()), "round_trips": pa.bool_()}
)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row, returning its ``doc_id``, ``piece_ids`` and a ``round_trips`` flag.

    Decoding does not reproduce a text that is changed by normalization, has a character the model
    cannot encode, or contains the space marker U+2581 itself, which decodes to a space.
    """
    schema = from_arrow_schema(_ENCODED_SCHEMA)
    return select_id_and_text(documents).mapInArrow(
        partial(_encode_batches, model=model), schema
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning its ``doc_id`` and ``text``."""
    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(piece_ids, array()) AS piece_ids"
    )
    return rows.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, text string"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model.definition).normalize
    lattice = PieceLattice(model)
    surfaces = pa.array(model.surfaces)
    safe_splits = _build_safe_split_table(model)

    def normalize_texts(texts: pa.Array) -> pa.Array:
        """Normalize texts and replace each space marker with a single-byte space."""
        return pa.array(
            [normalize(text).replace(SPACE_MARKER, " ") for text in texts.to_pylist()]
        )

    def segment_words(distinct_words: pa.Array) -> pa.ListArray:
        marked_words = pc.replace_substring(
            distinct_words, " ", SPACE_MARKER
        ).to_pylist()
        packed_ids = list(map(lattice.segment(marked_words).get, marked_words))
        return list_array(
            np.frombuffer(b"".join(packed_ids), "<i4"),
            [len(ids) // 4 for ids in packed_ids],
        )

    for chunks in map(in_chunks, rebatch_by_bytes(batches, _BLOCK_BYTES)):
        encoded = encode_by_words(
            (normalize_texts(chunk["text"]) for chunk in chunks),
            safe_splits,
            segment_words,
        )
        for chunk, ids in zip(chunks, encoded):
            ids = (
                ids
                if model.byte_ids
                else _merge_consecutive_unknowns(ids, model.unknown_id)
            )
            round_trips = [
                decoded == original
                for decoded, original in zip(
                    _decode_piece_ids(ids, surfaces, model), chunk["text"].to_pylist()
                )
            ]
            yield pa.record_batch([chunk["doc_id"], ids, round_trips], _ENCODED_SCHEMA)


def _build_safe_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can safely be split.

    A split is safe at a character boundary whose two bytes are not adjacent in any piece.
    """
    is_safe = np.ones((256, 256), bool)
    is_safe[:, _CONTINUATION_BYTES] = False
    surfaces = (model.surfaces[piece_id] for piece_id, _ in model.pieces.values())
    for byte_pair in {pair for surface in surfaces for pair in pairwise(surface)}:
        is_safe[byte_pair] = False
    return is_safe


def _merge_consecutive_unknowns(
    id_lists: pa.ListArray, unknown_id: int
) -> pa.ListArray:
    """Collapse each run of unknown ids within a row into a single unknown id."""
    ids = id_lists.flatten().to_numpy()
    row_indices = id_lists.value_parent_indices().to_numpy()
    keep_mask = (
        (ids != unknown_id)
        | (np.diff(ids, prepend=-1) != 0)
        | (np.diff(row_indices, prepend=-1) != 0)
    )
    return list_array(
        ids[keep_mask], np.bincount(row_indices[keep_mask], minlength=len(id_lists))
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    surfaces = pa.array(model.surfaces)
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            rows = batch.slice(start, _DECODE_BATCH_ROWS)
            texts = _decode_piece_ids(rows["piece_ids"], surfaces, model)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": pa.array(texts, pa.string())}
            )


def _decode_piece_ids(
    id_lists: pa.ListArray, surfaces: pa.Array, model: PieceModel
) -> list[str]:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
    pieces = list_array(surfaces.take(ids), id_lists.value_lengths().to_numpy())
    rows = zip(
        pc.binary_join(pieces, b"").to_pylist(), pairwise(pieces.offsets.to_pylist())
    )
    return [
        text[model.added_spaces(ids[start:end]) :].decode(errors="replace")
        for text, (start, end) in rows
    ]
