"""Test piece IDs and decoded text against the SentencePiece library."""

import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, sort_rows
from tests.support import make_df
from tractwise.llm.files import tokenizer_file
from tractwise.llm.jobs import PIECE_MODEL_FILE
from tractwise.llm.piece_lattice import PieceLattice
from tractwise.llm.piece_model import PieceModel
from tractwise.llm.sentence_pieces import decode_documents, encode_documents


def make_random_rows() -> list[tuple]:
    rng = random.Random(9)
    fragments = [
        *"abtheing  \n\r\t;é梦😀▁0",
        "<s>",
        " " * 19,
        "aaaa",
        "tion",
        "\U00020000",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 40)))) for n in range(400)
    ]
    return rows + [(400, "ab" * 20_000), *EDGE_CASE_ROWS]


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.fixture(params=["bpe", "unigram"])
def model_path(request, tmp_path):
    """Return the path to the public BPE model or a synthetic unigram model without byte fallback."""
    if request.param == "bpe":
        return tokenizer_file(PIECE_MODEL_FILE)
    rng = random.Random(10)
    vocabulary = "▁ a b t h e i n ▁a ▁t ▁th ▁the th he in ing ab ba aba tion ea".split()
    entries = [field(1, b"<unk>") + b"\x18\x02"] + [
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", -rng.randint(64, 640) / 64)
        for piece in vocabulary
    ]
    path = tmp_path / "unigram.model"
    settings = field(2, b"\x18\x01") + field(3, field(1, b"identity"))
    path.write_bytes(b"".join(field(1, entry) for entry in entries) + settings)
    return path


def test_encoding_and_decoding_match_sentencepiece(spark, model_path):
    model = PieceModel.load(model_path)
    processor = SentencePieceProcessor(str(model_path))
    rows = [
        (doc_id, text or "", processor.encode(text or ""))
        for doc_id, text in make_random_rows()
    ]
    encoded_df = encode_documents(documents(spark, make_random_rows()), model)
    assert sort_rows(encoded_df) == sort_rows(
        (doc_id, ids, processor.decode(ids) == text) for doc_id, text, ids in rows
    )
    assert sort_rows(decode_documents(encoded_df, model)) == sort_rows(
        (doc_id, processor.decode(ids)) for doc_id, _, ids in rows
    )


def test_scores_each_prefix_once():
    model = PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))
    words = {f"▁{word}" for word in random_text(1, 500).split()}
    lattice = PieceLattice(model)
    segmentations = lattice.segment(words)
    assert lattice.nodes_visited == len(
        {w[:end] for w in words for end in range(1, len(w) + 1)}
    )
    processor = SentencePieceProcessor(model_proto=model.definition)
    for word in words:
        assert np.frombuffer(segmentations[word], "<i4").tolist() == processor.encode(
            word[1:]
        )


def test_handles_edge_case_ids_and_empty_input(spark):
    model = PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))
    invalid_utf8_id = model.byte_ids[0xFF]
    rows = [
        (1, None),
        (2, [1, model.pieces["▁a"][0], 2]),
        (3, [-1, None, 10**6]),
        (4, [invalid_utf8_id]),
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id int, piece_ids array<int>", rows), model
    )
    assert sort_rows(decoded_df) == [(1, ""), (2, "a"), (3, " ⁇ " * 3), (4, "�")]
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()
