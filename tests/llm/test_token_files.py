"""Round-trip tests for token files, checked against tokenizing each full text directly."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text
from tests.support import settings
from tractwise.llm import files
from tractwise.llm.jobs import BYTE_VOCABULARY_FILE
from tractwise.llm.text_encoder import TextEncoder, Vocabulary
from tractwise.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_documents,
    write_token_files,
)

ROWS = [(n * 7 % 101, random_text(n, n % 40)) for n in range(100)] + EDGE_CASE_ROWS
SMALL_PACKING = PackingConfig(
    end_id=2, sequence_length=16, batch_sequences=4, file_text_bytes=900
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(files.tokenizer_file(BYTE_VOCABULARY_FILE))


def reference_token_ids(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory) -> tuple[str, list]:
    """Write many small token files and return their folder and the manifest sorted by token offset."""
    folder = str(tmp_path_factory.mktemp("tokens") / "out")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            documents(spark, ROWS), folder, vocabulary, SMALL_PACKING
        )
    return folder, manifest.orderBy("first_token").collect()


@pytest.fixture(scope="module")
def stream(vocabulary) -> list[tuple]:
    """Return the expected document ID and token IDs for each row, in file order."""

    def sort_key(row: tuple) -> tuple:
        text_hash = int.from_bytes(
            xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, text_hash

    rows = sorted(ROWS, key=sort_key)
    encoded = reference_token_ids(vocabulary, [text or "" for _, text in rows])
    return [(doc_id, [*ids, 2]) for (doc_id, _), ids in zip(rows, encoded)]


def test_documents_round_trip_in_order(spark, written, stream):
    expected, start = [], 0
    for doc_id, ids in stream:
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    actual = read_token_documents(spark, written[0]).orderBy("start").collect()
    assert list(map(tuple, actual)) == expected


def test_random_access_to_sequences_is_zero_copy(written, stream):
    folder, manifest = written
    tokens = [token for _, ids in stream for token in ids]
    assert len(manifest) > 10 and sum(entry.n_tokens for entry in manifest) == len(
        tokens
    )
    for entry in manifest:
        file = TokenFile(f"{folder}/sequences/{entry.file}")
        assert len(file) == entry.n_sequences
        for index in {len(file) - 1, 0, len(file) // 2}:
            allocated = pa.total_allocated_bytes()
            ids, mask = file[index]
            assert pa.total_allocated_bytes() <= allocated and not ids.flags.owndata
            unpadded_len = min(16, entry.n_tokens - 16 * index)
            assert mask.to_pylist() == [True] * unpadded_len + [False] * (
                16 - unpadded_len
            )
            assert (
                ids[:unpadded_len].tolist()
                == tokens[entry.first_token + 16 * index :][:unpadded_len]
            )
        with pytest.raises(IndexError):
            file[len(file)]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(files.tokenizer_file(name))
    rng = random.Random(11)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "᠎",
        "﻿",
    ]
    parts = [*whitespace, *" " * 20, *"ab!1é😀" * 5, "'s", "'", "ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5_000)]
    chunks = [pa.array(texts).slice(0, 9), pa.array(texts).slice(9), pa.array([""])]
    encoded = pa.concat_arrays(TextEncoder(vocabulary, np.dtype("<u4")).encode(chunks))
    assert vocabulary.word_by_word == (name == BYTE_VOCABULARY_FILE)
    assert encoded.to_pylist() == reference_token_ids(vocabulary, [*texts, ""])


def test_handles_empty_input_and_rejects_existing_folder(spark, vocabulary, tmp_path):
    folder = str(tmp_path / "out")
    write_token_files(documents(spark, []), folder, vocabulary, SMALL_PACKING)
    assert read_token_documents(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), folder, vocabulary, SMALL_PACKING)


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(ConnectionError), files.created(f"file:{tmp_path}/a") as stream:
        stream.write(b"half")
        raise ConnectionError
    with files.created(f"file:{tmp_path}/a") as stream:
        stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_special_token_encoding_matches_reference_tokenizer(vocabulary):
    eos = "<|endoftext|>"
    texts = [
        eos,
        f"{eos}a",
        f"a {eos} b",
        f"a{eos}b.",
        f"a  {eos}{eos}\n",
        f"it{eos}'s",
        eos[:-1],
    ]
    (actual,) = TextEncoder(vocabulary, np.dtype("<u2")).encode([pa.array(texts)])
    assert actual.to_pylist() == reference_token_ids(vocabulary, texts)
    assert actual[2].as_py() == [64, 220, 50256, 275]
