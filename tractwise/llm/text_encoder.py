"""Encode text to token ids with the ``tokenizers`` library, tokenizing only distinct words.

A byte-level tokenizer never merges across the start of a whitespace run, or from a letter into
punctuation. Texts are split at those boundaries, each distinct word is encoded once, and the ids
are reassembled per text.
"""

import json
import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tractwise.llm.batches import encode_by_words, list_array, lengths_to_offsets

_WORDS_PER_CALL = 256

# Words that start with Unicode whitespace and end without it keep their boundaries when concatenated.
_WHITESPACE_CLASS = r"\t-\r\x{85}\pZ"
_NO_EDGE_WHITESPACE_PATTERN = f"(?s)^[{_WHITESPACE_CLASS}].*[^{_WHITESPACE_CLASS}]$"


def _build_safe_split_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split. Added tokens are never split."""
    whitespace_last_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[whitespace_last_bytes] = False
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for encoded_token in map(str.encode, added_tokens):
        can_split[list(encoded_token[:-1]), list(encoded_token[1:])] = False
    return can_split


def _is_context_independent(added_token: dict) -> bool:
    """Return whether an added token matches regardless of context and cannot span two words."""
    depends_on_context = any(
        added_token.get(name) for name in ("single_word", "lstrip", "rstrip")
    )
    return not depends_on_context and all(
        "!" <= character <= "~" for character in added_token["content"]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and whether it can encode words independently.

    ``token_bytes`` is indexed by token id. For a byte-level tokenizer, it holds the byte lengths.
    """

    definition: str
    token_bytes: np.ndarray
    word_by_word: bool

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a ``tokenizer.json`` file."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        incompatible_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "dropout",
        )
        word_by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(model.get(name) for name in incompatible_options)
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(map(_is_context_independent, config.get("added_tokens", [])))
        )
        token_to_id = Tokenizer.from_str(definition).get_vocab()
        token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        return cls(definition, token_bytes, word_by_word)


class TextEncoder:
    """Encodes whole texts without adding special tokens. Those already in a text get their ids."""

    def __init__(self, vocabulary: Vocabulary, id_dtype: np.dtype) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = vocabulary
        self._id_type = id_dtype

    def encode(self, chunks: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each array of texts."""
        if self._vocabulary.word_by_word:
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            return encode_by_words(
                chunks, _build_safe_split_table(added_tokens), self._encode_distinct
            )
        return map(self._encode_each, chunks)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those safe to concatenate and splitting their ids by byte length."""
        is_batchable = pc.match_substring_regex(
            words, _NO_EDGE_WHITESPACE_PATTERN
        ).to_numpy(zero_copy_only=False)
        batchable_words = words.filter(is_batchable)
        batch_sizes = np.diff(
            np.append(
                np.arange(0, len(batchable_words), _WORDS_PER_CALL),
                len(batchable_words),
            )
        )
        ids = (
            self._encode_each(
                pc.binary_join(list_array(batchable_words, batch_sizes), "")
            )
            .flatten()
            .to_numpy()
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._vocabulary.token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(batchable_words).to_numpy()),
        )
        encoded_parts = [
            list_array(ids, np.diff(word_offsets)),
            self._encode_each(words.filter(~is_batchable)),
        ]
        positions = np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(batchable_words) + np.cumsum(~is_batchable),
        )
        return pa.concat_arrays(encoded_parts).take(positions - 1)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [np.empty(0, self._id_type)]
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, self._id_type))
        return list_array(np.concatenate(id_arrays), list(map(len, id_arrays[1:])))
