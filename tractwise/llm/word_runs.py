"""Tokenize Arrow string arrays into words by scanning their UTF-8 bytes, without a regex."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractwise.llm.batches import lengths_to_offsets

BytePredicate = Callable[[np.ndarray], np.ndarray]
"""Maps bytes to a boolean mask of word bytes. All bytes of a character must get the same value."""


def make_word_byte_predicate(separators: str) -> BytePredicate:
    """Return a predicate that matches every byte except the given ASCII separators."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators.encode("ascii"))] = False
    return is_word_byte.take


def latin_letters(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that encode a-z or U+00C0 to U+00FF (UTF-8 lead byte 0xC3)."""
    is_letter = (codes >= ord("a")) & (codes <= ord("z")) | (codes == 0xC3)
    is_letter[1:] |= codes[:-1] == 0xC3
    return is_letter


def split_lowercase_words(
    texts: pa.ChunkedArray, is_word_byte: BytePredicate
) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts in order, and the word count per text."""
    texts = pc.ascii_lower(texts.combine_chunks())
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    codes = np.frombuffer(texts.buffers()[2] or b"", np.uint8, text_offsets[-1])
    word_mask = is_word_byte(codes)
    continues_word = np.zeros(len(codes) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    word_offsets = lengths_to_offsets(ends - starts + 1).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (word_offsets, codes[word_mask]))
    )
    return words, np.diff(np.searchsorted(starts, text_offsets))
