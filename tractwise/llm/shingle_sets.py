"""Compute each text's set of word shingles as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tractwise.llm.batches import lengths_to_offsets
from tractwise.llm.word_runs import make_word_byte_predicate, split_lowercase_words

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


def compute_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, deduplicated shingle hashes, after lowercasing A-Z.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words, word_counts = split_lowercase_words(
        texts, make_word_byte_predicate(_WHITE_SPACE)
    )
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    text_offsets = lengths_to_offsets(word_counts)
    remaining_words = np.repeat(text_offsets[1:], word_counts) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes
    for shift in range(1, shingle_size):
        extended = (shingles ^ shingles >> 32) * _HASH_MULTIPLIER + np.roll(
            word_hashes, -shift
        )
        shingles = np.where(remaining_words > shift, extended, shingles)
    shingles = shingles.view(np.int64)
    for start, num_words in zip(text_offsets.tolist(), word_counts.tolist()):
        sorted_shingles = np.sort(
            shingles[
                start : start + min(num_words, max(num_words - shingle_size + 1, 1))
            ]
        )
        yield np.append(
            sorted_shingles[:1],
            sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
        )
