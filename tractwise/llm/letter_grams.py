"""Find word pairs at edit distance 1 within blocks by multiplying letter-count matrices.

An insertion or deletion changes one letter count by one, and a substitution changes two, so the
count vectors of such words have a squared distance of at most two. That distance is
``|a|^2 + |b|^2 - 2 a.b``, which one matrix product computes for a whole batch of words.
"""

from collections.abc import Iterator

import numpy as np

_STRIP_WORDS = 128
# Letters beyond this limit share columns. Collisions can only reduce a distance.
_MAX_LETTERS = 96


def find_one_edit_pairs(
    words: list[str], block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of word pairs in a block that differ by one insertion, deletion or substitution.

    ``block_ids`` holds each word's block and must be sorted. Words should be of similar length.
    """
    lengths = np.array(list(map(len, words)))
    forward_codes, reversed_codes = _code_point_matrices(words, lengths)
    left, right = _distance_factors(forward_codes, lengths)
    for start in range(0, len(words), _STRIP_WORDS):
        stop = min(start + _STRIP_WORDS, len(words))
        block_end = np.searchsorted(block_ids, block_ids[stop - 1], "right")
        distances = left[start:stop] @ right[start:block_end].T
        a, b = np.divmod(np.flatnonzero(distances <= 2), block_end - start)
        a, b = a[a < b] + start, b[a < b] + start
        same_block = block_ids[a] == block_ids[b]
        a, b = a[same_block], b[same_block]
        common_affix_lengths = _common_prefix_lengths(
            forward_codes[a], forward_codes[b]
        ) + _common_prefix_lengths(reversed_codes[a], reversed_codes[b])
        is_one_edit = common_affix_lengths >= np.maximum(lengths[a], lengths[b]) - 1
        is_one_edit &= np.abs(lengths[a] - lengths[b]) <= 1
        yield a[is_one_edit], b[is_one_edit]


def _code_point_matrices(words: list[str], lengths: np.ndarray) -> list[np.ndarray]:
    """Return forward and reversed code points, one row per word, padded with at least one -1."""
    char_mask = np.arange(lengths.max() + 1) < lengths[:, None]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    forward_codes, reversed_codes = np.full((2, *char_mask.shape), -1, np.int32)
    forward_codes[char_mask] = codes
    reversed_codes[::-1][char_mask[::-1]] = codes[::-1]
    return [forward_codes, reversed_codes]


def _distance_factors(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two augmented letter-count matrices whose row dot products are squared distances."""
    letter_ids = np.unique(codes[codes >= 0], return_inverse=True)[1] % _MAX_LETTERS
    n_letters = letter_ids.max(initial=0) + 1
    flat_indices = np.repeat(np.arange(len(codes)), lengths) * n_letters + letter_ids
    counts = (
        np.bincount(flat_indices, minlength=len(codes) * n_letters)
        .reshape(-1, n_letters)
        .astype(float)
    )
    squared_norms = (counts**2).sum(axis=1)
    ones = np.ones(len(codes))
    return np.column_stack([-2 * counts, squared_norms, ones]), np.column_stack(
        [counts, ones, squared_norms]
    )


def _common_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of words. The words in a pair must differ."""
    return (a != b).argmax(axis=1)
