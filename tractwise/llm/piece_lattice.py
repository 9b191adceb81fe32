"""Batched Viterbi segmentation that reuses work across words with a common prefix.

Iterating over sorted words is a depth-first traversal of their trie. The best segmentation of a
prefix does not depend on what follows it, so the forward scores along the current path are kept,
and each word only scores the nodes past its common prefix with the previous word.

For a unigram model, the result is the path with the highest total score. A BPE model's scores are
merge priorities, so maximizing their sum does not reproduce BPE. However, a piece sequence is the
BPE result if and only if every adjacent pair re-encodes to the same two pieces, so the lattice
allows only those transitions for BPE. In both cases the ids match the SentencePiece library's.
"""

import struct
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

from tractwise.llm.piece_model import PieceModel

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 18

# A piece that ends at a node: (length, text, score, packed ids).
_Edge = tuple[int, str, float, bytes]


class PieceLattice:
    """A per-task word segmenter. ``nodes_visited`` counts the trie nodes scored so far."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._prefixes = {
            piece[:end] for piece in model.pieces for end in range(len(piece) + 1)
        }
        self._unknown_score = (
            min(score for _, score in model.pieces.values()) - _UNKNOWN_PENALTY
        )
        self._step = lru_cache(_MAX_CACHED_STEPS)(self._edges_after)
        self._may_follow = lru_cache(_MAX_CACHED_STEPS)(self._stay_apart)
        self.nodes_visited = 0

    def segment(self, words: Iterable[str]) -> dict[str, bytes]:
        """Map each word (with space markers) to its piece ids, packed as little-endian int32."""
        step = self._step
        may_follow = self._may_follow
        is_bpe = self._model.merges_pairs
        # Per node: (longest suffix that is a piece prefix, forward score, last piece, its ids).
        path = [("", 0.0, "", b"")]
        ids_by_word, previous_word = {}, ""
        for word in sorted(words):
            prefix_length = _common_prefix_length(previous_word, word)
            del path[prefix_length + 1 :]
            for character in word[prefix_length:]:
                active_suffix, edges = step(path[-1][0], character)
                best_node = None
                for length, piece, score, ids in edges:
                    _, forward_score, last_piece, _ = path[-length]
                    if not is_bpe:
                        if best_node is None or forward_score + score > best_node[1]:
                            best_node = active_suffix, forward_score + score, piece, ids
                    elif may_follow(last_piece, piece):
                        best_node = active_suffix, forward_score + score, piece, ids
                        break
                path.append(best_node)
            self.nodes_visited += len(word) - prefix_length
            ids_by_word[word], previous_word = _backtrack_path(path), word
        return ids_by_word

    def _edges_after(
        self, active_suffix: str, character: str
    ) -> tuple[str, tuple[_Edge, ...]]:
        """Return the next active suffix and the pieces ending at ``character``, longest first."""
        pieces = self._model.pieces
        text = active_suffix + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = [
            (len(suffix), suffix, pieces[suffix][1], _pack_ids([pieces[suffix][0]]))
            for suffix in suffixes
            if suffix in pieces
        ]
        if character not in pieces:
            edges.append((1, character, self._unknown_score, self._fallback(character)))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), tuple(
            edges
        )

    def _fallback(self, character: str) -> bytes:
        if self._model.byte_ids:
            return _pack_ids(
                [self._model.byte_ids[byte] for byte in character.encode()]
            )
        return _pack_ids([self._model.unknown_id])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields the same two pieces."""
        pieces = self._model.pieces
        symbols = list(left + right)
        while merges := [
            (-pieces[a + b][1], position)
            for position, (a, b) in enumerate(pairwise(symbols))
            if a + b in pieces
        ]:
            _, position = min(merges)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _common_prefix_length(a: str, b: str) -> int:
    length = 0
    for x, y in zip(a, b):
        if x != y:
            break
        length += 1
    return length


def _backtrack_path(path: list[tuple]) -> bytes:
    packed_ids, position = [], len(path) - 1
    while position:
        _, _, piece, ids = path[position]
        packed_ids.append(ids)
        position -= len(piece)
    return b"".join(reversed(packed_ids))
