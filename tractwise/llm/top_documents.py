"""Top-k retrieval for one query on one shard, using hybrid evaluation (Fontoura et al., 2011).

Short posting lists are summed term-at-a-time into accumulators. These then act as one more posting
list, with an exact upper bound, in a document-at-a-time MaxScore pass over the long lists. The
accumulators also give that pass a high initial threshold, so it skips most long lists and only
looks up documents that could still enter the top k.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

_EXHAUSTED = 1 << 62


@dataclass
class PostingList:
    """Ascending ids of the documents containing a term, and the term's impact score for each."""

    docs: np.ndarray
    impacts: np.ndarray

    @cached_property
    def stepwise(self) -> tuple[list[int], list[int], int]:
        """Return docs and impacts as lists, for faster element access, and the maximum impact."""
        return (
            [*self.docs.tolist(), _EXHAUSTED],
            self.impacts.tolist(),
            int(self.impacts.max()),
        )


class _PostingCursor:
    """Cursor over a posting list, with impacts weighted by ``repeats`` and upper bound ``bound``."""

    def __init__(self, postings: PostingList, repeats: int) -> None:
        self._docs, self._impacts, max_impact = postings.stepwise
        self._repeats, self._place = repeats, 0
        self.bound, self.doc = max_impact * repeats, self._docs[0]

    def take(self, doc: int) -> int:
        """Advance past ``doc`` and return this list's contribution to its score."""
        if self.doc > doc:
            return 0
        position = bisect_left(self._docs, doc, self._place)
        found = self._docs[position] == doc
        self._place = position + found
        self.doc = self._docs[self._place]
        return self._impacts[position] * self._repeats if found else 0


def find_top_k_documents(
    terms: Sequence[tuple[PostingList, int]], k: int, max_short_list_length: int
) -> list[tuple[int, int]]:
    """Return ``(document, score)`` for the top ``k`` positive scores. Ties go to the lowest id.

    ``terms`` holds each term's posting list and its frequency in the query.
    """
    short_terms = [term for term in terms if len(term[0].docs) <= max_short_list_length]
    cursors = [
        _PostingCursor(*term)
        for term in terms
        if len(term[0].docs) > max_short_list_length
    ]
    threshold = 0
    if short_terms:
        accumulators = _merge_postings(short_terms)
        cursors.append(_PostingCursor(accumulators, 1))
        if len(accumulators.docs) >= k:
            threshold = max(int(np.partition(accumulators.impacts, -k)[-k]) - 1, 0)
    return _run_max_score(
        sorted(cursors, key=lambda cursor: cursor.bound), k, threshold
    )


def _merge_postings(terms: Sequence[tuple[PostingList, int]]) -> PostingList:
    docs = np.unique(np.concatenate([postings.docs for postings, _ in terms]))
    scores = np.zeros(len(docs), np.int64)
    for postings, repeats in terms:
        scores[np.searchsorted(docs, postings.docs)] += postings.impacts * repeats
    return PostingList(docs, scores)


def _run_max_score(
    cursors: list[_PostingCursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Run MaxScore. Lists whose combined bound cannot exceed the threshold are lookup-only."""
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap: list[tuple[int, int]] = []
    while essential := cursors[
        (n_non_essential := bisect_left(cumulative_bounds, threshold + 1)) :
    ]:
        doc = min([cursor.doc for cursor in essential])
        if doc == _EXHAUSTED:
            break
        score = sum([cursor.take(doc) for cursor in essential])
        while (
            n_non_essential
            and score + cumulative_bounds[n_non_essential - 1] > threshold
        ):
            n_non_essential -= 1
            score += cursors[n_non_essential].take(doc)
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc)
            )
            if len(heap) == k:
                threshold = heap[0][0]
    return [(-doc, score) for score, doc in sorted(heap, reverse=True)]
