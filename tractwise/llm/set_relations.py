"""Index-level and answer-level skipping for set similarity joins.

Based on Wang, Qin, Lin, Zhang and Chang (2017). Both techniques run inside tasks, on bounded-size
groups assigned by ``jaccard_join``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tractwise.functions.sql import Sql
from tractwise.llm.batches import lengths_to_offsets

_PROBE_BATCH_SIZE = 2_048
_TOKEN_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match if their intersection is at least ``percent`` percent of their union."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"A threshold lies between 1 and 100 percent, not {self.percent}."
            )

    def least_overlap(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (size_a + size_b) // (100 + self.percent))

    def suffices(self, overlap: Sql, size_a: Sql, size_b: Sql) -> Sql:
        """Return a SQL predicate for whether ``overlap`` meets the threshold at these set sizes."""
        return f"{100 + self.percent} * ({overlap}) >= {self.percent} * ({size_a} + {size_b})"

    def spare(self, size: Sql) -> Sql:
        """Return SQL for the maximum number of a set's tokens that a matching set can lack."""
        return f"({size} * {100 - self.percent} div 100)"


class PostingEntries(NamedTuple):
    """Posting list entries as parallel arrays: list id, set size and token position in the set."""

    lists: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray


def probe_index_blocks(
    probes: PostingEntries, index: PostingEntries, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, entry) indices of candidates that pass the length and position filters.

    Each posting list is split into blocks by set size, each sorted by position. A probe visits only
    blocks of a compatible size, and skips the rest of a block once an entry's position leaves too
    few tokens to reach the threshold.
    """
    sort_order = np.lexsort((index.positions, index.sizes, index.lists))
    block_keys, block_starts, entry_blocks = np.unique(
        (index.lists << 32 | index.sizes)[sort_order],
        return_index=True,
        return_inverse=True,
    )
    position_keys = entry_blocks << 32 | index.positions[sort_order]
    for batch_start in range(0, len(probes.lists), _PROBE_BATCH_SIZE):
        list_ids, sizes, positions = (
            column[batch_start : batch_start + _PROBE_BATCH_SIZE] for column in probes
        )
        min_sizes = -(-sizes * threshold.percent // 100)
        max_sizes = (sizes - positions) * (
            100 + threshold.percent
        ) // threshold.percent - sizes
        probe_indices, block_indices = _expand_ranges(
            np.searchsorted(block_keys, list_ids << 32 | min_sizes),
            np.searchsorted(
                block_keys, list_ids << 32 | max_sizes.clip(0, 0xFFFF_FFFF), "right"
            ),
        )
        set_sizes = block_keys[block_indices] & 0xFFFF_FFFF
        max_positions = set_sizes - threshold.least_overlap(
            sizes[probe_indices], set_sizes
        )
        pair_indices, entry_indices = _expand_ranges(
            block_starts[block_indices],
            np.searchsorted(position_keys, (block_indices << 32) + max_positions + 1),
        )
        yield batch_start + probe_indices[pair_indices], sort_order[entry_indices]


def compute_incremental_overlaps(
    leader: np.ndarray,
    followers: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute the follower-by-candidate overlap matrix incrementally from the leader's overlaps.

    Only the leader is compared with full sets. A follower's overlap with a candidate is the
    leader's overlap, minus the leader tokens the follower lacks, plus the number of tokens common
    to both sets' symmetric differences with the leader.
    """
    candidate_overlaps, candidate_diffs = _diff_against_leader(leader, candidates)
    follower_overlaps, follower_diffs = (
        (candidate_overlaps, candidate_diffs)
        if followers is candidates
        else _diff_against_leader(leader, followers)
    )
    return (
        candidate_overlaps
        - (len(leader) - follower_overlaps)[:, None]
        + _compute_intersection_sizes(follower_diffs, candidate_diffs)
    )


def find_spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of a bipartite adjacency matrix."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = np.ones(adjacency.shape[1], bool)
    for root in np.flatnonzero(unvisited_rows):
        rows = np.array([root] if unvisited_rows[root] else [], int)
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            if not len(columns):
                break
            unvisited_columns[columns] = False
            yield from zip(
                rows[adjacency[np.ix_(rows, columns)].argmax(axis=0)], columns
            )
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
            yield from zip(
                rows, columns[adjacency[np.ix_(rows, columns)].argmax(axis=1)]
            )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def _diff_against_leader(
    leader: np.ndarray, sets: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each set's overlap size and symmetric difference with the leader."""
    diffs = [np.setxor1d(leader, tokens, assume_unique=True) for tokens in sets]
    doubled_overlaps = [
        len(leader) + len(tokens) - len(diff) for tokens, diff in zip(sets, diffs)
    ]
    return np.array(doubled_overlaps) // 2, diffs


def _compute_intersection_sizes(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two sequences of sets."""
    sides = [
        (
            np.concatenate(sets),
            np.repeat(np.arange(len(sets)), list(map(len, sets))),
            len(sets),
        )
        for sets in (left_sets, right_sets)
    ]
    shared_tokens = np.intersect1d(sides[0][0], sides[1][0])
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for batch_start in range(0, len(shared_tokens), _TOKEN_BATCH_SIZE):
        token_batch = shared_tokens[batch_start : batch_start + _TOKEN_BATCH_SIZE]
        left, right = (_build_incidence_matrix(token_batch, *side) for side in sides)
        counts += (left @ right.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    vocabulary: np.ndarray, tokens: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    column_indices = np.searchsorted(vocabulary, tokens) % len(vocabulary)
    in_vocabulary = vocabulary[column_indices] == tokens
    matrix = np.zeros((num_sets, len(vocabulary)), np.float32)
    matrix[set_indices[in_vocabulary], column_indices[in_vocabulary]] = 1
    return matrix
