"""Cluster sets by a Jaccard threshold without enumerating all pairs in a dense cluster.

Uses prefix filtering: with tokens ranked rarest first, two matching sets must share one of their
first few tokens. Prefixes go into an inverted index whose posting lists are split into blocks by
set size. The join then runs in two steps.

1. Each set checks only the first entry of each block and picks the best one as its leader.
   A leader's followers are split into buckets of bounded size (the ``crew`` column), whose
   overlaps are computed incrementally from the leader's.
2. Posting lists that still span several components are scanned with block skipping, using one
   entry for a whole bucket. The resulting candidate bucket pairs are verified in the same way, so
   no match is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.llm.components import connected_components
from tractwise.llm.joins import salted_join
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.llm.set_relations import (
    PostingEntries,
    JaccardThreshold,
    compute_incremental_overlaps,
    probe_index_blocks,
    find_spanning_edges,
)
from tractwise.operators.relational import aggregate, skew_safe_join, project

_CREW_SETS = 512
_BUCKET_TOKENS = 1 << 20
_TILE_ENTRIES = 1_024
_TASK_ENTRIES = 200_000
_PAIR_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def cluster_similar_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the ``root``, the smallest ``node`` in its component, for every non-root set.

    ``sets`` must be a materialized DataFrame of distinct sets with the columns ``node``,
    ``tokens`` (sorted) and ``size``.
    """
    postings = store(_prefixes(sets, threshold))
    buckets = store(_assign_buckets(_assign_leaders(postings, threshold)))
    self_pairs = project(buckets.where("node != leader"), a="crew", b="crew").distinct()
    groups = connected_components(
        _verify_candidate_pairs(self_pairs, buckets, sets, threshold)
    )
    candidate_pairs = _find_candidate_bucket_pairs(postings, buckets, groups, threshold)
    known_edges = project(groups, a="node", b="root")
    return connected_components(
        known_edges.union(
            _verify_candidate_pairs(candidate_pairs, buckets, sets, threshold)
        )
    )


def _prefixes(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each shared prefix token with its 0-based ``position`` and frequency (``copies``)."""
    tokens = project(sets, "node", "size", token="explode(tokens)")
    shared_tokens = store(
        aggregate(tokens, ["token"], copies="count(*)").where("copies > 1")
    )
    reverse_rank = "row_number() OVER (PARTITION BY node ORDER BY copies DESC, token)"
    ranked = project(
        salted_join(tokens, shared_tokens, ["token"], spread_by="node"),
        *("token", "node", "size", "copies"),
        position=f"size - {reverse_rank}",
    )
    return ranked.where(f"position <= {threshold.spare('size')}")


def _assign_leaders(postings: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pick each set's ``leader`` from itself and the first entries of blocks that it could match.

    The one with the lowest token position is chosen. Among edited copies, that is the original.
    """
    block_heads = aggregate(
        postings, ["token", "size", "copies"], head="min(struct(position, node))"
    )
    block_heads = store(
        project(block_heads, "token", "copies", "head", head_size="size")
    )
    can_match = threshold.suffices(
        "least(size - position, head_size - head.position)", "size", "head_size"
    )
    return aggregate(
        salted_join(postings.drop("copies"), block_heads, ["token"], spread_by="node"),
        ["node", "size"],
        leader=f"min(IF({can_match}, head, struct(position, node))).node",
    )


def _assign_buckets(followers: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``leader`` and ``crew``, the smallest node in its bucket."""
    followers = store(followers)
    num_buckets = (
        f"ceil(greatest(count(*) / {_CREW_SETS}, sum(size) / {_BUCKET_TOKENS}))"
    )
    leader_stats = store(
        aggregate(followers, ["leader"], copies="count(*)", parts=num_buckets)
    )
    return project(
        salted_join(followers, leader_stats, ["leader"], spread_by="node"),
        "node",
        "leader",
        crew="min(node) OVER (PARTITION BY leader, pmod(xxhash64(node), parts))",
    )


def _find_candidate_bucket_pairs(
    postings: DataFrame,
    buckets: DataFrame,
    groups: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the bucket pairs ``a < b`` that could contain a match between different components.

    Long posting lists are split into tiles. Each tile is probed by all entries outside the list's
    largest component.
    """
    node_roots = project(
        buckets.join(groups, "node", "left"), "node", "crew", root="nvl(root, node)"
    )
    postings_with_roots = postings.join(node_roots, "node")
    entries = store(
        aggregate(
            postings_with_roots,
            ["token", "size", "crew", "root"],
            position="min(position)",
        )
    )
    component_stats = aggregate(
        entries,
        ["token", "root"],
        share="count(*)",
        first="min(crew)",
        last="max(crew)",
    )
    list_stats = aggregate(
        component_stats,
        ["token"],
        copies="sum(share)",
        largest="max(struct(share, root)).root",
        is_mixed="count(*) > 1 AND min(first) < max(last)",
    )
    mixed_lists = store(list_stats.where("is_mixed").drop("is_mixed"))
    bucket_entries = store(
        aggregate(
            salted_join(entries, mixed_lists, ["token"], spread_by="crew"),
            ["token", "size", "crew", "root != largest AS probes"],
            position="min(position)",
            root="IF(min(root) = max(root), min(root), -1)",
        )
    )
    list_lengths, metrics = store_with_metrics(
        aggregate(
            bucket_entries, ["token"], copies="count(*)", probing="count_if(probes)"
        ),
        dealt=f"nvl(sum(copies + probing * ceil(copies / {_TILE_ENTRIES})), 0)",
    )
    with_lengths = salted_join(
        bucket_entries, list_lengths, ["token"], spread_by="crew"
    )
    entry_columns = ("token", "size", "position", "crew", "root")
    num_tiles = f"ceil(copies / {_TILE_ENTRIES})"
    index = project(
        with_lengths,
        *entry_columns,
        probes="false",
        tile=f"pmod(xxhash64(crew, size), {num_tiles})",
    )
    probes = project(
        with_lengths.where("probes"),
        *entry_columns,
        "probes",
        tile=f"explode(sequence(0L, {num_tiles} - 1))",
    )
    task_id = f"pmod(xxhash64(token, tile), {metrics['dealt'] // _TASK_ENTRIES + 1})"
    tasks = project(index.union(probes), "*", task=task_id).groupBy("task")
    candidate_pairs = tasks.applyInArrow(
        lambda rows: _scan_tiles(rows, threshold), from_arrow_schema(_PAIR_SCHEMA)
    )
    return candidate_pairs.distinct()


def _scan_tiles(rows: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Find candidate bucket pairs in the tiles. Entries with a negative root span several components."""
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    token_ids = np.unique(columns["token"], return_inverse=True)[1]
    list_ids = np.unique(token_ids << 32 | columns["tile"], return_inverse=True)[1]
    side_rows = np.flatnonzero(columns["probes"]), np.flatnonzero(~columns["probes"])
    probes, index = (
        PostingEntries(list_ids[s], columns["size"][s], columns["position"][s])
        for s in side_rows
    )
    bucket_ids, bucket_indices = np.unique(columns["crew"], return_inverse=True)
    packed_pairs = np.empty(0, np.int64)
    for probe, entry in probe_index_blocks(probes, index, threshold):
        probe_rows = side_rows[0][probe]
        index_rows = side_rows[1][entry]
        a = bucket_indices[probe_rows]
        b = bucket_indices[index_rows]
        root = columns["root"][probe_rows]
        is_candidate = (a != b) & ((root < 0) | (root != columns["root"][index_rows]))
        packed_pairs = np.union1d(
            packed_pairs, (np.minimum(a, b) << 32 | np.maximum(a, b))[is_candidate]
        )
    return pa.table(
        [bucket_ids[packed_pairs >> 32], bucket_ids[packed_pairs & 0xFFFF_FFFF]],
        schema=_PAIR_SCHEMA,
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return edges spanning all matches between buckets ``a`` and ``b``, including their leaders."""
    followers = project(buckets.where("node != leader"), "crew", "node", leads="false")
    bucket_members = followers.union(
        project(buckets, "crew", node="leader", leads="true").distinct()
    )
    pair_buckets = project(
        candidate_pairs, "a", "b", crew="explode(array_distinct(array(a, b)))"
    )
    pair_sets = skew_safe_join(
        skew_safe_join(pair_buckets, bucket_members, ["crew"], "inner"),
        sets,
        ["node"],
        "inner",
    )

    def verify_pair(pair_rows: pa.Table) -> pa.Table:
        pair_rows = pair_rows.sort_by([("leads", "descending")])
        bucket_ids, nodes, sizes = (
            pair_rows[name].to_numpy() for name in ("crew", "node", "size")
        )
        tokens = [row.values.to_numpy() for row in pair_rows["tokens"]]
        a, b = (
            np.flatnonzero(bucket_ids == pair_rows[side][0].as_py()) for side in "ab"
        )
        left_sets = [tokens[i] for i in a]
        right_sets = left_sets if a[0] == b[0] else [tokens[i] for i in b]
        overlaps = compute_incremental_overlaps(left_sets[0], left_sets, right_sets)
        is_match = overlaps >= threshold.least_overlap(sizes[a, None], sizes[b])
        edges = np.array(list(find_spanning_edges(is_match)), int).reshape(-1, 2)
        return pa.table(
            [nodes[a[edges[:, 0]]], nodes[b[edges[:, 1]]]], schema=_PAIR_SCHEMA
        )

    return pair_sets.groupBy("a", "b").applyInArrow(
        verify_pair, from_arrow_schema(_PAIR_SCHEMA)
    )
