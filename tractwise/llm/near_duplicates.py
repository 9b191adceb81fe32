"""Detect near-duplicate documents using SimHash and the pigeonring principle.

Each fingerprint is split into ``m`` segments that form a ring. If two fingerprints differ in at
most ``t`` bits, there is a starting segment from which every chain of ``j`` consecutive segments
differs in at most ``j * t / m`` bits (Qin and Xiao, 2018). Pairs without such a chain are pruned,
with no false negatives.

See ``corpus`` for how ids, nulls, duplicate rows and other columns are handled. Texts with no words
have fingerprint zero and therefore form one group. An empty input produces an empty result. Very
long texts are fingerprinted in full, with all their words in memory at once.
"""

from dataclasses import dataclass
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql, all_of, any_of
from tractwise.llm.components import connected_components
from tractwise.llm.corpus import (
    DOC_ID,
    DOC_KEY_COLUMNS,
    ascii_lower,
    select_keyed_texts,
    extract_words,
)
from tractwise.llm.joins import salted_join
from tractwise.llm.scratch import store
from tractwise.llm.simhash import (
    BITS,
    bit_mask,
    explode_into_buckets,
    segment_masks,
    compute_simhash,
)
from tractwise.operators.relational import aggregate, skew_safe_join, project


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for matching fingerprints within a Hamming distance of ``max_distance``.

    ``segments`` and ``chain_length`` only affect performance. Longer chains over more segments
    produce more buckets per fingerprint, with fewer fingerprints in each.
    """

    max_distance: int = 2
    segments: int = 8
    chain_length: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= BITS:
            raise ValueError(
                f"Use more segments than max_distance, and at most {BITS}."
            )
        if not 1 <= self.chain_length <= self.segments:
            raise ValueError("A chain has from one to all of the segments.")

    def budget(self, length: int) -> int:
        """Return the maximum differing bits in the first ``length`` segments of a viable chain."""
        return length * self.max_distance // self.segments

    def chains(self) -> list[list[int]]:
        """Return the segment masks of the chain starting at each position in the ring."""
        ring = segment_masks(self.segments) * 2
        return [
            ring[start : start + self.chain_length] for start in range(self.segments)
        ]

    def agreeing_masks(self) -> list[int]:
        """Return a mask of the matching bits for each allowed placement of mismatches in a chain.

        Using the masked bits as join keys avoids comparing most pairs. The default masks have 48
        bits, so a bucket holds at most 65,536 distinct fingerprints in any corpus, and usually one.
        """
        mismatch_patterns = [
            positions
            for positions in combinations(
                range(self.chain_length), self.budget(self.chain_length)
            )
            if all(
                mismatch_count <= self.budget(position + 1)
                for mismatch_count, position in enumerate(positions, 1)
            )
        ]
        return sorted(
            {
                sum(
                    mask
                    for position, mask in enumerate(chain)
                    if position not in positions
                )
                for chain in self.chains()
                for positions in mismatch_patterns
            }
        )

    def has_viable_chain(self, xor_bits: Sql) -> Sql:
        """Return a predicate that is true if every prefix of some chain is within its bit budget."""
        return any_of(
            all_of(
                f"bit_count({xor_bits} & {bit_mask(prefix)}) <= {self.budget(length)}"
                for length, prefix in enumerate(accumulate(chain), 1)
            )
            for chain in self.chains()
        )


def compute_document_fingerprints(
    documents: DataFrame, shingle_words: int = 3
) -> DataFrame:
    """Return each document's ``DOC_KEY_COLUMNS`` and SimHash ``fingerprint``.

    The features are the XXH64 hashes of all word shingles, after lower-casing ASCII letters. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_shingle(start: Sql) -> Sql:
        return f"xxhash64(concat_ws(' ', slice(words, {start} + 1, {shingle_words})))"

    tokenized = project(
        select_keyed_texts(documents),
        *DOC_KEY_COLUMNS,
        words=extract_words(ascii_lower("text")),
    )
    shingle_count = (
        f"least(size(words), greatest(size(words) - {shingle_words} + 1, 1))"
    )
    return compute_simhash(tokenized, DOC_KEY_COLUMNS, shingle_count, hash_shingle)


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, ring: HammingSearchConfig = HammingSearchConfig()
) -> DataFrame:
    """Return all fingerprint pairs ``a < b`` within the maximum distance. Pairs may repeat."""
    buckets = explode_into_buckets(
        fingerprints.select("fingerprint"), ring.agreeing_masks()
    )
    candidates = buckets.withColumnRenamed("fingerprint", "a").join(
        buckets.withColumnRenamed("fingerprint", "b").hint("merge"), ["bits", "mask_no"]
    )
    viable_pairs = candidates.filter(f"a < b AND {ring.has_viable_chain('(a ^ b)')}")
    return viable_pairs.filter(f"bit_count(a ^ b) <= {ring.max_distance}").select(
        "a", "b"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id`` (smallest connected id)."""
    fingerprints = store(compute_document_fingerprints(documents, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, ring)
    min_doc_keys = aggregate(clusters, ["root"], doc_key="min(earliest.doc_key)")
    labelled_clusters = skew_safe_join(
        clusters, project(min_doc_keys, "root", component_id=DOC_ID), ["root"]
    )
    component_lookup = store(
        labelled_clusters.select("fingerprint", "copies", "component_id")
    )
    members = salted_join(
        fingerprints, component_lookup, ["fingerprint"], spread_by="doc_key"
    )
    return members.selectExpr(f"{DOC_ID} AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the smallest id, with all columns."""
    clusters = _cluster_fingerprints(
        compute_document_fingerprints(documents, shingle_words), ring
    )
    canonical_keys = aggregate(clusters, ["root"], keeper="min(earliest)").select(
        "keeper.*"
    )
    keyed_rows = select_keyed_texts(documents, F.struct("*").alias("whole")).drop(
        "text"
    )
    canonical_rows = keyed_rows.join(
        canonical_keys.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left_semi"
    )
    return canonical_rows.dropDuplicates(DOC_KEY_COLUMNS).select("whole.*")


def _cluster_fingerprints(
    fingerprints: DataFrame, ring: HammingSearchConfig
) -> DataFrame:
    """Return one row per distinct fingerprint, with the ``root`` of its connected component."""
    distinct_fingerprints = store(
        aggregate(
            fingerprints,
            ["fingerprint"],
            copies="count(*)",
            earliest="min(struct(doc_key, text_hash))",
        )
    )
    roots = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, ring)
    )
    return project(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ),
        *distinct_fingerprints.columns,
        root="coalesce(root, fingerprint)",
    )
