"""Compute 64-bit SimHash fingerprints as a Spark aggregate and bucket them for similarity search."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, array
from tractwise.operators.relational import aggregate, project

BITS = 64

_HALF_BITS = BITS // 2
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1
_HALF_LSB_MASK = 1 << _HALF_BITS | 1
_NIBBLE_LSB_MASK = 0x1111_1111_1111_1111

# Largest feature count that fits in a 4-bit counter without setting the sign bit of a long.
_FEATURES_PER_GROUP = 7


def compute_simhash(
    texts_df: DataFrame,
    key_cols: Sequence[str],
    feature_count: Sql,
    hash_at: Callable[[Sql], Sql],
) -> DataFrame:
    """Compute each text's ``fingerprint`` by a bitwise majority vote over its feature hashes.

    Each row is one text, identified by ``key_cols``, with ``feature_count`` features. ``hash_at``
    returns the hash of the feature at a zero-based index. Bit counters are packed into longs: 4-bit
    counters for each group of features, then 32-bit totals. Only one row per text is shuffled.
    """
    counted_df = project(texts_df, "*", features=feature_count)
    group_starts = (
        f"explode(sequence(0, greatest(features - 1, 0), {_FEATURES_PER_GROUP}))"
    )
    groups_df = project(counted_df, "*", first=group_starts)
    hashes = {
        f"hash{n}": f"IF(first + {n} < features, {hash_at(f'first + {n}')}, 0L)"
        for n in range(_FEATURES_PER_GROUP)
    }
    nibbles = {
        f"nibbles{k}": " + ".join(
            f"({name} >> {k} & {_NIBBLE_LSB_MASK}L)" for name in hashes
        )
        for k in range(4)
    }
    hashed_df = project(
        groups_df,
        *key_cols,
        voters=f"least(features - first, {_FEATURES_PER_GROUP})",
        **hashes,
    )
    nibble_pair_mask = f"{15 * _HALF_LSB_MASK}L"
    vote_sums = {
        f"votes{bit}": f"nvl(sum(shiftright(nibbles{bit % 4}, {bit - bit % 4}) & {nibble_pair_mask}), 0)"
        for bit in range(_HALF_BITS)
    }
    # Adding the bias sets the low half's top bit if its count is a majority, and the high half's
    # if its count is not. Avoiding branches keeps the generated code small enough to compile.
    bias = f"{1 << _HALF_BITS - 1}L - (shiftright(nvl(sum(voters), 0), 1) + 1) * {_HALF_LSB_MASK}L"
    top_bits_mask = bit_mask(_HALF_LSB_MASK << _HALF_BITS - 1)
    vote_bits = " | ".join(
        f"shiftrightunsigned((votes{bit} + bias) & {top_bits_mask}, {_HALF_BITS - 1 - bit})"
        for bit in range(_HALF_BITS)
    )
    votes_df = aggregate(
        project(hashed_df, *key_cols, "voters", **nibbles),
        key_cols,
        bias=bias,
        **vote_sums,
    )
    return project(
        votes_df,
        *key_cols,
        fingerprint=f"({vote_bits}) ^ {bit_mask(_LOW_HALF_MASK << _HALF_BITS)}",
    )


def bit_mask(bits: int) -> Sql:
    """Return the signed SQL long literal for a 64-bit pattern."""
    return f"({bits - (bits >> BITS - 1 << BITS)}L)"


def segment_masks(num_segments: int) -> list[int]:
    """Return masks that split a fingerprint into contiguous segments of nearly equal width."""
    bounds = [BITS * i // num_segments for i in range(num_segments + 1)]
    return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]


def explode_into_buckets(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each row once per mask, adding ``mask_no`` and the masked fingerprint ``bits``."""
    bucket_keys = array(f"fingerprint & {bit_mask(mask)}" for mask in masks)
    return df.selectExpr("*", f"posexplode({bucket_keys}) AS (mask_no, bits)")
