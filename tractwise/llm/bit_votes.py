"""Mergeable SimHash bit counts (votes), fast enough for one feature per character.

Spark checks every integer addition for overflow, which here would cost more than the hashing. To
avoid that, the hashes in a bundle of features are added bitwise with carry-save adders, and bundles
are summed as doubles, each of which packs the exact counts for two bit positions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql
from tractwise.llm.simhash import BITS
from tractwise.operators.relational import aggregate, project

# Maximum number of features whose count fits in four bits.
BUNDLE_SIZE = 15

_NIBBLE_LOW_BITS_MASK = 0x1111_1111_1111_1111
_HALF_BITS = BITS // 2
_COUNT_BITS = 26
_PACKED_ONES = 1 << _COUNT_BITS | 1
_VOTE_COLUMNS = [f"votes{bit}" for bit in range(_HALF_BITS)]


def explode_feature_bundles(texts: DataFrame, feature_count: Sql) -> DataFrame:
    """Explode to one row per feature bundle, with 0-based offset ``first`` and size ``voters``."""
    with_counts = project(texts, "*", features=feature_count)
    bundle_offsets = f"explode(sequence(0, greatest(features - 1, 0), {BUNDLE_SIZE}))"
    return project(
        project(with_counts, "*", first=bundle_offsets),
        "*",
        voters=f"least(features - first, {BUNDLE_SIZE})",
    )


def count_votes(
    bundles: DataFrame, group_by: Sequence[str], feature_hash: Callable[[int], Sql]
) -> DataFrame:
    """Count each group's features (``voters``) and how many of their hashes have each bit set.

    ``feature_hash`` returns the hash expression for the nth feature of a bundle. Counts above
    67 million overflow, which degrades that group's fingerprint but affects nothing else.
    """
    hashes = {
        f"hash{n}": f"IF(voters > {n}, {feature_hash(n)}, 0L)"
        for n in range(BUNDLE_SIZE)
    }
    summed, digit_columns = _bit_sliced_sum(
        project(bundles, *group_by, "voters", **hashes), list(hashes)
    )
    nibbles = {
        f"nibbles{k}": " | ".join(
            f"shiftleft({digit} >> {k} & {_NIBBLE_LOW_BITS_MASK}L, {power})"
            for power, digit in enumerate(digit_columns)
        )
        for k in range(4)
    }

    def extract_count(bit: int) -> Sql:
        return f"(nibbles{bit % 4} >> {bit - bit % 4} & 15L)"

    sums = {
        name: f"nvl(sum(double({extract_count(bit)} | {extract_count(bit + _HALF_BITS)} << {_COUNT_BITS})), 0)"
        for bit, name in enumerate(_VOTE_COLUMNS)
    }
    voter_count = "nvl(sum(double(voters)), 0)"
    return aggregate(
        project(summed, *group_by, "voters", **nibbles),
        group_by,
        voters=voter_count,
        **sums,
    )


def merge_votes(
    votes: DataFrame, group_by: Sequence[str], is_inverted: Sql
) -> DataFrame:
    """Sum ``count_votes`` rows by group, complementing the hashes of ``is_inverted`` rows."""
    signed_votes = project(
        votes,
        "*",
        base=f"IF({is_inverted}, voters * {_PACKED_ONES}, 0)",
        sign=f"IF({is_inverted}, -1D, 1D)",
    )
    sums = {name: f"nvl(sum(base + sign * {name}), 0)" for name in _VOTE_COLUMNS}
    return aggregate(signed_votes, group_by, voters="nvl(sum(voters), 0)", **sums)


def majority_fingerprints(
    votes: DataFrame, group_by: Sequence[str], conditions: Mapping[str, Sql]
) -> DataFrame:
    """Compute one fingerprint column per group for each named condition.

    A bit is set if more than half of the hashes in a row matching the condition have it set.
    """
    # Adding the bias to a count sets its most significant bit if the count is a majority.
    msb = _COUNT_BITS - 1
    with_bias = project(
        votes, "*", bias=f"({(1 << msb) - 1} - floor(voters / 2)) * {_PACKED_ONES}D"
    )

    # Spark generates a separate method per aggregate, each short enough for the JVM to compile.
    def pack_majority_bits(offset: int) -> Sql:
        return " | ".join(
            f"(floor({name} + bias) >> {msb} & {_PACKED_ONES}L) << {n}"
            for n, name in enumerate(_VOTE_COLUMNS[offset : offset + 16])
        )

    partial_fingerprints = {
        f"{name}_{offset}": f"bit_or(IF({condition}, {pack_majority_bits(offset)}, 0L))"
        for name, condition in conditions.items()
        for offset in (0, 16)
    }
    fingerprints = {
        name: " | ".join(
            f"({name}_{offset} >> {lane * _COUNT_BITS} & 65535L) << {offset + lane * _HALF_BITS}"
            for offset in (0, 16)
            for lane in (0, 1)
        )
        for name in conditions
    }
    return project(
        aggregate(with_bias, group_by, **partial_fingerprints),
        *group_by,
        **fingerprints,
    )


def _bit_sliced_sum(df: DataFrame, addends: list[str]) -> tuple[DataFrame, list[str]]:
    """Sum each bit position across 2^n - 1 long columns using carry-save adders.

    Return the extended DataFrame and the columns holding the sums' binary digits, lowest first.
    """
    digit_columns = []
    while addends:
        carries = []
        while len(addends) > 1:
            a, b, c, *addends = addends
            suffix = f"{len(digit_columns)}_{len(carries)}"
            sum_expr = f"{a} ^ {b} ^ {c}"
            carry_expr = f"{a} & {b} | {c} & ({a} | {b})"
            df = df.selectExpr(
                "*", f"{sum_expr} AS sum{suffix}", f"{carry_expr} AS carry{suffix}"
            )
            addends.append(f"sum{suffix}")
            carries.append(f"carry{suffix}")
        digit_columns.append(addends[0])
        addends = carries
    return df, digit_columns
