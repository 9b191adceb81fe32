"""Cluster near-duplicate lines using blocking, edit similarity and connected components."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql, map_code_to_label, literal
from tractwise.llm.components import connected_components
from tractwise.llm.edit_distance import (
    character_counts,
    edit_distance_lower_bound,
    within_edits,
)
from tractwise.llm.joins import broadcast_if_small, salted_join, materialize_join_side
from tractwise.llm.line_sketches import (
    CHARACTER_PAIRS,
    SKETCH_COLUMNS,
    WORDS,
    Blocking,
    expected_hamming_distance,
    compute_sketches,
)
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
    union_all,
)

_CROWDED_LINES = 2048
_ONE_LINE_IN = 64
_TEAM_LINES = 16
_TILE_LINES = 1024


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and candidate search settings for normalised lines.

    Two lines match if ``1 - edit_distance / longer_length``, measured in characters, is at least
    ``min_similarity``. Only pairs that share a block and have similar sketches are checked.
    Lines whose SimHashes differ in a fraction ``differing_bits`` of their bits share a block with
    probability at least ``recall``, regardless of corpus size. One eighth of the bits corresponds
    to changing one word in thirteen.
    """

    min_similarity: float = 0.8
    differing_bits: float = 0.125
    recall: float = 0.95

    def __post_init__(self) -> None:
        search_params = self.differing_bits, self.recall
        if not (
            0 < self.min_similarity <= 1
            and all(0 < value < 1 for value in search_params)
        ):
            raise ValueError(f"All numbers must be shares between 0 and 1: {self}")

    def radius(self) -> Sql:
        """Return SQL for a sketch's Hamming distance threshold, given its ``view`` and ``chars``.

        One edit changes two character bigrams. Short lines get a larger threshold: they have few
        features, so their sketches vary more, and an unnecessary edit distance check is cheap.
        """
        edit_ratio = 1.0 - self.min_similarity
        expected_distances = {
            WORDS: expected_hamming_distance(edit_ratio),
            CHARACTER_PAIRS: expected_hamming_distance(1.5 * edit_ratio),
        }
        return f"int({map_code_to_label('view', expected_distances)} + least(80 / sqrt(chars), 18))"

    def may_link(self) -> Sql:
        """Return a predicate that prefilters lines ``a`` and ``b`` by sketch distance and length."""
        distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in SKETCH_COLUMNS
        )
        max_edits = self.allowed_edits("a.chars", "b.chars")
        return f"{distance} <= greatest(a.radius, b.radius) AND abs(a.chars - b.chars) <= {max_edits}"

    def allowed_edits(self, length_a: Sql, length_b: Sql) -> Sql:
        """Return SQL for the maximum edit distance at which texts of these lengths match."""
        edit_ratio = literal(1.0 - self.min_similarity)
        return f"int(greatest({length_a}, {length_b}) * {edit_ratio} + 1e-9)"


def cluster_similar_lines(
    texts: DataFrame, lines: DataFrame, count: int, config: LineSimilarityConfig
) -> DataFrame:
    """Return the ``root`` (smallest connected ``line`` id) of each line with a candidate match.

    ``texts`` holds the ``text`` of each ``line``, and ``lines`` holds the ``count`` ids to cluster.
    A frequent line can have millions of variants, nearly all matching each other, so pairs are
    verified in two passes. The first checks three candidates per line, which merges most of a
    dense cluster. The second checks all remaining cross-cluster candidates, so no match is lost.
    """
    selected_texts = texts.join(lines.hint("shuffle_hash"), "line", "left_semi")
    blocking = Blocking.for_corpus(count, config.differing_bits, config.recall)
    members_by_seed = (
        _iter_bucket_members(selected_texts, blocking, seed, config)
        for seed in range(blocking.seeds)
    )
    members = union_all(chain.from_iterable(members_by_seed))
    bucket_sizes = store(aggregate(members, ["bucket"], copies="count(*)"))
    members = store(salted_join(members, bucket_sizes, ["bucket"], "line").drop("salt"))
    candidate_texts = texts.join(
        materialize_join_side(members.select("line").distinct()), "line", "left_semi"
    )
    candidate_texts = store(
        project(candidate_texts, "*", counts=character_counts("text")), large_rows=True
    )
    groups = project(candidate_texts, "line", root="line")
    checked_pairs = store(
        _verify_pairs(_sample_candidate_pairs(members, config), candidate_texts, config)
    )
    groups = store(_merge_similar_groups(groups, checked_pairs))
    members = store(members.join(groups, "line"))
    cross_group_pairs = _find_cross_group_pairs(members, candidate_texts, config)
    unchecked_pairs = cross_group_pairs.join(
        checked_pairs.filter("NOT similar"), ["earlier", "later"], "left_anti"
    )
    return _merge_similar_groups(
        groups, _verify_pairs(unchecked_pairs, candidate_texts, config)
    )


def _iter_bucket_members(
    lines: DataFrame, blocking: Blocking, seed: int, config: LineSimilarityConfig
) -> Iterator[DataFrame]:
    """For each blocking table, yield one row per line and bucket in which it has a candidate.

    The semi join stops at the first candidate. Skewed buckets, detected by sampling, bypass the
    join and keep all their lines, which are salted later.
    """
    sketches = store(
        project(compute_sketches(lines, seed), "*", radius=config.radius())
    )
    sample = sketches.filter(f"xxhash64(line) % {_ONE_LINE_IN} = 0")
    sampled_buckets = union_all(blocking.tables(sample, seed, config.min_similarity))
    estimated_sizes = aggregate(
        sampled_buckets, ["bucket"], lines=f"count(*) * {_ONE_LINE_IN}"
    )
    skewed_buckets, metrics = store_with_metrics(
        estimated_sizes.filter(f"lines > {_CROWDED_LINES}").select("bucket")
    )
    join_condition = F.expr(
        f"a.bucket = b.bucket AND {config.may_link()} AND a.line != b.line"
    )
    for table in blocking.tables(sketches, seed, config.min_similarity):
        if metrics["rows"]:
            yield table.join(
                broadcast_if_small(skewed_buckets, metrics["rows"]),
                "bucket",
                "left_semi",
            )
            table = table.join(
                broadcast_if_small(skewed_buckets, metrics["rows"]),
                "bucket",
                "left_anti",
            )
        yield store(
            table.alias("a").join(
                table.alias("b").hint("merge"), join_condition, "left_semi"
            )
        )


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Join ``a`` to ``b`` on bucket and salt, then filter by sketch distance and length."""
    pairs = left.alias("a").join(right.alias("b").hint("merge"), ["bucket", "part"])
    return pairs.filter(config.may_link())


def _salt_buckets(members: DataFrame, lines_per_part: int) -> DataFrame:
    """Add a salt column ``part`` that splits each bucket into parts of about the given size."""
    salt = f"pmod(xxhash64(line, bucket), ceil(copies / {lines_per_part}))"
    return project(members, "*", part=salt)


def _sample_candidate_pairs(
    members: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Pair each line with its first, last and one random earlier candidate in small sub-buckets."""
    salted = _salt_buckets(members, _TEAM_LINES)
    pairs = _join_candidate_pairs(salted, salted, config).filter("b.line < a.line")
    sample_expr = (
        "array(min(earlier), max(earlier), min_by(earlier, xxhash64(earlier, later)))"
    )
    samples_by_line = aggregate(
        project(pairs, later="a.line", earlier="b.line"), ["later"], picks=sample_expr
    )
    sampled_pairs = project(
        samples_by_line, "later", earlier="explode(array_distinct(picks))"
    )
    return project(sampled_pairs, "*", a="earlier", b="later")


def _find_cross_group_pairs(
    members: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return all cross-group candidate pairs without self-joining a bucket's largest group.

    Similar sketches share many buckets. To avoid duplicates, each pair is emitted only for its
    first shared bucket, and in only one order.
    """
    group_sizes = aggregate(members, ["bucket", "root"], share="count(*)")
    multi_group_buckets = aggregate(
        group_sizes,
        ["bucket"],
        copies="sum(share)",
        groups="count(*)",
        largest="max(struct(share, root)).root",
    )
    multi_group_buckets = store(multi_group_buckets.filter("groups > 1").drop("groups"))
    buckets_by_line = aggregate(
        salted_join(members.drop("copies"), multi_group_buckets, ["bucket"], "line"),
        ["line", "root", "chars", "radius", *SKETCH_COLUMNS],
        seats="collect_list(struct(bucket, copies, largest))",
    )
    buckets_by_line = store(
        buckets_by_line.join(disable_broadcast(texts.select("line", "counts")), "line")
    )
    members = project(
        buckets_by_line, "* EXCEPT (seats)", "inline(seats)", buckets="seats.bucket"
    )
    all_salts = f"explode(sequence(0L, ceil(copies / {_TILE_LINES}) - 1))"
    smaller_group_members = project(
        members.filter("root != largest"), "*", part=all_salts
    )
    max_edits = config.allowed_edits("a.chars", "b.chars")
    pairs = _join_candidate_pairs(
        smaller_group_members, _salt_buckets(members, _TILE_LINES), config
    ).filter(
        "a.root != b.root AND (b.root = b.largest OR a.line < b.line)"
        " AND bucket = array_min(array_intersect(a.buckets, b.buckets))"
        f" AND {edit_distance_lower_bound('a.counts', 'b.counts')} <= {max_edits}"
    )
    return project(
        pairs,
        later="greatest(a.line, b.line)",
        earlier="least(a.line, b.line)",
        a="least(a.root, b.root)",
        b="greatest(a.root, b.root)",
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Add a ``similar`` flag based on the edit distance between ``earlier`` and ``later`` lines."""
    earlier = project(texts, earlier="line", text_a="text", counts_a="counts")
    later = project(texts, later="line", text_b="text", counts_b="counts")
    pairs_with_text = skew_safe_join(
        skew_safe_join(pairs, earlier, ["earlier"], "inner"), later, ["later"], "inner"
    )
    max_edits = config.allowed_edits("length(text_a)", "length(text_b)")
    passes_lower_bound = (
        f"{edit_distance_lower_bound('counts_a', 'counts_b')} <= {max_edits}"
    )
    # Use one expression so the cheap check runs first; Spark may reorder separate filters.
    is_similar = f"IF({passes_lower_bound}, {within_edits('text_a', 'text_b', max_edits)}, false)"
    return project(pairs_with_text, *pairs.columns, similar=is_similar)


def _merge_similar_groups(groups: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Merge groups ``a`` and ``b`` of every similar pair and return each line's updated root."""
    root_mapping = project(
        connected_components(checked_pairs.filter("similar")),
        root="node",
        new_root="root",
    )
    return project(
        skew_safe_join(groups, root_mapping, ["root"]),
        "line",
        root="coalesce(new_root, root)",
    )
