"""An exact edit distance threshold check, optimized for near-duplicate lines of any length."""

import string

from tractwise.functions.sql import Sql, any_of, array, literal
from tractwise.llm.corpus import bound

_QUICK_CHECK_CHARS = 300
_LONG_TEXT_CHARS = 2000
_CHUNK_CHARS = 200
_LOOKAHEAD_WORDS = 4
_MAX_UNMATCHED_CHARS = 60
_PROBE_CHARS = 10
_MIN_STRIDE = 24
_NEAR_SEARCH_RADII = (0, 4, 16, 64)
# Unrelated texts need about 0.7 edits per character, so an excerpt this long exceeds the threshold.
_EXCERPT_CHARS_PER_EDIT = 1.7
_COUNTED_CHARS = string.ascii_lowercase + string.digits + " "


def within_edits(a: Sql, b: Sql, allowed: Sql) -> Sql:
    """Check whether the edit distance between two texts is at most ``allowed``.

    The full computation is quadratic, so the common prefix and suffix are stripped and cheaper
    upper bounds are tried first to accept early: word-level alignment, anchored alignment of long
    texts, chunk-wise distance and banded Levenshtein. A prefix/suffix filter then rejects early.
    """
    word_check = f"{_word_alignment_upper_bound(a, b)} <= most"
    anchored_check = f"{_anchored_upper_bound('core.a', 'core.b', 'most')} <= most"
    banded_check = "levenshtein(core.a, core.b, int(most / 4)) >= 0"
    passes_filter = _passes_prefix_suffix_filter("core.a", "core.b", "most")
    stripped_checks = any_of(
        [
            "greatest(len(core.a), len(core.b)) <= most",
            f"len(core.a) > {_QUICK_CHECK_CHARS} AND {anchored_check}",
            f"len(core.a) > {_LONG_TEXT_CHARS} AND {_chunked_upper_bound('core.a', 'core.b')} <= most",
            f"len(core.a) > {_QUICK_CHECK_CHARS} AND {banded_check}",
            f"{passes_filter} AND levenshtein(core.a, core.b, most) >= 0",
        ]
    )
    reversed_pair = _strip_common_prefix(f"reverse({a})", f"reverse({b})")
    stripped_pair = bound(
        "ends",
        reversed_pair,
        _strip_common_prefix("reverse(ends.a)", "reverse(ends.b)"),
    )
    return bound(
        "most",
        allowed,
        any_of([word_check, bound("core", stripped_pair, stripped_checks)]),
    )


def character_counts(text: Sql) -> Sql:
    """Build a histogram of ASCII lowercase letters, digits and spaces, plus a catch-all bucket."""
    counts = array(
        f"octet_length({text}) - octet_length(replace({text}, {literal(char)}, ''))"
        for char in _COUNTED_CHARS
    )
    other_count = f"aggregate(known, length({text}), (rest, n) -> rest - n)"
    return bound("known", counts, f"array_append(known, {other_count})")


def edit_distance_lower_bound(a: Sql, b: Sql) -> Sql:
    """Compute a lower bound on the edit distance of two texts from their ``character_counts``.

    A single edit decrements at most one count and increments at most one.
    """
    sum_positive = "aggregate(gaps, 0, (total, gap) -> total + greatest({}, 0))".format
    count_diffs = f"zip_with({a}, {b}, (x, y) -> x - y)"
    return bound(
        "gaps", count_diffs, f"greatest({sum_positive('gap')}, {sum_positive('-gap')})"
    )


def _word_alignment_upper_bound(a: Sql, b: Sql) -> Sql:
    """Compute an upper bound on the edit distance from a greedy word-level alignment.

    Each word of ``a`` is searched for in the next few words of ``b``, until too many in a row are
    unmatched. The words skipped in both texts since the last match count as substitutions.
    """

    def edits_after(word_count: Sql) -> Sql:
        char_count = f"len(array_join(slice(theirs, walk.next + 1, {word_count}), '')) + {word_count}"
        return f"walk.edits + greatest(walk.skipped, {char_count})"

    def advance_state(word_count: Sql, edits: Sql, skipped: Sql = "0") -> Sql:
        return f"struct(walk.next + {word_count} AS next, {edits} AS edits, {skipped} AS skipped)"

    match_position = (
        f"int(array_position(slice(theirs, walk.next + 1, {_LOOKAHEAD_WORDS}), word))"
    )
    unmatched_state = advance_state("0", "walk.edits", "walk.skipped + len(word) + 1")
    lookahead_state = f"IF(ahead = 0, {unmatched_state}, {advance_state('ahead', edits_after('ahead - 1'))})"
    step = (
        f"CASE WHEN walk.skipped > {_MAX_UNMATCHED_CHARS} THEN walk"
        f" WHEN word = get(theirs, walk.next) THEN {advance_state('1', 'walk.edits + walk.skipped')}"
        f" ELSE {bound('ahead', match_position, lookahead_state)} END"
    )
    initial_state = "struct(0 AS next, 0 AS edits, 0 AS skipped)"
    total_edits = edits_after("size(theirs) - walk.next")
    finish = f"IF(walk.skipped > {_MAX_UNMATCHED_CHARS}, greatest(len({a}), len({b})), {total_edits})"
    edits = f"aggregate(split({a}, ' '), {initial_state}, (walk, word) -> {step}, walk -> {finish})"
    return bound("theirs", f"split({b}, ' ')", edits)


def _anchored_upper_bound(a: Sql, b: Sql, allowed: Sql) -> Sql:
    """Compute an upper bound on the edit distance by summing over the gaps between shared anchors.

    At every stride, a short substring of ``a`` is searched for in the remainder of ``b``. Texts can
    be repetitive, so the search radius widens from the position expected if there were no edits.
    A gap too long to compare cheaply is counted as fully replaced.
    """
    stride = f"greatest(int(sqrt(len({a}))), {_MIN_STRIDE})"
    max_length = "greatest(len(x), len(y))"
    is_short_gap = f"{max_length} <= greatest(4 * {stride}, len({a}) div 16)"
    gap_cost = f"(x, y) -> CASE WHEN x = y THEN 0 WHEN {is_short_gap} THEN levenshtein(x, y) ELSE {max_length} END"

    def edits_after(length_a: Sql, length_b: Sql) -> Sql:
        gap_a = f"substring({a}, met.a + 1, {length_a})"
        gap_b = f"substring({b}, met.b + 1, {length_b})"
        return f"met.edits + zip_with(array({gap_a}), array({gap_b}), {gap_cost})[0]"

    expected_offset = "(met.b + cut - met.a)"
    window_start = f"greatest({expected_offset} - reach, met.b)"
    window_match = (
        f"instr(substring({b}, {window_start} + 1, 2 * reach + {_PROBE_CHARS}), probe)"
    )
    match_offset = bound(
        "hit", window_match, f"IF(hit > 0, {window_start} + hit - 1, -1)"
    )
    search_radii = array([*map(str, _NEAR_SEARCH_RADII), allowed])
    first_match = f"aggregate({search_radii}, -1, (place, reach) -> IF(place < 0, {match_offset}, place))"
    anchor_offset = bound(
        "probe", f"substring({a}, cut + 1, {_PROBE_CHARS})", first_match
    )
    is_within_budget = (
        f"found >= met.b AND abs(found - {expected_offset}) <= {allowed} - met.edits"
    )
    edits = edits_after("cut - met.a", "found - met.b")
    next_state = f"struct(cut AS a, found AS b, {edits} AS edits)"
    step = bound("found", anchor_offset, f"IF({is_within_budget}, {next_state}, met)")
    probe_offsets = f"sequence(0, greatest(len({a}) - {_PROBE_CHARS}, 0), {stride})"
    return (
        f"aggregate({probe_offsets}, struct(0 AS a, 0 AS b, 0 AS edits),"
        f" (met, cut) -> IF(met.edits > {allowed}, met, {step}),"
        f" met -> {edits_after(f'len({a})', f'len({b})')})"
    )


def _passes_prefix_suffix_filter(a: Sql, b: Sql, allowed: Sql) -> Sql:
    """Return false if the prefixes or suffixes alone prove the distance exceeds ``allowed``.

    Removing equally many characters from the same end of both texts never increases their distance.
    """
    excerpt_length = f"(int({allowed} * {_EXCERPT_CHARS_PER_EDIT}D) + 4)"
    prefixes = ", ".join(f"left({text}, len({text}) - cut)" for text in (a, b))
    suffixes = ", ".join(f"substring({text}, cut + 1)" for text in (a, b))
    within_limit = " AND ".join(
        f"levenshtein({pair}, {allowed}) >= 0" for pair in (prefixes, suffixes)
    )
    return bound(
        "cut",
        f"greatest(len({a}), len({b})) - {excerpt_length}",
        f"cut < {excerpt_length} OR {within_limit}",
    )


def _strip_common_prefix(a: Sql, b: Sql) -> Sql:
    """Strip the common prefix, found by binary search, and return a struct of ``a`` and ``b``."""
    exponents = f"sequence(int(log2(least(len({a}), len({b})) + 1)), 0, -1)"
    next_length = "same + shiftleft(1, power)"
    step = f"(same, power) -> IF(left({a}, {next_length}) = left({b}, {next_length}), {next_length}, same)"
    finish = (
        f"same -> struct(substring({a}, same + 1) AS a, substring({b}, same + 1) AS b)"
    )
    return f"aggregate({exponents}, 0, {step}, {finish})"


def _chunked_upper_bound(a: Sql, b: Sql) -> Sql:
    """Compute an upper bound on the edit distance by summing over pairs of proportional chunks."""
    num_chunks = f"(greatest(len({a}), len({b})) div {_CHUNK_CHARS} + 1)"

    def slice_chunk(text: Sql, length: Sql) -> Sql:
        start, end = (
            f"{index} * {length} div cut.pieces" for index in ("(n - 1)", "n")
        )
        return f"substring({text}, int({start}) + 1, int({end} - {start}))"

    chunk_distance = (
        f"levenshtein({slice_chunk(a, 'cut.a')}, {slice_chunk(b, 'cut.b')})"
    )
    return bound(
        "cut",
        f"struct({num_chunks} AS pieces, len({a}) AS a, len({b}) AS b)",
        f"aggregate(sequence(1L, cut.pieces), 0, (edits, n) -> edits + {chunk_distance})",
    )
