"""Test line deduplication against a brute-force, all-pairs reference implementation."""

import random
from functools import cache
from itertools import combinations

import duckdb
import pytest
import regex

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    random_text,
    sort_rows,
    replace_word,
)
from tests.support import make_df
from tractwise.llm import joins, line_links
from tractwise.llm.bit_votes import (
    explode_feature_bundles,
    count_votes,
    majority_fingerprints,
    merge_votes,
)
from tractwise.llm.edit_distance import (
    _passes_prefix_suffix_filter,
    _anchored_upper_bound,
    _word_alignment_upper_bound,
    character_counts,
    edit_distance_lower_bound,
    within_edits,
)
from tractwise.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from tractwise.llm.line_links import LineSimilarityConfig
from tractwise.llm.line_sketches import Blocking, compute_sketches
from tractwise.llm.simhash import segment_masks

NOTICE = random_text(1, 120)


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance, mapping characters to single bytes as DuckDB counts bytes."""
    char_map = {
        ord(character): 33 + index for index, character in enumerate(set(a + b))
    }
    texts = [a.translate(char_map), b.translate(char_map)]
    return duckdb.execute("SELECT levenshtein(?, ?)", texts).fetchone()[0]


def normal(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def similar_pairs(lines: tuple[str, ...]) -> list[tuple]:
    """Return all pairs with at least 80% edit similarity, regardless of their fingerprints."""
    char_map = {
        ord(character): 1 + index for index, character in enumerate(set("".join(lines)))
    }
    originals = {line.translate(char_map): line for line in lines}
    query = """
        WITH lines AS (SELECT unnest(?) AS text)
        SELECT a.text, b.text FROM lines a, lines b
        WHERE a.text < b.text
            AND 5 * levenshtein(a.text, b.text) <= greatest(len(a.text), len(b.text))
    """
    return [
        (originals[a], originals[b])
        for a, b in duckdb.execute(query, [[*originals]]).fetchall()
    ]


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normal(line), (doc_id, line_no))
    lines = tuple(line for line in first_seen if line)
    edges = similar_pairs(lines)
    retained = {
        min(map(first_seen.get, group))
        for group in reference_components(lines, edges).values()
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if not normal(line) or (doc_id, line_no) in retained
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("like_a_large_corpus", [False, True])
def test_keeps_one_line_per_connected_component(
    spark, monkeypatch, like_a_large_corpus
):
    if like_a_large_corpus:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(line_links, "_TEAM_LINES", 2)
        monkeypatch.setattr(line_links, "_TILE_LINES", 8)
        monkeypatch.setattr(line_links, "_ONE_LINE_IN", 1)
        monkeypatch.setattr(line_links, "_CROWDED_LINES", 10)
        blocking = Blocking.for_corpus(
            10**9, LineSimilarityConfig.differing_bits, LineSimilarityConfig.recall
        )
        monkeypatch.setattr(Blocking, "for_corpus", lambda *_: blocking)
    rng = random.Random(3)
    reversed_notice = " ".join(reversed(NOTICE.split()))
    rows = [
        (
            n,
            "\n".join(
                [
                    random_text(n, 12),
                    replace_word(
                        rng.choice([NOTICE, NOTICE, reversed_notice]), n, f"v{n}"
                    ),
                    rng.choice(["", "---", "Accept cookies", "ACCEPT  cookies!\r"]),
                    random_text(n, 12),
                    f"Seen {rng.randrange(10 ** rng.randint(1, 9))} times since day {n}",
                ]
            ),
        )
        for n in range(100, 190)
    ]
    expected = reference_line_dedup(rows)
    assert 2 <= sum(len(text) > 500 for _, text in expected) < 30
    result_df = drop_duplicate_lines(documents(spark, rows, clashing=False))
    assert sort_rows(result_df) == sort_rows(expected)


def test_matches_on_edit_similarity_regardless_of_fingerprint_distance(spark):
    # Synthetic lines with deliberate word-level and character-level edits.
    rng, pairs = random.Random(6), []
    for seed, num_words in enumerate([6, 8, 12, 20, 35, 57, 100, 250]):
        line = edited = random_text(seed + 200, num_words)
        for position in range(2, num_words, 7):
            edited = replace_word(edited, position, f"w{position}")
        pairs += [(line, edited), (line, f"{line.split(' ', 1)[1]} new")]
    for num_chars in [4, 5, 9, 10, 14, 15, 19]:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvw", k=num_chars))
        pairs += [
            (line, regex.sub("(..).(..)", r"\1x\2", line)),
            (line, line[num_chars // 5 + 1 :]),
        ]
    cjk_line = "".join(chr(0x4E00 + rng.randrange(40)) for _ in range(90))
    pairs.append((cjk_line, regex.sub("(.{17}).", r"\1x", cjk_line)))
    rows = [(n, "\n".join(doc_lines)) for n, doc_lines in enumerate(zip(*pairs))]
    expected = reference_line_dedup(rows)
    assert 0 < len(expected[1][1].splitlines()) < len(pairs) / 3
    result_df = drop_duplicate_lines(documents(spark, rows, clashing=False))
    assert sort_rows(result_df) == sort_rows(expected)


def test_deduplicates_short_lines_differing_by_a_number_but_keeps_numeric_rows(spark):
    numeric_rows = {
        year: f"{year} | {year**3 % 9973} | {year**5 % 7919}"
        for year in range(1990, 2030)
    }
    format_notice = "Copyright {} Example Ltd. All rights reserved.".format
    rows = [
        (year, f"{format_notice(year)}\n{row}") for year, row in numeric_rows.items()
    ]
    result_df = drop_duplicate_lines(documents(spark, rows, clashing=False))
    assert sort_rows(result_df) == sort_rows([rows[0], *list(numeric_rows.items())[1:]])


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (5, "Same line\nmine\n\nsame, line"),
        (None, "same line\nother"),
        (6, "MINE"),
    ]
    rows += EDGE_CASE_ROWS
    df = documents(spark, rows)
    result_df = drop_duplicate_lines(df, count_column="lost")
    assert result_df.columns == df.columns and result_df.first().whole == "whole"
    assert sort_rows(result_df.select("doc_id", "text", "lost")) == sort_rows(
        [
            (5, "Same line\nmine\n", 1),
            (None, "other", 1),
            (6, "", 1),
            *((*r, 0) for r in EDGE_CASE_ROWS),
        ]
    )


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_within_edits_fast_paths_match_exact_edit_distance(spark):
    rng, cases = random.Random(4), []
    for seed in range(60):
        a = b = random_text(seed, rng.choice([1, 8, 150]))
        for _ in range(rng.randint(0, 6)):
            offset = rng.randrange(len(b) + 1)
            b = (
                b[:offset]
                + random_text(offset, rng.randint(0, 9))
                + b[offset + rng.randint(0, 9) :]
            )
        distance = edit_distance(a, b)
        cases += [(a, b, distance, True)] + [(a, b, distance - 1, False)] * bool(
            distance
        )
    df = make_df(spark, "a string, b string, allowed int, expected boolean", cases)
    assert df.filter(f"{within_edits('a', 'b', 'allowed')} = expected").count() == len(
        cases
    )


@pytest.mark.parametrize("lines", [0, 10**5, 10**8, 10**12])
def test_similar_fingerprints_share_a_block_at_any_corpus_size(lines):
    config = LineSimilarityConfig()
    rng = random.Random(5)
    blocking = Blocking.for_corpus(lines, config.differing_bits, config.recall)
    masks = segment_masks(blocking.blocks)
    assert lines >> min(mask.bit_count() for mask in masks) < 2000

    def shares_block(num_bits: int) -> bool:
        bit_flips = (rng.sample(range(64), num_bits) for _ in range(4 * blocking.seeds))
        return any(
            not mask & sum(1 << bit for bit in bits)
            for bits in bit_flips
            for mask in masks
        )

    assert all(shares_block(3) for _ in range(500))


def test_counted_and_merged_votes_match_reference_sums(spark):
    rng = random.Random(7)
    rows = [
        (
            text_id,
            part,
            [
                rng.getrandbits(64) - 2**63
                for _ in range(rng.choice([0, 1, 15, 16, 200]))
            ],
        )
        for text_id in range(20)
        for part in (0, 1)
    ]
    bundles_df = explode_feature_bundles(
        make_df(spark, "text int, part int, hashes array<long>", rows), "size(hashes)"
    )
    votes_df = count_votes(
        bundles_df, ["text", "part"], lambda n: f"hashes[first + {n}]"
    )
    result_df = majority_fingerprints(
        merge_votes(votes_df, ["text"], "part = 1"), ["text"], {"bits": "true"}
    )
    for text_id, bits in result_df.collect():
        hashes = rows[2 * text_id][2] + [~value for value in rows[2 * text_id + 1][2]]
        counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert [bits >> bit & 1 for bit in range(64)] == [
            2 * n > len(hashes) for n in counts
        ]


def add_typos(line: str, typo_rate: float, rng: random.Random) -> str:
    """Return the line with characters inserted, deleted and replaced at random positions."""
    characters = list(line)
    for position in rng.sample(range(len(line)), max(int(len(line) * typo_rate), 1)):
        characters[position] = rng.choice(["", "x", f"{line[position]}y"])
    return "".join(characters)


def test_detects_spelling_variants_typos_and_very_long_duplicates(spark):
    rng = random.Random(8)
    format_sentence = "we {} and {} the {} and {} of the {} {} at the {}".format
    british = format_sentence(
        *"organise recognise colour flavour neighbour programme centre".split()
    )
    american = format_sentence(
        *"organize recognize color flavor neighbor program center".split()
    )
    accented = "a informação sobre a educação e a população do município está disponível na página"
    long_line = random_text(9, 8_000)
    pairs = [
        (british, american),
        (accented, accented.translate(str.maketrans("çãíá", "caia"))),
        (long_line, add_typos(long_line, 0.02, rng)),
        (random_text(10, 8_000), random_text(11, 8_000)),
    ]
    for seed in range(300):
        line = random_text(1_000 + seed, rng.choice([4, 8, 15, 40, 100]))
        pairs.append((line, add_typos(line, rng.uniform(0.01, 0.17), rng)))
    rows = [(n, "\n".join(doc_lines)) for n, doc_lines in enumerate(zip(*pairs))]
    duplicates = find_duplicate_lines(documents(spark, rows)).collect()
    assert all(
        row.doc_key == 1 and row.keeper.line_no == row.line_no for row in duplicates
    )
    assert sorted(row.line_no for row in duplicates if row.line_no < 4) == [0, 1, 2]
    assert len(duplicates) >= 0.95 * len(pairs)


def test_common_phrase_yields_few_false_positive_candidates(spark):
    rows = [(n, f"additional information {random_text(n, 12)}") for n in range(400)]
    sketches_df = compute_sketches(
        make_df(spark, "line long, text string", rows), seed=0
    )
    sketches_df = sketches_df.selectExpr(
        "*", f"{LineSimilarityConfig().radius()} AS radius"
    )
    pairs_df = (
        sketches_df.alias("a")
        .join(sketches_df.alias("b"), "view")
        .filter("a.line < b.line")
    )
    assert (
        pairs_df.filter(LineSimilarityConfig().may_link()).count()
        < 0.01 * pairs_df.count()
    )


def test_generates_each_candidate_pair_once_across_shared_buckets(spark, monkeypatch):
    rng = random.Random(9)
    buckets = {line: rng.sample(range(12), 4) for line in range(60)}
    roots = {line: rng.choice([0, 0, 1, line]) for line in buckets}
    members_df = make_df(
        spark,
        "line long, root long, bucket long, copies long, chars int, radius int,"
        " simhash0 long, simhash1 long, simhash2 long",
        [
            (n, roots[n], bucket, 20, 50, 30, 0, 0, 0)
            for n in buckets
            for bucket in buckets[n]
        ],
    )
    monkeypatch.setattr(line_links, "_TILE_LINES", 8)
    monkeypatch.setattr(type(members_df), "distinct", lambda df: df)
    texts_df = make_df(
        spark, "line long, counts array<int>", [(line, [50]) for line in buckets]
    )
    candidates_df = line_links._find_cross_group_pairs(
        members_df, texts_df, LineSimilarityConfig()
    )
    assert sorted(candidates_df.select("earlier", "later").collect()) == [
        (a, b)
        for a, b in combinations(buckets, 2)
        if roots[a] != roots[b] and set(buckets[a]) & set(buckets[b])
    ]


def test_character_count_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("abz09 éö漢😀", k=rng.randint(0, 12))) for _ in range(20)
    ]
    pairs = [*combinations(texts, 2), ("aaaa 1", "bbbb 2"), ("ab", "abé漢😀")]
    bound_expr = edit_distance_lower_bound(character_counts("a"), character_counts("b"))
    bounds = [
        n
        for (n,) in make_df(spark, "a string, b string", pairs)
        .selectExpr(bound_expr)
        .collect()
    ]
    assert all(n <= edit_distance(*pair) for n, pair in zip(bounds, pairs, strict=True))
    assert bounds[-2:] == [5, 3]


def test_skips_edit_distance_check_for_dissimilar_character_counts(spark, monkeypatch):
    # Synthetic lines with equal length and the same word set, so their word sketches match.
    rows = [(1, "aaa " * 30 + "bbb"), (2, "bbb " * 30 + "aaa")]
    failing_expr = "boolean(raise_error(concat(text_a, text_b)))"
    monkeypatch.setattr(line_links, "within_edits", lambda *_: failing_expr)
    assert find_duplicate_lines(documents(spark, rows)).isEmpty()


def test_does_not_recheck_pair_that_failed_edit_distance_check(spark, monkeypatch):
    # Synthetic lines with the same words and characters, in reverse word order.
    rows = [(1, NOTICE), (2, " ".join(reversed(NOTICE.split())))]
    checks = iter(
        [within_edits, lambda *_: "boolean(raise_error(concat(text_a, text_b)))"]
    )
    monkeypatch.setattr(line_links, "within_edits", lambda *args: next(checks)(*args))
    assert find_duplicate_lines(documents(spark, rows)).isEmpty()


def test_word_insertions_and_deletions_skip_levenshtein(spark):
    words = random_text(12, 60).split()
    edited = ["new", *words[:20], *words[22:40], "two", "more", *words[40:-1]]
    df = make_df(spark, "a string, b string", [(" ".join(words), " ".join(edited))])
    predicate = within_edits("a", "b", "int(len(a) / 5)")
    assert df.selectExpr(
        predicate.replace("levenshtein(", "hash(raise_error(a), ")
    ).first()[0]


def test_edit_distance_bounds_hold_for_random_texts(spark):
    # Synthetic texts with random edits.
    rng, cases = random.Random(11), []
    for _ in range(300):
        a = b = "".join(rng.choices("abé😀  ", k=rng.choice([0, 3, 40, 300])))
        for _ in range(rng.randint(0, 8)):
            offset = rng.randrange(len(b) + 1)
            replacement = "".join(rng.choices("abc ", k=rng.choice([0, 1, 5, 80])))
            b = b[:offset] + replacement + b[offset + rng.choice([0, 1, 5, 80]) :]
        cases.append((a, b, edit_distance(a, b)))
    invariants = [
        f"{_word_alignment_upper_bound('a', 'b')} >= distance",
        f"{_anchored_upper_bound('a', 'b', '1000')} >= distance",
        _passes_prefix_suffix_filter("a", "b", "distance"),
        within_edits("a", "b", "distance"),
        f"distance = 0 OR NOT {within_edits('a', 'b', 'distance - 1')}",
    ]
    df = make_df(spark, "a string, b string, distance int", cases)
    assert all(map(all, df.selectExpr(*invariants).collect()))


def test_prefix_suffix_filter_rejects_shared_passage_shifted_too_far(spark):
    pairs = [
        (f"{random_text(n, 25)} {NOTICE}", f"{NOTICE} {random_text(n + 1, 25)}")
        for n in range(20, 30)
    ]
    predicate = _passes_prefix_suffix_filter("a", "b", "int(len(a) / 5)")
    assert make_df(spark, "a string, b string", pairs).filter(predicate).isEmpty()


def test_anchored_upper_bound_accepts_edited_copies_of_repetitive_line(spark):
    line = " ".join([random_text(13, 7)] * 200)
    edited = add_typos(line, 0.003, random.Random(12))[:-300]
    df = make_df(spark, "a string, b string", [(line, edited), (edited, line)])
    max_edits = len(line) // 5
    assert df.filter(
        f"{_anchored_upper_bound('a', 'b', str(max_edits))} > {max_edits}"
    ).isEmpty()
