"""Test deduplication, lookup joins, ranking and upserts, including skewed keys."""

import random
from itertools import accumulate

import pytest

from tests.support import (
    MANY_SMALL_TASKS_CONF,
    make_df,
    collect_by_key,
    records,
    settings,
)
from tractwise.operators.merge import FieldUpdateRules, replace_rows, upsert_fields
from tractwise.operators.ranking import collect_lowest_examples, with_running_total
from tractwise.operators.relational import (
    first_per_key,
    last_per_key,
    skew_safe_join,
    union_all,
)


def test_deduplication_keeps_entire_first_or_last_row(spark):
    rows = [
        (5, "a", None),
        (1, "a", "old"),
        (3, "a", "middle"),
        (2, "b", "only"),
        (9, None, "keyless"),
    ]
    df = make_df(spark, "row_no bigint, k string, v string", rows).repartition(3)
    assert {
        k: row["v"] for k, row in collect_by_key(first_per_key(df, ["k"]), "k").items()
    } == {
        "a": "old",
        "b": "only",
    }
    assert collect_by_key(last_per_key(df, ["k"], n="count(*)"), "k")["a"] == {
        "k": "a",
        "row_no": 5,
        "v": None,
        "n": 3,
    }


def test_join_splits_skewed_key_even_with_deduplicated_lookup(spark):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = last_per_key(
        spark.range(600_000).selectExpr("id AS row_no", "id div 2 AS k"), ["k"]
    )
    with settings(spark, MANY_SMALL_TASKS_CONF):
        joined_df = skew_safe_join(facts_df, lookup_df, ["k"]).selectExpr(
            "count_if(row_no = 2 * k + 1)", "max(id)"
        )
        assert joined_df.collect()[0][0] == 300_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0, 0, i]), i, rng.randint(0, 5))
        for i in range(2_000)
    ]
    df = make_df(spark, "g string, score int, id int, w int", rows)
    with settings(spark, MANY_SMALL_TASKS_CONF):
        actual = collect_by_key(
            with_running_total(df, ["g"], ["score", "id"], "w"), "id"
        )
    for group in "ab":
        sorted_rows = sorted(row for row in rows if row[0] == group)
        expected_totals = list(accumulate(row[3] for row in sorted_rows))
        assert [actual[row[2]]["running"] for row in sorted_rows] == expected_totals
        assert {actual[row[2]]["total"] for row in sorted_rows} == {expected_totals[-1]}


def test_collects_lowest_examples_per_group(spark):
    df = make_df(spark, "g int, code string", [(1, c) for c in "dbca"] + [(2, "z")])
    assert dict(collect_lowest_examples(df, ["g"], "code", 3).collect()) == {
        1: "a,b,c",
        2: "z",
    }


@pytest.fixture
def target(spark):
    return make_df(
        spark,
        "k string, block struct<old: int>, name string, born string, legacy int, other int",
        [
            ("a", {"old": 1}, "A", None, 7, 10),
            ("a", None, None, "then", None, 11),
            ("b", {"old": 2}, "B", "then", 7, 12),
            (None, None, "keyless", None, 7, 13),
        ],
    )


RULES = FieldUpdateRules(
    overwrite=["block"],
    unless_null=["name"],
    on_insert=["born"],
    clear=["legacy", "gone"],
)
UPDATE_SCHEMA = "k string, block struct<new: int>, name string, born string"


def test_upsert_applies_field_update_rules(spark, target):
    updates_df = make_df(
        spark, UPDATE_SCHEMA, [("a", {"new": 5}, None, "now"), ("c", None, "C", "now")]
    )
    merged = collect_by_key(upsert_fields(target, updates_df, ["k"], RULES), "other")
    assert {key: tuple(row.values()) for key, row in merged.items()} == {
        10: ("a", {"old": None, "new": 5}, "A", None, None, 10, "modified"),
        11: ("a", {"old": None, "new": 5}, None, "then", None, 11, "modified"),
        12: ("b", {"old": 2, "new": None}, "B", "then", 7, 12, "kept"),
        13: (None, None, "keyless", None, 7, 13, "kept"),
        None: ("c", None, "C", "now", None, None, "inserted"),
    }


def test_upsert_is_idempotent(spark, target):
    updates_df = make_df(
        spark, UPDATE_SCHEMA, [("a", {"new": 5}, "Z", "now"), ("c", None, "C", "now")]
    )
    merged_df = upsert_fields(target, updates_df, ["k"], RULES)
    rerun_df = upsert_fields(merged_df, updates_df, ["k"], RULES)
    assert {row["outcome"] for row in records(rerun_df)} == {"unchanged", "kept"}
    assert collect_by_key(rerun_df.drop("outcome"), "other") == collect_by_key(
        merged_df.drop("outcome"), "other"
    )
    noop_df = upsert_fields(target, updates_df.limit(0), ["k"], RULES)
    assert [row["outcome"] for row in records(noop_df)] == ["kept"] * 4


def test_upsert_overwrites_single_struct_field(spark):
    schema = "k int, block struct<a: int, b: int>"
    target_df = make_df(spark, schema, [(1, {"a": 1, "b": 2}), (2, None), (3, None)])
    updates_df = make_df(
        spark,
        "k int, block struct<a: int>",
        [(1, {"a": None}), (2, {"a": None}), (3, {"a": 9})],
    )
    merged_df = upsert_fields(
        target_df, updates_df, ["k"], FieldUpdateRules(overwrite=["block.a"])
    )
    assert [
        (row["block"], row["outcome"])
        for _, row in sorted(collect_by_key(merged_df, "k").items())
    ] == [
        ({"a": None, "b": 2}, "modified"),
        (None, "unchanged"),
        ({"a": 9, "b": None}, "modified"),
    ]


def test_replace_rows_matches_on_current_or_legacy_key(spark):
    target_df = make_df(
        spark,
        "id int, k string, old_k string, extra int",
        [
            (1, "a", None, 1),
            (2, None, "a", 2),
            (3, "b", "b", 3),
            (4, "x", None, 4),
            (5, "x", None, 5),
        ],
    )
    updates_df = make_df(spark, "k string, v int", [("a", 10), ("b", 20), ("c", 30)])
    merged_df = replace_rows(target_df, updates_df, "k", "old_k", "id")
    columns = ("k", "extra", "v", "matched_rows", "outcome")
    assert {
        key: tuple(row[name] for name in columns)
        for key, row in collect_by_key(merged_df, "id").items()
    } == {
        1: ("a", None, 10, 2, "modified"),
        3: ("b", None, 20, 1, "modified"),
        4: ("x", 4, None, 0, "kept"),
        5: ("x", 5, None, 0, "kept"),
        None: ("c", None, 30, 0, "inserted"),
    }
    rerun_df = replace_rows(merged_df, updates_df, "k", "old_k", "id")
    assert (
        sorted(row["outcome"] for row in records(rerun_df))
        == ["kept"] * 2 + ["unchanged"] * 3
    )


def test_only_one_of_two_matching_updates_inherits_row_id(spark):
    target_df = make_df(spark, "id int, k string, old_k string", [(1, "a", "b")])
    merged_df = replace_rows(
        target_df, make_df(spark, "k string", [("a",), ("b",)]), "k", "old_k", "id"
    )
    assert {k: row["id"] for k, row in collect_by_key(merged_df, "k").items()} == {
        "a": 1,
        "b": None,
    }


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    left_df = make_df(spark, "x int", [(1,), (1,)])
    right_df = make_df(spark, "y int, x int", [(2, 3)])
    assert sorted(map(tuple, union_all([left_df, right_df]).collect())) == [
        (1, None),
        (1, None),
        (3, 2),
    ]
