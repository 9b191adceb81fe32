"""Tests for scalar functions, focused on edge cases that a naive expression gets wrong."""

import json
import math
import unicodedata

import pytest

from tests.support import evaluate_expression, make_df
from tests.textbook import student_p_value
from tractwise.functions import arithmetic, distributions, geo, nested, parsing, text
from tractwise.functions.sql import literal
from tractwise.territory import Region, get_state_abbreviation

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            parsing.number("x"),
            {" 1.5\t": 1.5, "-0.25": -0.25, "007": 7.0, "1\n": 1.0}
            | dict.fromkeys(
                [
                    None,
                    "",
                    "--",
                    "X",
                    "nan",
                    "1d",
                    "1e3",
                    "+1",
                    "1.",
                    ".5",
                    "2,9",
                    "١",
                    "1" * 13,
                ]
            ),
        ),
        (
            parsing.number("x", decimal_comma=True),
            {"2,9": 2.9, "2.9": 2.9, "1,2,3": None, ".": None},
        ),
        (
            parsing.whole("x"),
            {"7.9": 7, "-7.9": -7, " 25.0 ": 25, "2." + "9" * 20: 2, "3,5": None},
        ),
        (
            parsing.flag("x"),
            {
                None: None,
                "": False,
                "0": False,
                "0.5": False,
                "1.0": True,
                "9": True,
                "S": True,
            },
        ),
        (parsing.trim_to_null("x"), {" \t\r\n": None, " a b\n": "a b"}),
        (
            text.clean_postal_code("x"),
            {"5800-123": "05800123", "123456789": "123456789", "s/n": None},
        ),
        (
            text.clean_name("x"),
            {" Centro ": "Centro", " NaN": None, "": None, "Nanuque": "Nanuque"},
        ),
        (text.capitalize("x"), {"ÁREA RURAL": "Área rural", "": "", None: None}),
        (
            text.format_address(["'Rua A'", "x", "'PB'"]),
            {None: "Rua A, , PB", "7": "Rua A, 7, PB"},
        ),
        (
            text.equals_ignore_case("x", "NORDESTE"),
            {"Nordeste": True, "Nordeste\n": False},
        ),
        (get_state_abbreviation("x"), {"2507507": "PB", "530010805": "DF"}),
    ],
)
def test_strings_are_parsed_leniently(spark, expression, cases):
    assert evaluate_expression(spark, expression, list(cases)) == list(cases.values())


def test_match_key_equals_canonical_decomposition(spark):
    names = [
        "Pau d'Água",
        "PAU-DAGUA",
        "São José (II)",
        "Nguyễn!",
        "straße",
        "`a`,b",
        "Øst",
    ]
    expected = [
        "".join(
            c
            for c in unicodedata.normalize("NFD", name.upper())
            if not (
                unicodedata.category(c).startswith("M")
                or c.isspace()
                or c in "-.!?'()*`"
            )
        )
        for name in names
    ]
    assert expected[:2] == ["PAUDAGUA", "PAUDAGUA"]
    assert evaluate_expression(spark, text.match_key("x"), names) == expected


@pytest.mark.parametrize(
    ("expression", "values", "expected"),
    [
        (
            arithmetic.round_scaled("x", 1),
            [0.15, 0.25, 2.25, 6.25],
            [0.2, 0.2, 2.2, 6.2],
        ),
        (arithmetic.share("x", "3"), [1.0, 6.0, None], [33.3, 200.0, None]),
        (arithmetic.share("1", "x"), [16.0, 0.0, -4.0, None], [6.2, None, None, None]),
        (arithmetic.sum_or_zero(["x", "x"]), [2.0, None], [4.0, 0.0]),
        (arithmetic.sum_or_null(["x", "NULL"]), [2.0, None], [2.0, None]),
        (parsing.finite("x"), [NAN, INF, -INF, -999.0], [None, None, None, -999.0]),
        (parsing.null_if_zero("x"), [0.0, NAN, 4.5], [None, None, 4.5]),
        (
            geo.is_valid_point("x", "x"),
            [90.0, 91.0, NAN, -999.0, None],
            [True] + [False] * 4,
        ),
    ],
)
def test_numeric_edge_cases(spark, expression, values, expected):
    assert evaluate_expression(spark, expression, values, "double") == expected


def test_round_binary_matches_python_round(spark):
    values = [hundredths / 100 for hundredths in range(-500, 10_001)] + [123456789.25]
    rounded = evaluate_expression(
        spark, arithmetic.round_binary("x", 1), values, "double"
    )
    assert rounded == [round(value, 1) for value in values]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([5.1, 5.1, 5.1, 5.2], 5.12), ([2.67, 2.68, None], 2.68), ([None], None)],
)
def test_exact_mean_rounds_decimal_ties_to_even(spark, values, mean):
    assert evaluate_expression(
        spark, arithmetic.exact_mean("x", 2), values, "double"
    ) == [mean]


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash", "line\nbreak", "${spark.app.name}", 0.1, 3, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_unknown_state_raises_error(spark):
    with pytest.raises(Exception, match="No state has the area code 9900000"):
        evaluate_expression(spark, get_state_abbreviation("x"), ["9900000"])
    with pytest.raises(ValueError):
        Region("NOWHERE", ("XX",))


def test_nested_fields_are_sanitized_and_renamed_recursively(spark):
    schema = (
        "doc struct<a_b: double, empty_one: struct<v: double>,"
        " all_of: array<struct<x_y: array<double>>>>"
    )
    document = {
        "a_b": INF,
        "empty_one": {"v": NAN},
        "all_of": [None, {"x_y": [0.0, NAN, None]}],
    }
    df = make_df(spark, schema, [(document,)])
    df = df.selectExpr(
        f"{nested.camel_case_fields('doc', df.schema[0].dataType)} AS doc"
    )
    (json_str,) = df.selectExpr(
        f"to_json({nested.sanitize_for_json('doc', df.schema[0].dataType)})"
    ).first()
    assert json.loads(json_str) == {"emptyOne": {}, "allOf": [{"xY": [0.0]}]}


def test_camel_case_matches_published_field_names():
    names = ["pct_criancas_0_9", "pct_idosos_60_mais", "afd", "anoReferencia"]
    assert list(map(nested.camel_case, names)) == [
        "pctCriancas0a9",
        "pctIdosos60Mais",
        *names[2:],
    ]


def test_correlation_p_values(spark):
    cases = [
        (r, n)
        for r in (0.0, 0.003, -0.1, 0.5, 0.99, 1.0)
        for n in (3, 4, 5, 30, 223, 400_000)
    ]
    df = make_df(spark, "r double, n bigint", cases)
    actual = [
        p
        for (p,) in df.selectExpr(distributions.correlation_p_value("r", "n")).collect()
    ]
    assert actual == pytest.approx([student_p_value(*case) for case in cases], abs=1e-8)


def test_chi_square_p_values(spark):
    values = [0.0, 0.3, 3.841, 25.0, 1e6]
    expected_by_dof = {
        1: [math.erfc(math.sqrt(h / 2)) for h in values],
        2: [math.exp(-h / 2) for h in values],
    }
    for dof, expected in expected_by_dof.items():
        p_value_expr = distributions.chi_square_p_value("h", str(dof))
        df = make_df(spark, "h double", [(h,) for h in values])
        assert [p for (p,) in df.selectExpr(p_value_expr).collect()] == pytest.approx(
            expected, abs=1e-8
        )
