"""Test statistics and models against NumPy and pandas reference results."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import make_df, collect_by_key
from tests.textbook import kruskal_wallis
from tractwise.operators import models, statistics


def test_describe_handles_ties_constants_and_nulls(spark):
    sample = np.concatenate(
        [np.random.default_rng(7).exponential(size=198).round(1), np.zeros(100)]
    )
    rows = (
        [("skewed", v) for v in sample]
        + [("flat", 0.1)] * 3
        + [("one", 2.0), ("none", None)]
    )
    actual = collect_by_key(
        statistics.describe(make_df(spark, "g string, value double", rows), ["g"]), "g"
    )
    z_scores = (sample - sample.mean()) / sample.std()
    assert list(actual["skewed"].values())[1:] == pytest.approx(
        [
            298,
            *np.quantile(sample, [0, 0.25, 0.5, 0.75, 1]),
            sample.mean(),
            sample.std(ddof=1),
            (z_scores**3).mean(),
            (z_scores**4).mean() - 3,
        ]
    )
    assert [actual["flat"][name] for name in ("q1", "stddev", "skewness")] == [
        0.1,
        0,
        None,
    ]
    assert [actual["one"][name] for name in ("median", "stddev")] == [2, None]
    assert set(actual["none"].values()) == {"none", 0, None}


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = [("fence", v) for v in (0.1, 0.2, 0.3, 0.4, 0.7)] + [
        ("beyond", v) for v in (1, 2, 3, 4, 7.1)
    ]
    df = make_df(spark, "g string, value double", rows + [("flat", 5.0)] * 4)
    assert [
        (r.g, r.value, r.by_iqr, r.by_z)
        for r in statistics.find_outliers(df, ["g"]).collect()
    ] == [("beyond", 7.1, True, False)]


def test_degenerate_correlations_are_null(spark):
    rows = [
        (1.0, -2.0, 7.0, 1.0),
        (2.0, -4.0, 7.0, 5.0),
        (4.0, -8.0, 7.0, None),
        (None, 3.0, 8.0, 2.0),
    ]
    df = make_df(
        spark, "x double, opposite double, constant double, sparse double", rows
    )
    pairs = [("x", name) for name in df.columns[1:]]
    assert sorted(
        tuple(row)[1:]
        for row in statistics.compute_correlations(df, [], pairs).collect()
    ) == [
        ("constant", 3, None, None, None),
        ("opposite", 3, pytest.approx(-1), 0, "***"),
        ("sparse", 2, None, None, None),
    ]


def test_group_comparison_matches_kruskal_wallis(spark):
    rng = np.random.default_rng(8)
    three_bands = pd.DataFrame(
        {"band": rng.choice(list("abc"), 90), "value": rng.integers(0, 9, 90) * 1.0}
    )
    two_bands = three_bands[three_bands.band != "c"]
    rows = [
        (name, *row)
        for name, sample in (("three", three_bands), ("two", two_bands))
        for row in sample.values
    ]
    rows += [
        ("equal", "a", 1.0),
        ("equal", "b", 1.0),
        ("alone", "a", 1.0),
        ("alone", "a", 2.0),
    ]
    rows += [("two", None, 4.0), ("two", "c", None)]
    df = make_df(spark, "g string, band string, value double", rows)
    actual = collect_by_key(statistics.compare_groups(df, ["g"], "band", "abc"), "g")
    h3 = kruskal_wallis(three_bands.value, three_bands.band)
    h2 = kruskal_wallis(two_bands.value, two_bands.band)
    assert (actual["three"]["h"], actual["two"]["h"]) == pytest.approx((h3, h2))
    assert actual["three"]["p_value"] == round(math.exp(-h3 / 2), 3)
    assert actual["two"]["p_value"] == round(math.erfc(math.sqrt(h2 / 2)), 3)
    assert (actual["two"]["n_c"], actual["two"]["mean_c"]) == (0, None)
    assert {
        actual[g][name] for g in ("equal", "alone") for name in ("h", "p_value")
    } == {None}


def test_least_squares_with_constant_and_collinear_features(spark):
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 50))
    y = 3 + 2 * a - b + rng.normal(size=50)
    df = make_df(
        spark, "a double, b double, y double", [*zip(a, b, y), (0.0, 0.0, None)]
    )
    prediction_expr = models.fit_linear_regression(
        df, ["a", "b", "(a + b)", "0.1D"], "y"
    )
    design_matrix = np.column_stack([np.ones(50), a, b])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    actual = [value for (value,) in df.selectExpr(prediction_expr).collect()]
    assert actual == pytest.approx([*design_matrix @ coefficients, coefficients[0]])
    assert (
        df.selectExpr(models.fit_linear_regression(df.limit(0), ["a"], "y")).first()[0]
        is None
    )


def test_clustering_finds_separated_clusters_and_handles_small_inputs(spark):
    rows = [
        (centroid + offset,) for centroid in (0.0, 50.0, 100.0) for offset in (-1, 0, 1)
    ]
    df = make_df(spark, "x double", rows)
    actual = collect_by_key(models.cluster(df, ["x"], 3), "x")
    assert [actual[x]["distance"] for (x,) in rows] == [1, 0, 1] * 3
    assert models.cluster(df.limit(1), ["x"], 3).first().distance == 0
    assert models.cluster(df.limit(0), ["x"], 3).count() == 0


def test_clustering_with_fewer_distinct_rows_than_clusters(spark):
    df = make_df(spark, "x double", [(x,) for x in (-9.0, 0.1, 0.1, 9.0)])
    assert {row.distance for row in models.cluster(df, ["x", "0D"], 5).collect()} == {0}


def test_extreme_outliers_do_not_cause_empty_clusters(spark):
    values = [*map(float, range(100)), 1e4, 1e8, 1e12]
    clustered_df = models.cluster(
        make_df(spark, "x double", [(x,) for x in values]), ["x"], 5
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(5))


def test_refine_clusters_converges_from_poor_initial_assignment(spark):
    rows = [([float(x)], int(x > 3)) for x in range(100)]
    refined_rows = models.refine_clusters(
        make_df(spark, "_point array<double>, cluster int", rows), 1
    ).collect()
    centroids = [
        np.mean([row._point[0] for row in refined_rows if row.cluster == n])
        for n in (0, 1)
    ]
    in_nearest_cluster = [
        row.distance <= min(abs(row._point[0] - centroid) for centroid in centroids)
        for row in refined_rows
    ]
    assert sum(in_nearest_cluster) >= 95
