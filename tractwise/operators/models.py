"""Small models fitted on full tables. Only model parameters are collected to the driver."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, array, case_of, literal
from tractwise.operators.lineage import checkpoint
from tractwise.operators.relational import aggregate, project, compute_totals


def fit_linear_regression(
    training_df: DataFrame,
    features: Sequence[Sql],
    target: Sql,
    l2_penalty: float = 0.0,
) -> Sql:
    """Fit a least-squares model with an intercept and return the prediction as a SQL expression.

    Features must not be null. Rows with a null target are skipped; if none remain, the prediction
    is null. ``l2_penalty`` is a ridge penalty on the standardised features, in units of rows.
    Constant and collinear features get the minimum-norm solution.
    """
    num_features = len(features)
    columns = {f"c{index}": expr for index, expr in enumerate([*features, target])}
    labelled_df = project(training_df.filter(f"{target} IS NOT NULL"), **columns)
    covariance_exprs = [
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    row_count, *moments = compute_totals(
        labelled_df,
        ["count(*)", *(f"avg({name})" for name in columns), *covariance_exprs],
    )
    if not row_count:
        return "double(NULL)"
    means = np.array(moments[: num_features + 1])
    covariance = np.zeros((num_features + 1, num_features + 1))
    covariance[np.triu_indices(num_features + 1)] = moments[num_features + 1 :]
    covariance += np.triu(covariance, 1).T
    scale = np.sqrt(covariance.diagonal()[:num_features])
    scale[scale == 0] = 1
    normal_matrix = covariance[:num_features, :num_features] / np.outer(
        scale, scale
    ) + l2_penalty / row_count * np.eye(num_features)
    slopes = (
        np.linalg.lstsq(
            normal_matrix, covariance[:num_features, num_features] / scale, rcond=1e-12
        )[0]
        / scale
    )
    terms = [
        f"{literal(slope)} * {feature}" for slope, feature in zip(slopes, features)
    ]
    return (
        "("
        + " + ".join(
            [literal(means[num_features] - slopes @ means[:num_features]), *terms]
        )
        + ")"
    )


def impute_mean(training_df: DataFrame, columns: Sequence[str]) -> list[Sql]:
    """Return expressions that fill each column's nulls with its mean over ``training_df``."""
    means = compute_totals(training_df, [f"avg({column})" for column in columns])
    return [
        f"coalesce({column}, {literal(mean or 0.0)})"
        for column, mean in zip(columns, means)
    ]


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> list[Sql]:
    """Return z-score expressions (population standard deviation). Constant columns become 0."""
    return _rescale_columns(df, columns, origin="avg({0})", unit="stddev_pop({0})")


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> list[Sql]:
    """Return expressions that scale each column to [0, 1]. Constant columns become 0."""
    return _rescale_columns(df, columns, origin="min({0})", unit="max({0}) - min({0})")


def _rescale_columns(
    df: DataFrame, columns: Sequence[str], origin: str, unit: str
) -> list[Sql]:
    stats = compute_totals(
        df,
        [template.format(column) for column in columns for template in (origin, unit)],
    )
    return [
        f"(({column} - {literal(offset)}) / {literal(scale)})" if scale else "0D"
        for column, offset, scale in zip(columns, stats[0::2], stats[1::2])
    ]


def cluster(
    df: DataFrame, features: Sequence[Sql], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add each row's k-means ``cluster`` and its ``distance`` to that cluster's centroid."""
    if df.isEmpty():
        return project(df, "*", cluster="int(NULL)", distance="double(NULL)")
    points_df = project(df, "*", _point=array(features))
    points_df = points_df.withColumn("_vector", array_to_vector("_point"))
    k_means = KMeans(
        featuresCol="_vector",
        predictionCol="cluster",
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        # An initialisation step may sample just one distant outlier, so run one step per centroid.
        initSteps=num_clusters,
        # The block solver fails when there are fewer distinct rows than clusters.
        solver="row",
    )
    clustered_df = refine_clusters(
        k_means.fit(points_df).transform(points_df).drop("_vector"), len(features)
    )
    return clustered_df.select(*df.columns, "cluster", "distance")


def refine_clusters(
    clustered_df: DataFrame, dimensions: int, min_stable_fraction: float = 0.95
) -> DataFrame:
    """Reassign each ``_point`` to the ``cluster`` with the nearest centroid until convergence.

    Stops once at least ``min_stable_fraction`` of the points are already in their nearest cluster.
    Every reassignment lowers the sum of squared distances, so the loop terminates. Adds each
    point's ``distance`` to its own centroid.
    """
    axes = range(dimensions)
    while True:
        centroids_df = aggregate(
            clustered_df, ["cluster"], mean=array(f"avg(_point[{i}])" for i in axes)
        )
        distances = {
            cluster_id: f"sqrt({' + '.join(f'pow(_point[{i}] - {literal(centroid[i])}, 2)' for i in axes)})"
            for cluster_id, centroid in centroids_df.collect()
        }
        candidates = array(
            f"struct({distance} AS distance, {cluster_id} AS cluster)"
            for cluster_id, distance in distances.items()
        )
        distances_df = project(
            clustered_df,
            "*",
            distance=case_of("cluster", distances),
            _nearest=f"array_min({candidates})",
        )
        (stable_fraction,) = compute_totals(
            distances_df, ["avg(int(distance <= _nearest.distance))"]
        )
        if stable_fraction >= min_stable_fraction:
            return distances_df.drop("_nearest")
        reassigned_df = project(
            distances_df, "* EXCEPT (cluster)", cluster="_nearest.cluster"
        )
        clustered_df = checkpoint(reassigned_df.select(clustered_df.columns))
