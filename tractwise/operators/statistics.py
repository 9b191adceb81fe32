"""Exact descriptive statistics and significance tests.

Order statistics are computed from the count of each distinct value, ranked with
``with_running_total``, so neither a large group nor a very common value ends up in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tractwise.functions.arithmetic import snap_to_zero
from tractwise.functions.distributions import (
    chi_square_p_value,
    correlation_p_value,
    significance_stars,
)
from tractwise.functions.sql import literal
from tractwise.operators.lineage import broadcast_if_small
from tractwise.operators.ranking import with_running_total
from tractwise.operators.relational import aggregate, skew_safe_join, project

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A threshold must be exceeded by more than this, so rounding error cannot create an outlier.
_EPSILON = 1e-9


def compute_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null ``value`` in each group."""
    value_counts = aggregate(
        df.filter("value IS NOT NULL"), [*by, "value"], ties="count(*)"
    )
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"{literal(probability)} * (total - 1)"
        lower = f"min(IF(running > floor({position}), value, NULL))"
        upper = f"min(IF(running > ceil({position}), value, NULL))"
        quantile_exprs[name] = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    return aggregate(
        with_running_total(value_counts, by, ["value"], "ties"), by, **quantile_exprs
    )


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics of ``value`` for each group.

    Returns the count, minimum, quartiles, maximum, mean, sample standard deviation, and population
    skewness and excess kurtosis.
    """
    has_variance = "min(value) < max(value)"
    moments = aggregate(
        df,
        by,
        n="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean="avg(value)",
        stddev="stddev_samp(value)",
        skewness=f"IF({has_variance}, {snap_to_zero('skewness(value)')}, NULL)",
        kurtosis=f"IF({has_variance}, {snap_to_zero('kurtosis(value)')}, NULL)",
    )
    return moments.join(compute_quantiles(df, by), list(by), "left").selectExpr(
        *by,
        "n",
        "min_value",
        *QUARTILES,
        "max_value",
        "mean",
        "stddev",
        "skewness",
        "kurtosis",
    )


def find_outliers(
    df: DataFrame, by: Sequence[str], iqr_factor: float = 1.5, z_limit: float = 3.0
) -> DataFrame:
    """Return rows whose ``value`` is an outlier in its group, flagged ``by_iqr`` or ``by_z``."""
    group_stats = broadcast_if_small(describe(df, by).filter("min_value < max_value"))
    z_score = "try_divide(value - mean, stddev)"
    flagged = project(
        skew_safe_join(df, group_stats, by, "inner"),
        *df.columns,
        z_score=z_score,
        by_iqr=f"greatest(q1 - value, value - q3) - {literal(iqr_factor)} * (q3 - q1) > {_EPSILON}",
        by_z=f"abs({z_score}) - {literal(z_limit)} > {_EPSILON}",
    )
    return flagged.filter("by_iqr OR by_z")


def compute_correlations(
    df: DataFrame, by: Sequence[str], column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's ``r`` and its significance per column pair, using pairwise-complete rows.

    The result is null for fewer than three rows or a constant column. Empty input yields no rows.
    """
    stack_args = ", ".join(
        f"{index}, double({a}), double({b})"
        for index, (a, b) in enumerate(column_pairs)
    )
    unpivoted = df.selectExpr(
        *by, f"stack({len(column_pairs)}, {stack_args}) AS (pair, a, b)"
    )
    pairwise_complete = project(
        unpivoted, *by, "pair", a="IF(b IS NULL, NULL, a)", b="IF(a IS NULL, NULL, b)"
    )
    is_defined = "count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b)"
    r = "greatest(-1, least(1, try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))))"
    correlations = aggregate(
        pairwise_complete,
        [*by, "pair"],
        n="count(a)",
        r=f"IF({is_defined}, {snap_to_zero(r)}, NULL)",
    )
    with_p_values = project(
        correlations, "*", p=f"IF(r IS NULL, NULL, {correlation_p_value('r', 'n')})"
    )
    names_a, names_b = (", ".join(map(literal, names)) for names in zip(*column_pairs))
    return project(
        with_p_values,
        *by,
        column_a=f"elt(pair + 1, {names_a})",
        column_b=f"elt(pair + 1, {names_b})",
        n="n",
        r="r",
        p_value="round(p, 3)",
        significance=significance_stars("p"),
    )


def compare_groups(
    df: DataFrame, by: Sequence[str], group_column: str, group_names: Sequence[str]
) -> DataFrame:
    """Compute each group's count and mean of ``value``, and a Kruskal-Wallis test, per ``by`` key.

    ``group_names`` lists the values of ``group_column``. ``h`` uses mid-ranks and the tie correction
    over the non-empty groups; it is null if there are fewer than two, or if all values are equal.
    """
    value_counts = aggregate(
        df.filter(f"value IS NOT NULL AND {group_column} IS NOT NULL"),
        [*by, "value"],
        ties="count(*)",
        **{
            f"in_{name}": f"count_if({group_column} = {literal(name)})"
            for name in group_names
        },
    )
    # Centre the ranks on their mean to avoid catastrophic cancellation in the statistic.
    centred_rank = "(running - (ties + total) / 2)"
    between_group_ss = " + ".join(
        f"coalesce(try_divide(pow(sum(in_{name} * {centred_rank}), 2), sum(in_{name})), 0)"
        for name in group_names
    )
    summary = aggregate(
        with_running_total(value_counts, by, ["value"], "ties"),
        by,
        **{f"n_{name}": f"sum(in_{name})" for name in group_names},
        **{
            f"mean_{name}": f"try_divide(sum(in_{name} * value), sum(in_{name}))"
            for name in group_names
        },
        _degrees=" + ".join(f"int(sum(in_{name}) > 0)" for name in group_names)
        + " - 1",
        _h=f"try_divide((sum(ties) - 1) * ({between_group_ss}), sum(ties * pow({centred_rank}, 2)))",
    )
    is_defined = "_degrees > 0 AND _h IS NOT NULL"
    h_statistic = snap_to_zero("_h")
    return project(
        summary,
        "* EXCEPT (_degrees, _h)",
        h=f"IF({is_defined}, {h_statistic}, NULL)",
        p_value=f"IF({is_defined}, round({chi_square_p_value(h_statistic, '_degrees')}, 3), NULL)",
    )
