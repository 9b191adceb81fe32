"""Reference implementations of significance tests, using the textbook formulas."""

import math

import pandas as pd


def student_p_value(r: float, n: int) -> float:
    """Return the two-sided Student's t p-value for correlation ``r`` over ``n`` pairs.

    Uses the finite series for integer degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    dof, angle = n - 2, math.asin(abs(r))
    total, term = 0.0, math.cos(angle) ** (dof % 2)
    for power in range(dof % 2, dof - 1, 2):
        total += term
        term *= (1 - r * r) * (power + 1) / (power + 2)
    return 1 - ((angle + abs(r) * total) * 2 / math.pi if dof % 2 else abs(r) * total)


def kruskal_wallis(values: pd.Series, groups: pd.Series) -> float:
    """Return the Kruskal-Wallis H statistic, applying the tie correction as a separate step."""
    n, tie_counts = len(values), values.value_counts()
    ranks = values.rank().groupby(groups)
    h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.count()).sum() - 3 * (n + 1)
    return h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))
