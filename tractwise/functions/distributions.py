"""Tail probabilities for significance tests, intended for small, already aggregated DataFrames.

Each is the ratio of two integrals of a smooth, unnormalised density, which needs no gamma function.
"""

from tractwise.functions.sql import Sql

_SIMPSON_STEPS = 400

# Beyond this many standard deviations both densities are below 1e-21 of their peaks.
_MAX_STD_DEVIATIONS = 10


def correlation_p_value(r: Sql, n: Sql) -> Sql:
    """Return the two-sided p-value of Pearson's ``r`` over ``n`` pairs.

    Equivalent to Student's t-test with n - 2 degrees of freedom. Under the null hypothesis of no
    correlation, the angle asin(r) has a density proportional to cos ** (n - 3).
    """
    upper_bound = f"least(pi() / 2, {_MAX_STD_DEVIATIONS} / sqrt({n} - 2))"
    return _upper_tail_probability(
        f"pow(abs(cos(x)), {n} - 3)", f"asin(least(1, abs({r})))", upper_bound
    )


def chi_square_p_value(statistic: Sql, dof: Sql) -> Sql:
    """Return the chi-square upper-tail probability, integrating over the statistic's square root."""
    density = f"pow(x / sqrt({dof}), {dof} - 1) * exp(({dof} - x * x) / 2)"
    return _upper_tail_probability(
        density, f"sqrt({statistic})", f"(sqrt({dof}) + {_MAX_STD_DEVIATIONS})"
    )


def significance_stars(p_value: Sql) -> Sql:
    """Return the conventional significance stars for p below 0.001, 0.01 and 0.05."""
    return (
        f"CASE WHEN {p_value} < 0.001 THEN '***' WHEN {p_value} < 0.01 THEN '**'"
        f" WHEN {p_value} < 0.05 THEN '*' WHEN {p_value} IS NOT NULL THEN 'n.s.' END"
    )


def _upper_tail_probability(density: Sql, start: Sql, end: Sql) -> Sql:
    tail = _integrate(density, f"least({start}, {end})", end)
    return f"least(1, {tail} / {_integrate(density, '0', end)})"


def _integrate(density: Sql, start: Sql, end: Sql) -> Sql:
    """Integrate an expression in ``x`` using Simpson's rule."""
    step = f"(({end} - {start}) / {_SIMPSON_STEPS})"
    grid = f"transform(sequence(0, {_SIMPSON_STEPS}), i -> {start} + i * {step})"
    weight = (
        f"CASE WHEN i IN (0, {_SIMPSON_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    )
    terms = f"transform({grid}, (x, i) -> {weight} * {density})"
    return f"(aggregate({terms}, 0D, (area, term) -> area + term) * {step} / 3)"
