"""Null-safe sums for suppressed values, percentages and half-even rounding."""

from collections.abc import Iterable

from tractwise.functions.sql import Sql

ZERO_TOLERANCE = 1e-6


def sum_or_zero(values: Iterable[Sql]) -> Sql:
    """Sum values, treating nulls as 0 even if all are null. Use plain ``+`` to propagate nulls."""
    return "(" + " + ".join(f"coalesce({value}, 0)" for value in values) + ")"


def sum_or_null(values: Iterable[Sql]) -> Sql:
    """Sum values, treating nulls as 0, but return null if all are null."""
    values = list(values)
    return f"IF(coalesce({', '.join(values)}) IS NULL, NULL, {sum_or_zero(values)})"


def as_decimal(value: Sql) -> Sql:
    """Cast a double back to the decimal it was parsed from, so sums avoid floating-point error."""
    return f"cast({value} AS decimal(28, 15))"


def round_scaled(value: Sql, decimals: int) -> Sql:
    """Scale as a double, round half-even to an integer and scale back: 0.15 rounds to 0.2."""
    return f"(rint({value} * {10**decimals}) / {10**decimals})"


def round_binary(value: Sql, decimals: int) -> Sql:
    """Round half-even on the double's exact binary value: 0.15 rounds to 0.1 and 0.45 to 0.5."""
    return f"double(format_number({value}, '0.{'0' * decimals}'))"


def exact_mean(value: Sql, decimals: int) -> Sql:
    """Aggregate to a mean rounded half-even, using decimals so it is independent of row order."""
    return f"double(bround(avg({as_decimal(value)}), {decimals}))"


def percent(part: Sql, total: Sql) -> Sql:
    """Return ``part`` as an unrounded, uncapped percentage of ``total``; null unless ``total`` > 0."""
    return f"IF({total} > 0, ({part}) / ({total}) * 100, NULL)"


def share(part: Sql, total: Sql) -> Sql:
    """Return a percentage rounded to the published precision of one decimal place."""
    return round_scaled(percent(part, total), 1)


def snap_to_zero(value: Sql) -> Sql:
    """Replace values within ``ZERO_TOLERANCE`` of zero with zero to remove floating-point noise."""
    return f"IF(abs({value}) < {ZERO_TOLERANCE}, 0D, {value})"
