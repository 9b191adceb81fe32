"""2D orientation predicates as column expressions, robust to floating-point rounding."""

from tractwise.functions.sql import Sql, array

Point = tuple[Sql, Sql]

# Multiplying by 2^27 + 1 splits a double into high and low halves whose products are exact.
_SPLITTER = "134217729D"


def same_point(a: Point, b: Point) -> Sql:
    """Check whether two points are equal."""
    return f"({a[0]} = {b[0]} AND {a[1]} = {b[1]})"


def side(a: Point, b: Point, c: Point) -> Sql:
    """Return twice the triangle's signed area, subject to rounding error.

    The result is positive if ``c`` is left of the line from ``a`` to ``b``.
    """
    return "({} - {})".format(*_cross_terms(a, b, c))


def turn(a: Point, b: Point, c: Point) -> Sql:
    """Return the exact sign of ``side``.

    Falls back to exact arithmetic in the rare cases where rounding error could change the sign.
    """
    left, right = _cross_terms(a, b, c)
    edges = ((a, b), (b, c), (c, a))
    factors = array(
        array(pair) for p, q in edges for pair in ((p[0], q[1]), (q[0], f"-{p[1]}"))
    )
    terms = (
        f"flatten(transform({factors}, pair -> {_exact_product('pair[0]', 'pair[1]')}))"
    )
    return (
        f"CASE WHEN abs({left} - {right}) >= 1e-15 * abs({left} + {right})"
        f" THEN sign({left} - {right})"
        f" WHEN {same_point(b, c)} THEN 0D ELSE {_sign_of_sum(terms)} END"
    )


def _cross_terms(a: Point, b: Point, c: Point) -> tuple[Sql, Sql]:
    return (
        f"({b[0]} - {a[0]}) * ({c[1]} - {a[1]})",
        f"({b[1]} - {a[1]}) * ({c[0]} - {a[0]})",
    )


def _exact_product(x: Sql, y: Sql) -> Sql:
    """Return an array of the rounded product and its rounding error (Dekker, 1971)."""
    high_x, high_y = (
        f"({n} * {_SPLITTER} - ({n} * {_SPLITTER} - {n}))" for n in (x, y)
    )
    low_x = f"({x} - {high_x})"
    low_y = f"({y} - {high_y})"
    rounding_error = (
        f"{high_x} * {high_y} - {x} * {y}"
        f" + {high_x} * {low_y} + {low_x} * {high_y} + {low_x} * {low_y}"
    )
    return array([f"{x} * {y}", rounding_error])


def _sign_of_sum(terms: Sql) -> Sql:
    """Return the exact sign of a sum using a floating-point expansion (Shewchuk, 1997).

    The components are non-overlapping and increase in magnitude, so the last determines the sign.
    """
    total = "(grown[0] + part)"
    virtual_part = f"({total} - grown[0])"
    rounding_error = (
        f"(grown[0] - ({total} - {virtual_part})) + (part - {virtual_part})"
    )
    grow_expansion = (
        "(parts, term) -> aggregate(parts, array(term),"
        f" (grown, part) -> concat(array({total}, {rounding_error}), slice(grown, 2, size(grown))),"
        " grown -> reverse(array_remove(grown, 0D)))"
    )
    largest_component = f"try_element_at(aggregate({terms}, cast(array() AS array<double>), {grow_expansion}), -1)"
    return f"sign(coalesce({largest_component}, 0D))"
