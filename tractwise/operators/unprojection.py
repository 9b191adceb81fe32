"""Bring projected outlines back to longitude and latitude, as column expressions.

The formulas are those of Snyder's "Map Projections: A Working Manual" (1987), with Krüger's series
in the third flattening ``_n``. They work on a globe of radius 1 and in radians. The datum is kept:
SIRGAS 2000 and WGS 84 agree to within a metre.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tractwise.functions.sql import Sql, case_of, record
from tractwise.operators.relational import project

# The coefficients of n, n^2 and n^3 for the sines of 2, 4 and 6 times an angle.
_TO_RECTIFYING_COEFFS = ((-3 / 2, 0, 9 / 16), (0, 15 / 16, 0), (0, 0, -35 / 48))
_FROM_CONFORMAL_COEFFS = ((2, -2 / 3, -2), (0, 7 / 3, -8 / 5), (0, 0, 56 / 15))
_FROM_AUTHALIC_COEFFS = (
    (4 / 3, 4 / 45, -16 / 35),
    (0, 46 / 45, 152 / 945),
    (0, 0, 3044 / 2835),
)
_FROM_TRANSVERSE_COEFFS = (
    (-1 / 2, 2 / 3, -37 / 96),
    (0, -1 / 48, -1 / 15),
    (0, 0, -17 / 480),
)

# These narrow any latitude down to a thousandth of a radian, and then to the last digit.
_HALVINGS, _NEWTON_STEPS = 12, 3


def unproject_coordinates(shapes: DataFrame) -> DataFrame:
    """Replace ``coordinates`` by Greenwich degrees, by each row's ``system`` of ``parse_system``.

    A vertex that is no place on earth in its system becomes null.
    """
    globes = project(
        shapes,
        "*",
        _n="try_divide(system.flattening, 2 - system.flattening)",
        _e="greatest(sqrt(system.flattening * (2 - system.flattening)), 1e-9)",
    )
    globes = project(
        globes, "*", _arc="try_divide(1 + pow(_n, 2) / 4 + pow(_n, 4) / 64, 1 + _n)"
    )
    cones = project(
        globes, "*", _m1=_parallel_radius("system.first"), _cone=_cone_constant()
    )
    with_origin = project(
        cones, "*", _y0=_northing_of_origin(), _pole=_authalic_q("pi() / 2")
    )
    plane = {
        "x": "try_divide(vertex[0] - system.false_easting, system.radius)",
        "y": "try_divide(vertex[1] - system.false_northing, system.radius) + _y0",
    }
    inverse = _let("p", plane, case_of("system.family", _inverse_projections()))
    degrees = f"IF(system.family = 'geographic', vertex, transform({inverse}, a -> degrees(a)))"
    east = "(local[0] + system.meridian)"
    placed = _let(
        "local",
        degrees,
        "IF(abs(local[0]) <= 180 AND abs(local[1]) <= 90,"
        f" array(IF(abs({east}) > 180, {east} - 360 * sign({east}), {east}), local[1]), NULL)",
    )
    ring = f"transform(ring, vertex -> {placed})"
    converted = f"transform(coordinates, polygon -> transform(polygon, ring -> {ring}))"
    return project(
        with_origin, *shapes.drop("coordinates").columns, coordinates=converted
    )


def _let(name: str, value: Sql | Mapping[str, Sql], body: Sql) -> Sql:
    """``body`` with a value, or a struct of several, computed once as ``name``."""
    value = value if isinstance(value, str) else record(value)
    return f"transform(array({value}), {name} -> {body})[0]"


def _trig_series(terms: Sequence[Sequence[float]], wave: str) -> Sql:
    """The sum of each term times the ``wave``, in which ``{k}`` stands for 2, 4 and 6."""
    return " + ".join(
        f"_n * ({a}D + _n * ({b}D + _n * {c}D)) * {wave.format(k=2 * place)}"
        for place, (a, b, c) in enumerate(terms, 1)
    )


def _apply_series_correction(angle: Sql, terms: Sequence[Sequence[float]]) -> Sql:
    return _let("angle", angle, f"angle + {_trig_series(terms, 'sin({k} * angle)')}")


def _parallel_radius(lat: Sql) -> Sql:
    return f"try_divide(cos({lat}), sqrt(1 - pow(_e * sin({lat}), 2)))"


def _isometric_latitude(lat: Sql) -> Sql:
    return f"(asinh(tan({lat})) - _e * atanh(_e * sin({lat})))"


def _latitude_from_isometric(value: Sql) -> Sql:
    return _apply_series_correction(f"atan(sinh({value}))", _FROM_CONFORMAL_COEFFS)


def _authalic_q(lat: Sql) -> Sql:
    stretched = f"try_divide(sin({lat}), 1 - pow(_e * sin({lat}), 2))"
    return f"((1 - _e * _e) * ({stretched} + atanh(_e * sin({lat})) / _e))"


def _meridian_arc(lat: Sql) -> Sql:
    return f"_arc * {_apply_series_correction(lat, _TO_RECTIFYING_COEFFS)}"


def _cone_constant() -> Sql:
    first, second = "system.first", "system.second"
    m1 = _parallel_radius(first)
    m2 = _parallel_radius(second)
    secant = {
        "conformal_conic": f"try_divide(ln({m1}) - ln({m2}),"
        f" {_isometric_latitude(second)} - {_isometric_latitude(first)})",
        "equal_area_conic": f"try_divide(pow({m1}, 2) - pow({m2}, 2),"
        f" {_authalic_q(second)} - {_authalic_q(first)})",
    }
    return f"nullif(IF({first} = {second}, sin({first}), {case_of('system.family', secant)}), 0)"


def _northing_of_origin() -> Sql:
    origin, first = "system.origin", "system.first"
    northings = {
        "equirectangular": origin,
        "mercator": f"_m1 * {_isometric_latitude(origin)}",
        "conformal_conic": f"-_m1 * exp(_cone * ({_isometric_latitude(first)} - {_isometric_latitude(origin)}))"
        " / _cone",
        "equal_area_conic": f"-sqrt(_m1 * _m1 + _cone * ({_authalic_q(first)} - {_authalic_q(origin)}))"
        " / _cone",
    }
    return case_of("system.family", northings, default=_meridian_arc(origin))


def _inverse_projections() -> dict[str, Sql]:
    """For each family, the longitude and latitude of the point ``p.x``, ``p.y``."""
    around_apex = "atan2(sign(_cone) * p.x, -sign(_cone) * p.y) / _cone"
    parallel = "hypot(p.x, p.y) * abs(_cone)"
    isometric = (
        f"{_isometric_latitude('system.first')} - (ln({parallel}) - ln(_m1)) / _cone"
    )
    authalic = (
        f"{_authalic_q('system.first')} + (_m1 * _m1 - pow({parallel}, 2)) / _cone"
    )
    equal_area = _apply_series_correction(
        f"asin(try_divide({authalic}, _pole))", _FROM_AUTHALIC_COEFFS
    )
    return {
        "equirectangular": "array(p.x / cos(system.first), p.y)",
        "mercator": f"array(try_divide(p.x, _m1), {_latitude_from_isometric('try_divide(p.y, _m1)')})",
        "transverse_mercator": _inverse_transverse_mercator(),
        "polyconic": _inverse_polyconic(),
        "conformal_conic": f"array({around_apex}, {_latitude_from_isometric(isometric)})",
        "equal_area_conic": f"array({around_apex}, {equal_area})",
    }


def _inverse_transverse_mercator() -> Sql:
    """The series holds up to some 70 degrees from the central meridian."""
    on_sphere = {
        "x": f"t.x + {_trig_series(_FROM_TRANSVERSE_COEFFS, 'cos({k} * t.y) * sinh({k} * t.x)')}",
        "y": f"t.y + {_trig_series(_FROM_TRANSVERSE_COEFFS, 'sin({k} * t.y) * cosh({k} * t.x)')}",
    }
    lat = _apply_series_correction("asin(sin(s.y) / cosh(s.x))", _FROM_CONFORMAL_COEFFS)
    angles = _let("s", on_sphere, f"array(atan2(sinh(s.x), cos(s.y)), {lat})")
    scaled = {axis: f"try_divide(p.{axis}, _arc)" for axis in "xy"}
    return _let("t", scaled, f"IF(abs(t.x) <= 2 AND abs(t.y) <= pi(), {angles}, NULL)")


def _inverse_polyconic() -> Sql:
    """The point lies on the circle of just one parallel, and ``miss`` rises with the latitude."""
    parallel = {
        "radius": _parallel_radius("lat"),
        "above": f"p.y - {_meridian_arc('lat')}",
    }
    squared = "(p.x * p.x + c.above * c.above)"
    miss = f"({squared} * sin(lat) - 2 * c.above * c.radius)"
    curvature = "(1 - _e * _e) * pow(1 - pow(_e * sin(lat), 2), -1.5)"
    newton = f"try_divide({miss}, {squared} * cos(lat) + 2 * c.radius * {curvature})"
    halving = f"sign({miss}) * pi() / pow(2, n + 1)"
    step = _let("c", parallel, f"IF(n <= {_HALVINGS}, {halving}, {newton})")
    found = f"aggregate(sequence(1, {_HALVINGS + _NEWTON_STEPS}), 0D, (lat, n) -> lat - {step})"
    turned = (
        "try_divide(atan2(p.x * sin(lat), c.radius - c.above * sin(lat)), sin(lat))"
    )
    return _let(
        "lat", found, f"array({_let('c', parallel, f'nvl({turned}, p.x)')}, lat)"
    )
