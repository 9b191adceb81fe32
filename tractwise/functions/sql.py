"""Helpers for safely building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

Sql = str
Scalar = str | int | float | bool | None
StructSpec = Mapping[str, "Sql | Layout"]

# Escape $ because Spark substitutes ${name} with that config value, even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Scalar) -> Sql:
    """Render a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def identifier(name: str) -> Sql:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Sql]) -> list[Sql]:
    """Build a select list that aliases each expression to its key."""
    return [f"{value} AS {identifier(name)}" for name, value in columns.items()]


def array(items: Iterable[Sql]) -> Sql:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def record(layout: StructSpec) -> Sql:
    """Build a struct with the given fields; a nested mapping becomes a nested struct."""
    fields = (
        f"{literal(name)}, {value if isinstance(value, str) else record(value)}"
        for name, value in layout.items()
    )
    return f"named_struct({', '.join(fields)})"


def struct_of_columns(columns: Iterable[str]) -> Sql:
    """Build a struct from columns, using the column names as field names."""
    return f"struct({', '.join(map(identifier, columns))})"


def is_in(value: Sql, options: Iterable[Scalar]) -> Sql:
    """Build an IN predicate over literal ``options``; false if there are none."""
    literals = ", ".join(map(literal, options))
    return f"({value} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def all_not_null(values: Iterable[Sql]) -> Sql:
    """Check that all values are non-null."""
    return all_of(f"{value} IS NOT NULL" for value in values)


def count_not_null(values: Iterable[Sql]) -> Sql:
    """Count the non-null values, which must all have the same type."""
    return f"size(array_compact({array(values)}))"


def case_of(value: Sql, branches: Mapping[Scalar, Sql], default: Sql = "NULL") -> Sql:
    """Build a CASE expression that selects the branch whose key equals ``value``."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {branch}" for key, branch in branches.items()
    )
    return f"CASE {value} {when_clauses} ELSE {default} END" if branches else default


def map_code_to_label(
    code: Sql, labels: Mapping[Scalar, Scalar], default: Sql = "NULL"
) -> Sql:
    """Map a code to its label using a small static lookup table."""
    return case_of(
        code, {key: literal(label) for key, label in labels.items()}, default
    )
