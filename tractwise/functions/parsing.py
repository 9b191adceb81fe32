"""Lenient parsing of raw strings. Malformed input never raises, and missing values become null."""

from tractwise.functions.sql import Sql, literal

_WHITESPACE = " \t\r\n"
NOT_OFFERED = "--"


def trimmed(text: Sql) -> Sql:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def trim_to_null(text: Sql) -> Sql:
    """Trim a string, returning null if the result is empty."""
    return f"nullif({trimmed(text)}, '')"


def null_if_not_offered(cell: Sql) -> Sql:
    """Replace the spreadsheet placeholder for an education stage that is not offered with null."""
    return f"nullif({cell}, {literal(NOT_OFFERED)})"


def number(text: Sql, decimal_comma: bool = False) -> Sql:
    """Parse a plain decimal number as a double; null otherwise, including ``nan`` and ``1d``."""
    normalised = f"replace({text}, ',', '.')" if decimal_comma else text
    return (
        f"IF({_is_number(text, decimal_comma)}, try_cast({normalised} AS double), NULL)"
    )


def whole(text: Sql) -> Sql:
    """Parse a number as a bigint, truncating toward zero: ``7.9`` is 7 and ``25.0`` is 25."""
    return f"IF({_is_number(text)}, try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"


def flag(text: Sql) -> Sql:
    """Parse a 0/1 flag as a boolean: null stays null, empty and zero are false, all else is true."""
    return f"coalesce({whole(text)} != 0, {text} != '')"


def finite(value: Sql) -> Sql:
    """Replace NaN and infinity with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def null_if_zero(value: Sql) -> Sql:
    """Replace 0 (the source's sentinel for "not reported") and non-finite values with null."""
    return f"IF({value} != 0, {finite(value)}, NULL)"


def _is_number(text: Sql, decimal_comma: bool = False) -> Sql:
    separator = "[.,]" if decimal_comma else "[.]"
    pattern = (
        rf"^[{_WHITESPACE}]*-?[0-9]{{1,12}}(?:{separator}[0-9]+)?[{_WHITESPACE}]*\z"
    )
    return f"{text} RLIKE {literal(pattern)}"
