"""SQL expressions for normalizing names, postal codes and addresses."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from tractwise.functions.parsing import trimmed
from tractwise.functions.sql import Sql, literal

POSTAL_CODE_LENGTH = 8

# Characters ignored when comparing names: accents, whitespace and common punctuation.
_IGNORED_IN_NAMES = r"[\p{M}\p{IsWhite_Space}\-.!?'()*`]"


def match_key(name: Sql) -> Sql:
    """Normalize a name for matching: "Pau d'Água" and "PAU-DAGUA" both become PAUDAGUA."""
    accented, unaccented = _build_accent_table()
    normalized = f"translate(upper({name}), {literal(accented)}, {literal(unaccented)})"
    return f"regexp_replace({normalized}, {literal(_IGNORED_IN_NAMES)}, '')"


def equals_ignore_case(text: Sql, expected: str) -> Sql:
    """Check whether the untrimmed text equals ``expected``, ignoring case."""
    pattern = rf"(?iu)^{re.escape(expected)}\z"
    return f"({text} RLIKE {literal(pattern)})"


def clean_name(name: Sql) -> Sql:
    """Trim a name, returning null if it is blank or a ``nan`` left by an upstream export."""
    text = trimmed(name)
    return f"IF({text} = '' OR {equals_ignore_case(text, 'nan')}, NULL, {text})"


def capitalize(text: Sql) -> Sql:
    """Uppercase the first character and lowercase the rest."""
    return f"concat(upper(substring({text}, 1, 1)), lower(substring({text}, 2)))"


def pad_postal_code(code: Sql) -> Sql:
    """Left-pad a postal code with zeros. Overlong codes are never truncated."""
    return f"lpad({code}, greatest(length({code}), {POSTAL_CODE_LENGTH}), '0')"


def clean_postal_code(text: Sql) -> Sql:
    """Extract and zero-pad the digits of a free-text postal code, or return null if it has none."""
    return pad_postal_code(f"nullif(regexp_replace({text}, '[^0-9]', ''), '')")


def format_address(parts: Iterable[Sql]) -> Sql:
    """Join address parts with commas. Nulls become empty strings to preserve field positions."""
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"concat_ws(', ', {coalesced_parts})"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the characters that decompose into one base plus combining marks, and their bases."""
    base_by_char = {}
    for char in map(chr, range(0x80, 0x10000)):
        if unicodedata.decomposition(char):
            decomposed = unicodedata.normalize("NFD", char)
            base = "".join(
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            )
            if len(base) == 1 and base != char:
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
