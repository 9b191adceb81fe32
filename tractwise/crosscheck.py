"""Brute-force DuckDB reference queries for cross-checking job results in tests and audits.

Each query lives in a ``sql`` folder next to its job and runs against views named after the input
tables. A query can declare dependencies on other queries in a ``-- uses:`` line and call the macros
below as ``$name(argument; argument)``.
"""

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {
    "trim": "trim({0}, ' ' || chr(9) || chr(10) || chr(13))",
    "number": "try_cast(regexp_extract($trim({0}), '^-?[0-9]{{1,12}}([.][0-9]+)?$') AS DOUBLE)",
    "whole": "trunc($number({0}))::BIGINT",
    "finite": "(CASE WHEN isfinite({0}) THEN {0} END)",
    "valid": "coalesce(abs($finite({0})) <= 180 AND abs($finite({1})) <= 90, false)",
    "share": "(CASE WHEN {1} > 0 THEN round_even(({0})::DOUBLE / ({1}) * 100 * 10, 0) / 10 END)",
    "sum": "coalesce(list_sum([{0}]), 0)",
    "snap": "(CASE WHEN abs({0}) < 1e-6 THEN 0 ELSE {0} END)",
    "regional": "({0} IN ('MA', 'PI', 'CE', 'RN', 'PB', 'PE', 'AL', 'SE', 'BA'))",
    "match_key": r"regexp_replace(strip_accents(upper({0})), '[-.!?''()*`\pZ\t-\r\x85]', '', 'g')",
}

# Matches a macro call whose arguments nest parentheses at most two levels deep.
_MACRO_CALL = re.compile(r"\$(\w+)\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)")


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named job or intermediate table."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    num_expanded = 1
    while num_expanded:
        sql, num_expanded = _MACRO_CALL.subn(
            lambda match: _SQL_MACROS[match[1]].format(*match[2].split(";")), sql
        )
    return sql


@cache
def available() -> dict[str, Path]:
    """Return the path of each reference query, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def _read_sql(name: str) -> str:
    return available()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
