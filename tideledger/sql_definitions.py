"""Reference SQL implementations of the jobs, written for DuckDB in the UTC time zone.

Each package's ``sql`` directory has one file per query. The queries favour readability over
scalability, and the tests compare every job with its reference query. Three directives support reuse:

* a line ``-- uses: a, b`` makes queries a and b available as CTEs;
* ``{anew:a}`` inlines query a and its dependencies, evaluated against the tables in the enclosing
  scope, and ``{anew:a given b}`` also resolves b from that scope;
* ``{strip:x}`` trims leading and trailing Unicode whitespace from x.
"""

import re
from functools import cache
from pathlib import Path

_STRIP_SQL_TEMPLATE = (
    r"regexp_replace(%s, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"
)


def list_query_names() -> frozenset[str]:
    """Return the names of all queries with a SQL file, including shared CTEs."""
    return frozenset(_load_sql_files())


def build_query(name: str, outer_cte: str | None = None) -> str:
    """Build a single SQL statement for the named query, over views named after the raw tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name, outer_cte)
    )
    ctes = re.sub(
        r"\{anew:(\w+)(?: given (\w+))?\}",
        lambda match: build_query(*match.groups()),
        ctes,
    )
    ctes = re.sub(
        r"\{strip:(.+?)\}", lambda match: _STRIP_SQL_TEMPLATE % match[1], ctes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, outer_cte: str | None) -> list[str]:
    headers = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    dependencies = [
        dep for header in headers for dep in header.split(", ") if dep != outer_cte
    ]
    return list(
        dict.fromkeys(
            [
                cte
                for dep in dependencies
                for cte in _resolve_dependencies(dep, outer_cte)
            ]
            + [name]
        )
    )
