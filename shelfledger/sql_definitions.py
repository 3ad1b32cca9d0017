"""Reference implementations of the Spark jobs in plain DuckDB SQL.

Each package keeps these definitions in its ``sql`` folder, one file per result. They favour
readability over scalability, and the tests compare the Spark output against them. A
definition may select from other definitions by their file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def get_definition(name: str) -> str:
    """Return a standalone query that computes the named result from the raw tables."""
    return build_standalone_query(_load_definitions()[name])


def build_standalone_query(query: str) -> str:
    """Prepend all definitions that a query depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if has_definition(name) and name not in ctes:
                collect_dependencies(_load_definitions()[name])
                ctes[name] = f"{name} AS (\n{_load_definitions()[name]})"

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
