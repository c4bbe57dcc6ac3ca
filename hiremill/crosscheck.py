"""Load independent DuckDB SQL reference implementations of the queries.

Each lives in the ``sql`` folder next to its query and defines the expected result, without being
optimised for scale. Tests run them on the input tables and compare the results. A statement
declares its dependencies in a line such as ``-- uses: staged_postings, skill_sets``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL statement with all of its dependencies."""
    return prepend_dependency_ctes(_read_sql_file(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            dependencies |= {
                **_resolve_dependencies(_read_sql_file(name)),
                name: _read_sql_file(name),
            }
    return dependencies


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
