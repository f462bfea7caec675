"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file in `sql/` is a single SELECT over the input tables. It can reference other SQL files
as tables by declaring them as dependencies in a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def exists(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load(name: str) -> str:
    """Load the SQL for `name` as a single statement that depends only on the input tables."""
    return prepend_ctes(_read(name))


def prepend_ctes(query: str) -> str:
    """Prepend the transitive dependencies of `query` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses:(.*)", sql, re.MULTILINE):
            for name in re.findall(r"\w+", line):
                collect_dependencies(_read(name))
                ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{_read(name)})")

    collect_dependencies(query)
    with_clause = "WITH " + ",\n".join(ctes.values()) if ctes else ""
    return f"{with_clause}\nSELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
