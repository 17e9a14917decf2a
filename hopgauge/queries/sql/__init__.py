"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

Each SQL file is named after a query. ``partial`` covers the deterministic parts of results that
are not fully specified, and ``shared`` holds the views that the statements depend on.
"""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named SQL file as a single SELECT over the input tables, including required views."""
    return prepend_views((_SQL_FOLDER / f"{name}.sql").read_text("utf-8"))


def prepend_views(select_sql: str) -> str:
    """Prepend the shared views that a SELECT depends on as CTEs, in dependency order."""
    shared_views = {
        path.stem: path.read_text("utf-8") for path in _SQL_FOLDER.glob("shared/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in shared_views and dependency not in ctes:
                add_cte(dependency, shared_views[dependency])
        ctes[name] = f"{name} AS (\n{textwrap.indent(sql, '  ')})"

    add_cte("result", select_sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"
