"""Builders for row-level Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL string for use in
``selectExpr``, ``where`` or ``spark.sql``. The expressions use only built-in functions, never
raise on malformed input and do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` arguments to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_pushdown_barrier(**expressions: str) -> str:
    """Build a ``selectExpr`` item that adds expensive columns and prevents their recomputation.

    Spark pushes a filter on a derived column below its projection by duplicating the expression,
    and every join adds such filters. Filters on a generator's output cannot be pushed down.
    """
    values = ", ".join(expressions.values())
    names = ", ".join(expressions)
    return f"stack(1, {values}) AS ({names})"


def count_where(condition: str) -> str:
    """Count matching rows in ``observe``, avoiding the extra row copy that ``count_if`` incurs."""
    return f"count(IF({condition}, 1, NULL))"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL literals for ``array(...)`` or ``IN (...)``."""
    return ", ".join(map(literal, values))
