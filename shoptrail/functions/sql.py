"""Literal and alias helpers for Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping backslashes, quotes and ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether ``value`` is one of the strings in ``options``."""
    literals = ", ".join(quote(option) for option in options)
    return f"{value} IN ({literals})" if literals else "false"


def coalesce_string(value: str, default: str) -> str:
    """Return ``value``, or the string literal ``default`` if it is null."""
    return f"coalesce({value}, {quote(default)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping from keyword arguments, for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def format_per_column(template: str, names: Iterable[str]) -> dict[str, str]:
    """Map each column name to ``template`` with the name substituted for ``{}``, e.g. ``max({})``."""
    return {name: template.replace("{}", name) for name in names}
