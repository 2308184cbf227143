"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code it describes and defines the expected output for the
example shop, favoring simplicity over scalability. The tests compare job outputs against them.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a single query over the input tables, with ``name`` and its dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = set(
            re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        dependencies[current] = sorted(referenced_tables & sql_by_name.keys())
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
