"""Reference SQL for cross-checking query results with DuckDB.

Each package stores its statements in its `sql` directory, named after the result. They are written
for clarity and are independent of the Spark code. A statement may select from another by name, and
may call a macro from `functions/sql` as `@name(column)`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_sql(name: str) -> str:
    def expand_macro(match: re.Match) -> str:
        return f"({_load_sql(match[1]).replace('$value', match[2])})"

    return re.sub(
        r"@(\w+)\(([\w$]+)\)",
        expand_macro,
        _find_sql_files()[name].read_text("utf-8").strip(),
    )


def _inputs(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql(name))
        if table in _find_sql_files()
    ]
    return list(
        dict.fromkeys(dep for table in direct_deps for dep in (*_inputs(table), table))
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of all reference SQL queries, excluding macros."""
    return sorted(
        name
        for name, path in _find_sql_files().items()
        if path.parts[-3] != "functions"
    )


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql(cte)}\n)" for cte in (*_inputs(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
