"""Reference implementations of the jobs in DuckDB SQL, used for testing.

Each ``.sql`` file is stored next to its job and named after its result. It reads the ingestion
tables and may reference other statements by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_files()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for the named job."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
