"""Reference SQL definitions of job outputs, used as documentation and for cross-checking in DuckDB.

Each query is stored in ``<name>.sql`` next to the code it describes and references the input tables by
name. An ``${other}`` placeholder includes another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the named SQL definition, recursively expanding its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
