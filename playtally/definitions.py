"""The plain-SQL definitions that queries are tested against.

Where SQL can state a query's result, a DuckDB statement named after the query lies beside its code. A
line ``-- uses: a, b`` names other statements of the library that it reads as tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(query: Callable) -> str | None:
    """One self-contained statement over the tables of a data folder, or None if the query has none."""
    files = {path.stem: path for path in _PACKAGE_DIR.glob("*/*.sql")}
    if query.__name__ not in files:
        return None
    parts: dict[str, str] = {}

    def include(name: str) -> None:
        text = files[name].read_text(encoding="utf-8")
        for line in _USES_DIRECTIVE_PATTERN.findall(text):
            for used in line.split(", "):
                include(used)
        parts.setdefault(name, f"{name} AS (\n{text})")

    include(query.__name__)
    return "WITH " + ",\n".join(parts.values()) + f"\nSELECT * FROM {query.__name__}"
