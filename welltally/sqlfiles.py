"""Loader for the DuckDB reference SQL that specifies what each query computes.

Each statement is in the ``sql`` folder next to its query, and the tests compare their results.
Leading ``-- uses: a, b`` lines declare the other statements that it reads as tables; ``a as t``
substitutes statement ``a`` for the table ``t`` in all subsequent statements.
"""

from __future__ import annotations

from itertools import takewhile
from pathlib import Path

USES_PREFIX = "-- uses:"
STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_sql(name: str) -> str:
    """Return the statement ``name`` as a single query, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(f"{table} AS (\n{text})" for table, text in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(entry: str, statements: dict[str, str]) -> None:
    name, _, alias = entry.partition(" as ")
    text = STATEMENT_FILES[name].read_text(encoding="utf-8")
    for line in takewhile(lambda line: line.startswith(USES_PREFIX), text.splitlines()):
        for dependency in line.removeprefix(USES_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), statements)
    statements.setdefault(alias or name, text)
