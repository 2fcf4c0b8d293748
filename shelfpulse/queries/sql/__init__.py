"""DuckDB SQL reference implementations used to independently verify the query results.

Each file contains one ``SELECT`` that can reference the input tables and other files' results by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_statements() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = (
        dep
        for source in sources
        if source in _load_statements()
        for dep in _resolve_dependencies(source)
    )
    return list(dict.fromkeys([*dependencies, name]))


def names() -> list[str]:
    """Return all statement names, including those of shared intermediate results."""
    return sorted(_load_statements())


def build_statement(name: str) -> str:
    """Build a self-contained statement for ``name`` that requires only the input tables as views."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
