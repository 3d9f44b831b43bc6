"""Reference SQL definitions of the job results.

Each job has a ``<job>.sql`` file next to it that computes its result under the default settings.
The queries are written for DuckDB and favor clarity over scalability. They serve as a readable
specification, and the tests compare job output against them. In a file, ``{{name}}`` expands to
another definition in parentheses, and ``{{>name}}`` expands to it without parentheses.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def get_definition(name: str) -> str:
    """Return the fully expanded SQL query, which reads views named after the billing tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"\{\{>(\w+)\}\}", lambda match: f"\n{get_definition(match[1])}", sql)
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_definition(match[1])})", sql
    )
