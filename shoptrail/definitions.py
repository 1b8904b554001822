"""Reference SQL definitions of the queries, written in DuckDB's dialect against the stored table names.

They are written for clarity, not for scale, and the tests validate the Spark code against them. Each is
in the `sql/` directory of its query's package. `{{name}}` expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates, samples and models can't be defined in SQL."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the query's SQL as a self-contained statement, with placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
