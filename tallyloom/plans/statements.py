"""DuckDB reference statements that compute each plan's expected output. Tests compare them with the Spark results.

The statements are stored in the ``sql`` directory next to each plan. ``${name}`` in a statement expands to the
statement ``name`` as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Return a statement's SQL over the raw input tables, with all includes expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
