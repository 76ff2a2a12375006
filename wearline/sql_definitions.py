"""Reference DuckDB queries that define each exact job's expected output from the input tables.

The statements in `plans/sql` and `streaming/sql` are concise, single-node equivalents of the jobs
of the same name. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("wearline.plans") / "sql", files("wearline.streaming") / "sql")
_VIEWS_DIR = _SQL_DIRS[0] / "views"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definitions() -> dict[str, str]:
    """Map each job name to a SQL statement that depends only on the input tables."""
    return {
        file.name.removesuffix(".sql"): _inline_views(file.read_text(encoding="utf-8"))
        for sql_dir in _SQL_DIRS
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def _inline_views(statement: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively load the shared views named in a statement's `-- uses:` line, in dependency order."""
    views: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            body = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(body), name: body}
    return views
