"""Reference SQL definitions for validating job output with DuckDB.

A job's definition is the `.sql` file of the same name next to its code. Definitions query the landed
tables by name, and may reference the shared views in `plans/views` and the refresh jobs' definitions.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEW_PATHS = {
    path.stem: path for path in sorted(_PACKAGE_DIR.glob("plans/views/*.sql"))
}
_DEFINITION_PATHS = {
    path.stem: path
    for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
    if path.stem not in _VIEW_PATHS
}
_VIEW_PATHS |= {
    name: path
    for name, path in _DEFINITION_PATHS.items()
    if name.startswith("refresh_")
}


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(_DEFINITION_PATHS)


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views a statement depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name, path in _VIEW_PATHS.items():
        if re.search(rf"\b{name}\b", sql):
            view_sql = path.read_text(encoding="utf-8")
            dependencies |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return dependencies


def build_definition_sql(job_name: str) -> str:
    """Build a self-contained DuckDB query from a job's definition, inlining its views as CTEs."""
    query = _DEFINITION_PATHS[job_name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
