"""Reference DuckDB SQL for each job with exact results, over views named after the input tables.

The queries are written for clarity rather than scale, and the tests compare job output against them. In a query,
``{{name}}`` is a placeholder for another query, or for a SQL fragment from the ``shared`` directory.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a job's SQL with all placeholders recursively expanded."""
    job_file = _SQL_DIR / f"{name}.sql"
    template = (
        job_file if job_file.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
