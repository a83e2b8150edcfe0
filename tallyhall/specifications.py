"""Reference SQL queries that define the expected output of jobs.

A job whose result can be specified exactly has a `<job>.sql` file next to its module. The queries use
DuckDB's dialect, reference the input tables by name and favour readability over performance. The
tests compare each job's output with its reference query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for `job` with its default settings, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
