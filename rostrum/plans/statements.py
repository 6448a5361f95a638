"""Load the SQL statement that specifies a job's result."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_job_sql(job: Callable) -> str | None:
    """Return the DuckDB SQL from `<job name>.sql` in the job's package, or None if it is missing."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
