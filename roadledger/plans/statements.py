"""Load the SQL statement that specifies a job's result."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_job_sql(job: Callable) -> str | None:
    """Read `<job name>.sql` from the folder of the job's module, or return None if absent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
