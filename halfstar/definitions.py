"""Reference definitions of the jobs, written as plain row-level SQL in the DuckDB dialect.

A job's definition is in ``sql/<job>.sql`` next to its module. Jobs never execute it: it serves as
documentation and as a test oracle. A ``{{name}}`` placeholder expands to the text of ``name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def get_sql_definition(job: Callable[..., object]) -> str | None:
    """Return the reference query that computes the job's result from the input tables, if any."""
    sql_dir = Path(inspect.getfile(job)).parent / "sql"
    return (
        load_sql(job.__name__, sql_dir)
        if (sql_dir / f"{job.__name__}.sql").exists()
        else None
    )


def load_sql(name: str, sql_dir: Path = _SHARED_SQL_DIR) -> str:
    """Load a SQL definition and recursively expand its placeholders."""
    path = sql_dir / f"{name}.sql"
    template = (path if path.exists() else _SHARED_SQL_DIR / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql(match[1], sql_dir)}", template
    )
