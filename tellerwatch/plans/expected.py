"""DuckDB reference queries for the expected job results, written for clarity rather than scale."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).with_name("shared_tables.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path to a job's reference query, which exists only for jobs expressible in SQL."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def with_shared_tables(query: str) -> str:
    """Wrap a query so it can reference the derived tables in ``shared_tables.sql``."""
    return f"{_SHARED_TABLES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_expected_sql(job: Callable) -> str:
    """Return a job's self-contained reference query over views named after the input tables."""
    return with_shared_tables(get_sql_path(job).read_text("utf-8"))
