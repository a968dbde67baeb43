"""Expected SQL for the jobs, in DuckDB's dialect, one file per query.

Each file states what a job returns over the tables registered as views
under their table names (``access_levels``, ``supply_levels``,
``access_lines``, ``supply_lines``).  Tests run them with DuckDB and compare
the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have expected SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def expected_sql(name: str) -> str:
    """The expected SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
