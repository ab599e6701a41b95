"""Reference SQL for the jobs, as plain DuckDB queries over the landed tables.

Each ``<job>.sql`` holds the final SELECT of one job; ``stages.sql`` holds the
shared stages (clean lines, clean rates, merged, priced, star, statement,
reconciliation) as common table expressions.  The test suite runs these with
DuckDB over the same Parquet files and compares the results with the Spark
jobs row for row.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "stages.sql"
    )


def reference_sql(job: str) -> str:
    """The complete reference query of ``job`` (stages plus its final SELECT)."""
    return _read("stages.sql") + "\n" + _read(f"{job}.sql")
