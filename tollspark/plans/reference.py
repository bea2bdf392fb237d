"""Reference SQL of the jobs, for DuckDB over the input tables.

The tables are registered as views under their own names. Each statement
states a job's result independently of the Spark plan, so tests can compare
the two. Statements live beside the jobs: as ``<name>.sql`` files in this
folder, or as ``<NAME>_SQL`` constants of the job's module.
"""

from __future__ import annotations

from importlib import resources


def sql_file(name: str) -> str:
    """Text of the ``<name>.sql`` file next to the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
