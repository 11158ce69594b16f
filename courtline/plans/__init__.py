"""Jobs: read named tables from a source folder, run operators, publish results.

Each ``run_*`` function takes ``(spark, source_dir, ...)`` and returns the
job's result as a DataFrame. ``reference_sql(name)`` returns the independent
SQL statement of a job's result, used to cross-check it on another engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text of ``<name>.sql`` beside the jobs, over views named like the source tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
