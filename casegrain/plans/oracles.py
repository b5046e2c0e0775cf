"""Reference SQL that states what a query returns, kept beside the jobs as ``sql/<name>.sql``.

The statements run in DuckDB over views named after the stored tables; tests compare
each job's DataFrame with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement ``sql/<name>.sql``."""
    return resources.files("casegrain.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference statements."""
    folder = resources.files("casegrain.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
