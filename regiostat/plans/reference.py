"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

Each file is an independent statement of what its job returns, written in
DuckDB's dialect over the raw tables registered as views under their own
names. The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """The jobs that have a reference statement."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
