"""Reference SQL kept beside the jobs, as an independent statement of what
some jobs return. Each ``<job>.sql`` file in this folder is plain SQL over
the tables registered as views under their own names (DuckDB dialect)."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
