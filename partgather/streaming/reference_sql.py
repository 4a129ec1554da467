"""Reference SQL of the standing jobs: what each job's output holds once the
whole input has streamed in (messages arriving in seq order). Same format as
:mod:`partgather.plans.reference_sql`."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
