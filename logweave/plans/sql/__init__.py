"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes, over the platform's tables registered as
views under their own names, the same rows as the job of that name.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {n: load(n) for n in names()}
