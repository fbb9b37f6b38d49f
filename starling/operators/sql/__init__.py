"""Reference SQL (DuckDB dialect) stating what several analyses return, used to test them.

Each file is named for what it computes and runs over views named after the raw tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
