"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables as views.

Each file is named after the job whose result it states; tests run it with
DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
