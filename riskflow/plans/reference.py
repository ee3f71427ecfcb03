"""Reference SQL of the deterministic jobs, for checking them on a second engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over views
named after the tables) what the job of the same name returns.  The tests run
both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    files = resources.files("riskflow.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("riskflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
