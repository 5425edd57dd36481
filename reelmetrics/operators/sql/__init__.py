"""DuckDB statements that restate what some jobs return, used to test them.

Each ``<job>.sql`` file is written independently of the Spark code, over views
named after the tables, and states the job's result in plain SQL.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text that restates job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL restatement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
