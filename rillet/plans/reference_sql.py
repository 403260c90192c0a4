"""Reference SQL for the batch jobs, one ``.sql`` file per job in ``sql/``.

Each file states a job's result in plain SQL (DuckDB dialect) over views
named after the tables (``person_records``, ``wire_records``, ``events``,
``log_events``, ``log_lines``, ``timer_cancels``). The tests run both and
compare the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("rillet.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("rillet.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
