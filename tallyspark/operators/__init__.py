"""DataFrame-to-DataFrame operators of the analytics library."""

from __future__ import annotations

import re
from datetime import date
from importlib import resources

from ..config import DEFAULT_REPORT


def reference_sql(name: str, as_of: str | None = None) -> str:
    """DuckDB SQL stating what a report returns, kept beside the report's code.

    Written independently of the Spark plans and used by the test suite to
    check them over the same tables. ``{other}`` in a file stands for the rows of
    another report, and ``{other 2026-04-01}`` for its rows at that run date.
    """
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    text = re.sub(r"\{(\w+)(?: ([\d-]+))?\}", lambda m: f"(\n{reference_sql(m[1], m[2]).rstrip().rstrip(';')}\n)", text)
    if as_of is None:
        return text
    # Dates that follow from the run date: itself, its month, its week and the first day of new connections.
    usual, other = DEFAULT_REPORT, DEFAULT_REPORT.at(date.fromisoformat(as_of))
    days = {str(f(usual)): str(f(other)) for f in (lambda c: c.as_of, lambda c: c.snapshot_month, lambda c: c.active_week, lambda c: c.adds_from)}
    return re.sub(r"DATE '([\d-]+)'", lambda m: f"DATE '{days.get(m[1], m[1])}'", text)


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
