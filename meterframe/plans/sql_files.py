"""Plain SQL statements of what some jobs compute, kept beside them as tests of the jobs."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def compose(final: str, *views: str) -> str:
    """One statement: the named statements as common table expressions, then ``final``.

    Views are given in dependency order; each may use the ones before it.
    """
    if not views:
        return read_sql(final)
    ctes = ",\n".join(f"{v} AS (\n{read_sql(v)}\n)" for v in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{read_sql(final)}\n)"
