"""End-to-end jobs and one function per named query.

``sql/<query>.sql`` holds, for most queries, the same result written as plain SQL over the
source tables (registered as views under their table names). It states what the query
returns independently of the Spark plan, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name`` from ``plans/sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
