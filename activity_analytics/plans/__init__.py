"""Query plans of the activity analytics engine.

``reference_sql(name)`` returns a plain-SQL statement of what the query
``name`` computes with its default parameters, for checking a plan against
an independent SQL engine over the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
