"""The packhouse jobs.

Each public job is a function of ``(spark, root, **parameters)`` that reads
the tables under ``root`` and returns a DataFrame; the DataFrame-level stage
functions it is built from take and return DataFrames, so they can be reused
and tested on small inputs. Where a job's result can also be stated as plain
SQL, the statement sits beside the module as ``<job>.sql`` and serves as an
independent check (see ``reference_sql``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The plain-SQL statement of a job's result, when there is one."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
