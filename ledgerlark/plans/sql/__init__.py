"""DuckDB statements that state what each query returns, one file per query.

They read the tables as views under their own names and serve as
independent checks of the Spark jobs: the SQL is written directly from each
query's definition, without the operators the jobs are built from.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
