"""DuckDB reference SQL for validating query results independently of Spark.

Each statement is stored in the `sql` directory next to its query and may use the views in `sql/shared_views.sql`.
It runs against the extract tables, which are registered as views with the same names.
"""

from __future__ import annotations

from importlib.resources import files


def load_crosscheck_sql(package: str, name: str) -> str:
    """Load the SQL statement `name` from `package` and prepend the shared view definitions."""
    return with_shared_views(_read_sql(package, name))


def with_shared_views(statement: str) -> str:
    return f"{_read_sql('wardledger', 'shared_views')}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
