"""Reference implementations of the queries in DuckDB SQL, used for testing.

Each file is named after its query. The statements reference tables by name and may use the common
table expressions (CTEs) in `current_rows.sql`.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_NAME = "current_rows"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    sql_names = [
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return sorted(name for name in sql_names if name != _SHARED_SQL_NAME)


def load_sql(name: str) -> str:
    """Load a query's SQL with the shared CTEs prepended."""
    shared_ctes, query = (
        (files(__name__) / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in (_SHARED_SQL_NAME, name)
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"
