"""Reference SQL definitions of the queries.

Each package's ``sql`` directory holds one DuckDB statement per query that defines its result without
optimizing for scale. The statements serve as documentation and provide the expected results in tests. Each
declares its shared view dependencies in a ``-- uses: a, b`` line; the views are defined in ``sources/sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(query: Callable) -> bool:
    return _get_sql_file(query).is_file()


def load_sql_definition(query: Callable) -> str:
    """Return a query's SQL over the tables of a data directory, with shared views inlined as CTEs."""
    statement = _get_sql_file(query).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _get_sql_file(query: Callable) -> Traversable:
    package, _, _ = query.__module__.rpartition(".")
    return files(package) / "sql" / f"{query.__name__}.sql"


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of each shared view a statement transitively uses, keyed by name in dependency order."""
    views: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            view_sql = (files("tramline.sources") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
