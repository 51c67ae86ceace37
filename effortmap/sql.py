"""Reference SQL implementations of the queries, which the tests run on DuckDB.

Each ``.sql`` file is stored next to the query of the same name. It reads the input tables and any
other statements that it declares as dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a query has a reference SQL file."""
    return name in _SQL_FILES


def standalone_sql(name: str) -> str:
    """Build one query over the input tables, inlining the statement's dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_with_dependencies(dependency.strip())
        statements.setdefault(statement_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
