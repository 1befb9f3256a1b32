"""DuckDB SQL equivalents of the named queries, used as reference implementations in tests.

``sql/<query>.sql`` defines one query over the input tables. A first line of ``-- uses: a, b``
includes ``sql/shared/a.sql`` and ``sql/shared/b.sql`` as CTEs with those names.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(
        path.name[:-4] for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")
    )


def equivalent_sql(query_name: str) -> str:
    """Return a query's SQL as one self-contained statement."""
    return with_shared_sql((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))


def with_shared_sql(sql: str) -> str:
    """Return the statement with its shared dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}
    statement = _resolve_dependencies(sql, ctes)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> str:
    """Add dependencies to ``ctes`` in topological order and return ``sql`` without its header."""
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, _, statement = sql.partition("\n")
    for cte_name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        if cte_name not in ctes:
            path = _SQL_DIR / "shared" / f"{cte_name}.sql"
            ctes[cte_name] = _resolve_dependencies(
                path.read_text(encoding="utf-8"), ctes
            )
    return statement
