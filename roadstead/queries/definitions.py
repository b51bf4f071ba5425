"""Reference definitions of the queries, written in DuckDB SQL over an archive's tables.

The statements in ``sql/`` use straightforward windows and joins with no tuning for scale, which
makes them an independent check of the Spark jobs. A statement declares its dependencies on its
first line, in the form ``-- uses: a, b``.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates, samples and fitted models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies included as CTEs."""
    statements: dict[str, str] = {}

    def add_statement(query_name: str) -> None:
        sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
        first_line, _, body = sql.partition("\n")
        if first_line.startswith(_USES_DIRECTIVE):
            sql = body
            for dependency in (
                first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                if dependency not in statements:
                    add_statement(dependency)
        statements[query_name] = sql

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
