"""Reference DuckDB SQL for the built-in queries, independent of the Spark implementation.

Each query's SQL lives in `sql/<query>.sql` next to its module and can reference the shared CTEs
in this directory as tables. The tests validate the Spark jobs against these statements.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_DIR = Path(__file__).parent


def sql_definition(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL, or None if it has no exact SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_ctes(sql_path.read_text(encoding="utf-8")) if sql_path.exists() else None
    )


def with_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references."""
    ctes = _resolve_ctes(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that the statement references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        sql_path = _CTE_DIR / f"{name}.sql"
        if sql_path.exists():
            body = sql_path.read_text(encoding="utf-8")
            ctes |= {**_resolve_ctes(body), name: body}
    return ctes
