"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor clarity over scalability, and the tests compare query results against them.
Each query's SQL is stored in ``sql/<function name>.sql`` next to its module. A ``-- uses: a, b``
line declares dependencies on shared CTEs, which are files in the ``sql`` folders under ``plans``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent / "plans"


def to_standalone_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement for a query, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)$", sql))
        ):
            if name not in ctes:
                (path,) = _PLANS_DIR.glob(f"*/sql/{name}.sql")
                body = path.read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement}\n)"
