"""Reference DuckDB SQL that defines the expected result of each query.

Each statement is stored in a ``sql`` folder next to the query's module and named after its function.
The statements favour clarity over speed, and the tests validate every query against its statement.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from tillwright.catalog import query_name


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query_name(query)}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
