"""Load a query's DuckDB reference SQL. Requires a source checkout, as it is not packaged."""

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str | None:
    """Return the SQL from a query's ``.sql`` file, or None if it has no exact expected result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        prepend_parsed_tables(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )


def prepend_parsed_tables(statement: str) -> str:
    """Prepend the shared definitions in ``parsed_tables.sql`` to a SQL statement."""
    shared_sql = (
        Path(__file__).with_name("parsed_tables.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"
