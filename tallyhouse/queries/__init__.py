"""Named queries that run each job against the tables of a data folder.

Every query takes a session and either the folder or the table paths, and returns a DataFrame. Jobs
that write output use a new work folder under ``spark.checkpoint.dir``, and the query returns the
data read back from it.

Queries expressible in SQL have an equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.queries import analytics, audits, lake, reports, stages, streams

_SQL_DIR = resources.files(__name__) / "sql"


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (reports, stages, lake, audits, analytics, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB SQL for the named queries, which reads views named after the tables."""
    files = {name: _SQL_DIR / f"{name}.sql" for name in get_named_queries()}
    return {
        name: with_sql_terms(file.read_text())
        for name, file in files.items()
        if file.is_file()
    }


def with_sql_terms(query: str) -> str:
    """Prepend the shared CTEs in ``sql/terms.sql`` to ``query`` to form a complete statement."""
    return f"{(_SQL_DIR / 'terms.sql').read_text()}SELECT * FROM (\n{query})"
