"""Registry of built-in queries and their reference SQL definitions.

Each topic package has a ``queries`` module whose public functions take a SparkSession and a
directory of input tables. For queries with an exact result, the package's ``sql/<query>.sql``
defines that result in DuckDB SQL, independently of the Spark implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "plans",
    "quality",
    "reports",
    "audience",
    "catalogue",
    "deliveries",
    "upkeep",
    "streaming",
    "estimates",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in topic order."""
    modules = (import_module(f"playledger.{topic}.queries") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over the input tables, or None if it has none.

    Definitions in ``TOPICS`` depend on shared play views, which are prepended to the statement.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text("utf-8")
    if package.rpartition(".")[2] not in TOPICS:
        return statement
    views_file = resources.files("playledger.operators") / "sql" / "play_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{statement})"
