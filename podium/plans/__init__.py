"""Predefined queries over a directory of input tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write data also
take an `output` directory, defaulting to a new one under `spark.checkpoint.dir`. Each `<name>_sql`
module holds the equivalent DuckDB SQL, which the queries are tested against.
"""

import inspect
from collections.abc import Callable

from podium.plans import (
    coding,
    coding_sql,
    feeds,
    feeds_sql,
    games,
    games_sql,
    live,
    live_sql,
    models,
    steps,
    steps_sql,
)


def catalog() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (games, coding, feeds, live, models, steps)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql() -> dict[str, str]:
    """Return each query's DuckDB SQL, if any. The SQL reads views named after the input tables."""
    return {
        name: getattr(module, name.upper())
        for name in catalog()
        for module in (games_sql, coding_sql, feeds_sql, live_sql, steps_sql)
        if hasattr(module, name.upper())
    }
