"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hotzones.plans import (
    demand,
    fitting,
    monitoring,
    reading_streams,
    readings,
    records,
    trip_files,
    zone_quality,
)

_QUERY_MODULES = (
    monitoring,
    records,
    readings,
    reading_streams,
    trip_files,
    demand,
    zone_quality,
    fitting,
)


class Query(NamedTuple):
    """A query function, its docstring summary line and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a `Query` for each public function defined in the query modules, keyed by name."""
    return {
        name: Query(
            func,
            func.__doc__.splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and name[0] != "_"
    }
