"""Registry of named queries and, where available, their equivalent reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from picturemill.plans import collection, images, streams, tags, users

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (images, collection, tags, users, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = resources.files("picturemill.plans") / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Build a brute-force DuckDB statement over the input tables that returns the same rows as the named query.

    A SQL file may reference other SQL files by name; these are included as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                dependency != cte_name
                and dependency not in ctes
                and has_sql(dependency)
            ):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
