"""Look-up of the named queries, and of the plain SQL that specifies their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The queries of these areas only read the models, so they can also run on a stored warehouse.
REPORT_AREAS = ("audits", "analytics", "network", "learning")
AREAS = ("sources", "models", "plans", "streaming", *REPORT_AREAS)


def get_area_queries(area: str) -> dict[str, Query]:
    """The public functions of an area's ``queries`` module, by name."""
    module = import_module(f"docklane.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    """Every query, as a function of a session and a folder of raw tables."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_report_queries() -> dict[str, Query]:
    """The queries that also take ``StoredViews`` in place of the folder."""
    return {
        name: query
        for area in REPORT_AREAS
        for name, query in get_area_queries(area).items()
    }


@cache
def sql_files() -> dict[str, str]:
    """The text of every ``sql/<name>.sql`` in the package, by name."""
    folders = (resources.files("docklane") / area / "sql" for area in AREAS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def load_reference_sql(name: str) -> str:
    """One DuckDB statement over the raw tables that gives the rows of the query ``name``.

    In a file, ``{{other}}`` stands for the statement in the file of that name.
    """
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda used: f"(\n{load_reference_sql(used[1])})",
        sql_files()[name],
    )
