"""Look up queries and their reference SQL definitions by name."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

TOPICS = (
    "model",
    "publish",
    "intake",
    "audits",
    "stop_lists",
    "stations",
    "service",
    "lookups",
    "network",
    "learned",
)

_USES_PREFIX = "-- uses:"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in query functions keyed by name, in topic order."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_definitions() -> dict[str, str]:
    entries = (
        entry for topic in TOPICS for entry in files(f"{__package__}.{topic}").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def definition_sql(name: str) -> str:
    """Return a single DuckDB statement that computes the query from the raw tables for the default study."""
    return with_definitions(_load_definitions()[name])


def _parse_dependencies(sql: str) -> list[str]:
    lines = (
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    )
    return [name.strip() for line in lines for name in line.split(",")]


def with_definitions(sql: str) -> str:
    """Prepend a CTE for each direct and transitive dependency declared in ``-- uses:`` lines."""
    resolved: dict[str, str] = {}

    def resolve_dependency(name: str) -> None:
        if name not in resolved:
            for dependency in _parse_dependencies(_load_definitions()[name]):
                resolve_dependency(dependency)
            resolved[name] = _load_definitions()[name]

    for name in _parse_dependencies(sql):
        resolve_dependency(name)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{definition})"
        for name, definition in resolved.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if resolved else sql
