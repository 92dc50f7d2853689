"""Discovery of the built-in analyses and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from basketweave import queries

Analysis = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "datasets", "sql")


def discover_analyses() -> dict[str, Analysis]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _iter_query_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_sql_statements() -> dict[str, str]:
    """Return every ``<NAME>_SQL`` constant, keyed by analysis name."""
    return {
        name.removesuffix("_SQL").lower(): statement
        for module in _iter_query_modules()
        for name, statement in vars(module).items()
        if name.endswith("_SQL")
    }


def _iter_query_modules() -> Iterator[ModuleType]:
    for module in pkgutil.iter_modules(queries.__path__):
        if module.name not in _HELPER_MODULES:
            yield importlib.import_module(f"{queries.__name__}.{module.name}")
