"""Discovery of the named queries that run on a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_DOMAINS = ("ledger", "statements", "listening", "contacts")


def discover_queries() -> dict[str, Query]:
    """Return the public functions in each domain's ``queries`` and ``steps`` modules, by name."""
    modules = [
        import_module(f"tallyhouse.plans.{domain}.{submodule}")
        for submodule in ("queries", "steps")
        for domain in _DOMAINS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameter names and types, excluding the session and data directory."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    return {param.name: param.annotation for param in optional_params}
