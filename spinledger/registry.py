"""Registry of queries that can be run by name: public functions that take ``(spark, source)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("reports", "models", "jobs", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return all reports, models, jobs and streams, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"spinledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, value in vars(module).items():
                if not name.startswith("_") and _is_query(value, module_info.name):
                    queries[name] = value
    return queries


def _is_query(value: object, module_name: str) -> bool:
    if not inspect.isfunction(value) or value.__module__ != module_name:
        return False
    parameters = inspect.signature(value).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]
