"""Catalog of built-in audit queries: public functions in the job packages that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "detections",
    "explore",
    "graph",
    "hunts",
    "learning",
    "maintenance",
    "plans",
    "quality",
    "sketches",
    "sources",
    "streaming",
    "triage",
    "tuning",
    "visibility",
)


def discover_queries() -> dict[str, Query]:
    """Return the built-in queries keyed by name, in module order."""
    packages = [importlib.import_module(f"auditsift.{name}") for name in QUERY_PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_helper = function.__name__.startswith(("_", "load_"))
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and not is_helper
    )
