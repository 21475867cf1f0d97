"""Ready-to-run plans over a warehouse directory of Parquet tables.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write data also take
``output``, a directory that defaults to a new one in the cluster's shared storage. Each module has a
companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_MODULES = (
    "crawl",
    "ingest",
    "indexing",
    "search",
    "corpus",
    "words",
    "entities",
    "streams",
    "learning",
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans (the public functions of the plan modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
