"""Predefined jobs over one week of trades, 3 to 9 March 2025.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` contains the input datasets, and
returns a DataFrame. Jobs create their tables, logs and checkpoints in a scratch directory under
``spark.checkpoint.dir``. DuckDB reference SQL defined next to a job produces the same result, or the
columns of it that do not depend on file layout; the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("common", "sql_parts")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _HELPER_MODULES
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return a job's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
