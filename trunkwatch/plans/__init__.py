"""Jobs and queries, organized by domain.

A *job* takes a session or a ``StreamJob``, followed by its sources, outputs and models, and returns a
``Report`` of counts. A *query* takes ``(spark, data_dir)`` and returns a DataFrame computed from the
tables in that directory; a query that wraps a job runs it end to end, writing to temporary
directories. Any public function in this package with one of these signatures is exposed through the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trunkwatch.streaming.job import Report

Query = Callable[[SparkSession, str], DataFrame]


def _discover_functions(
    matches_signature: Callable[[inspect.Signature], bool],
) -> dict[str, Callable]:
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    functions = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and matches_signature(inspect.signature(function))
    }
    return dict(sorted(functions.items()))


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return _discover_functions(
        lambda signature: list(signature.parameters) == ["spark", "data_dir"]
    )


def all_jobs() -> dict[str, Callable[..., Report]]:
    """Return all jobs in this package, keyed by name."""

    def is_job(signature: inspect.Signature) -> bool:
        return signature.return_annotation == Report and next(
            iter(signature.parameters)
        ) in ("spark", "job")

    return _discover_functions(is_job)
