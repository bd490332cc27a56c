"""Discovery of the library's queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright import plans

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions under ``martwright.plans``, excluding ``read_`` helpers."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            takes_data_dir = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if takes_data_dir and not name.startswith(("_", "read_")):
                queries[name] = function
    return queries
