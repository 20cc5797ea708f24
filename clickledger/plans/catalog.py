"""Registry of predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickledger import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions in this package whose first parameters are ``spark, data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            ):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return dict(sorted(queries.items()))
