"""Predefined queries that use the study's default settings.

Each takes a SparkSession and a directory of input tables, and returns a DataFrame. Queries that write tables
use a new directory under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with reference
implementations in plain DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "profile",
    "comments",
    "communities",
    "clustering",
    "clusters",
    "training",
    "evaluation",
    "exchange",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
