"""Query registry. A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "schedule",
    "routes",
    "fleet",
    "network",
    "models",
    "stages",
)


def get_package_queries(package: str) -> dict[str, Query]:
    module = import_module(f"tramline.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
