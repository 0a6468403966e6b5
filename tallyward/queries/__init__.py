"""Predefined queries: functions of ``(spark, data_dir)``, where ``data_dir`` contains the Parquet input tables.

Each query runs operators or jobs on those tables with the default settings. Any output is written to a temporary
directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent in ``sql/<name>.sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.queries import (
    checks,
    files,
    modelling,
    nation,
    preparation,
    providers,
    streams,
    whole_jobs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    whole_jobs,
    files,
    preparation,
    checks,
    nation,
    providers,
    streams,
    modelling,
)


def build_catalogue() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
