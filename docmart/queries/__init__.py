"""Named jobs that run on a directory of input tables.

Every public query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` package holds DuckDB equivalents of many queries, and the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from docmart.queries import (
    analytics,
    documents,
    imports,
    integrity,
    ledger,
    logs,
    schemas,
    streams,
    views,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    modules = (
        imports,
        documents,
        views,
        integrity,
        analytics,
        ledger,
        logs,
        schemas,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
