"""Predefined queries over a data directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that depend on the continent
or years also take ``settings``. Queries that write output also take ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``; pass the same directory to resume or overwrite.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from macropanel.queries import (
    analyses,
    breakdowns,
    estimates,
    ingest,
    jobs,
    revisions,
    streams,
    time_series,
)

_MODULES = (
    jobs,
    ingest,
    analyses,
    breakdowns,
    time_series,
    revisions,
    estimates,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
