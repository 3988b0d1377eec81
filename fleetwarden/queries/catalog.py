"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetwarden.queries import audit, backups, monitor, overview, sweep


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (audit, sweep, monitor, backups, overview)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
