"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfpulse.queries import (
    audits,
    cleaning,
    complaints,
    estimates,
    files,
    health,
    model_inputs,
    ratings,
    reports,
    sentiment,
    streams,
    trends,
    updates,
)

QUERY_MODULES = (
    files,
    cleaning,
    audits,
    updates,
    health,
    reports,
    trends,
    model_inputs,
    sentiment,
    ratings,
    complaints,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
