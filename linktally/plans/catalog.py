"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linktally.plans import (
    counts,
    estimates,
    graph,
    models,
    operations,
    parsing,
    sites,
    upkeep,
    usage,
)

_MODULES = (parsing, counts, operations, upkeep, sites, usage, estimates, graph, models)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
