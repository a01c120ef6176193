"""Registry for looking up queries by name at runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from freightpaths.queries import (
    diagnostics,
    graph,
    guide,
    itineraries,
    models,
    network,
    paths,
    planning,
    reconciliation,
    streams,
    timetable,
)

_MODULES = (
    network,
    paths,
    guide,
    diagnostics,
    reconciliation,
    itineraries,
    timetable,
    graph,
    planning,
    models,
    streams,
)

#: All public functions defined in the query modules, keyed by name.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
