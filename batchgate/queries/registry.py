"""Registry for looking up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from batchgate.queries import (
    batch_health,
    forecasts,
    gate,
    gate_runs,
    history,
    landing,
    ledgers,
    load_health,
    manifest,
    silver,
    streams,
    trips,
)

Query = Callable[..., DataFrame]

_MODULES = (
    gate,
    gate_runs,
    ledgers,
    history,
    manifest,
    landing,
    silver,
    trips,
    load_health,
    batch_health,
    forecasts,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL (``<NAME>_SQL`` in its module), or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
