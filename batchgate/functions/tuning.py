"""Performance-tuning expressions that do not affect query results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_hash_key(*keys: str) -> list[Column | str]:
    """Prepend a hash to ``keys`` to speed up window and aggregate sorts without changing the groups.

    Spark sorts on an eight-byte prefix of the first key and compares full rows on a tie. Dates and
    names with the common prefix ``bronze_`` nearly always tie, whereas a leading hash rarely does.
    """
    return [F.xxhash64(*keys), *keys]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Compute a column once per row by preventing Spark from inlining it into downstream expressions."""
    return F.explode(F.array(value))
