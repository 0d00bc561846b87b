"""Approximate quantiles using sketches that merge map-side, which avoids sorting each group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)
# Each quantile is an actual value from the group, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 2_000


def quantile_sketch(column: str) -> Column:
    """Aggregate a column into an array with one approximate value per entry in ``PERCENTILES``."""
    return F.percentile_approx(
        column, [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )


def quantile_columns(sketch_col: str, unit: str) -> list[Column]:
    """Expand the result of ``quantile_sketch`` into columns ``p50_<unit>``, ``p90_<unit>`` and so on."""
    return [
        F.col(sketch_col)[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(PERCENTILES)
    ]
