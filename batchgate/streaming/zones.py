"""Fare totals per pickup zone from a stream of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchgate.operators.trips import compute_zone_totals
from batchgate.schemas import TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

LIVE_ZONE_TOTALS = TableSpec(
    "live_zone_totals",
    {"pickup_zip": "bigint", "trips": "bigint", "total_fare": "double"},
)


def stream_zone_totals(
    target: Namespace,
    trips: DataFrame,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the stream that maintains the zone totals table.

    Spark's state store holds one row per zone, and each micro-batch overwrites the table with the
    full totals, so a replayed micro-batch does not double-count.
    """
    table = target.table(LIVE_ZONE_TOTALS)
    return start_stream(
        compute_zone_totals(trips),
        lambda totals, _: table.rewrite(totals),
        target.checkpoint(LIVE_ZONE_TOTALS.name),
        interval_seconds,
        output_mode="complete",
    )
