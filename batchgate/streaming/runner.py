"""Start ``foreachBatch`` streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchgate.operators.bursts import MIN_INTERVAL_SECONDS

# Minimum seconds between the starts of consecutive micro-batches, or ``AVAILABLE_NOW``.
TriggerInterval = float | None

DEFAULT_INTERVAL: TriggerInterval = MIN_INTERVAL_SECONDS
# Process all currently available input without pausing, then stop.
AVAILABLE_NOW: TriggerInterval = None


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval_seconds: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` sequentially with each micro-batch and its id.

    Spark replays an unfinished micro-batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval_seconds is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()
