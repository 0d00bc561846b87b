"""Sessionization of ledger changes into bursts separated by a quiet period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.functions.dates import MICROS_PER_SECOND, floor_div, utc_date
from batchgate.operators.calls import get_valid_calls
from batchgate.operators.skew import skew_join

# The gate's debounce period after a ledger change, and the minimum interval between its runs.
QUIET_SECONDS = 120
MIN_INTERVAL_SECONDS = 60


def _time_bucket(timestamp_col: str, quiet_seconds: int) -> Column:
    """Bucket timestamps into ``quiet_seconds`` intervals. Changes in one bucket belong to one burst."""
    return floor_div(F.unix_micros(timestamp_col), quiet_seconds * MICROS_PER_SECOND)


def quiet_period_end(
    last_change: Column | str, quiet_seconds: int = QUIET_SECONDS
) -> Column:
    """Return the timestamp at which the quiet period after ``last_change`` ends."""
    return F.timestamp_micros(
        F.unix_micros(last_change) + quiet_seconds * MICROS_PER_SECOND
    )


def aggregate_change_spans(
    changes: DataFrame, keys: Sequence[str], quiet_seconds: int = QUIET_SECONDS
) -> DataFrame:
    """Aggregate changes into spans with ``first_change``, ``last_change`` and a ``changes`` count.

    Produces at most one span per key and time bucket, regardless of the number of changes.
    """
    return (
        changes.groupBy(
            *keys, _time_bucket("completed_at", quiet_seconds).alias("cell")
        )
        .agg(
            F.min("completed_at").alias("first_change"),
            F.max("completed_at").alias("last_change"),
            F.count("*").alias("changes"),
        )
        .drop("cell")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], quiet_seconds: int = QUIET_SECONDS
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``quiet_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_change")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_burst = F.col("first_change") <= quiet_period_end(
        F.max("last_change").over(preceding_rows), quiet_seconds
    )
    return (
        spans.withColumn("starts", F.when(is_same_burst, 0).otherwise(1))
        .withColumn("burst_no", F.sum("starts").over(window))
        .groupBy(*keys, "burst_no")
        .agg(
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
            F.sum("changes").alias("changes"),
        )
        .drop("burst_no")
    )


def gate_wakeups(log: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Return the bursts of changes across all jobs, with the time each would trigger the gate.

    Bursts are computed per day in parallel, then merged across midnight. The global merge processes
    only bursts rather than individual changes, and a busier ledger has fewer bursts.
    """
    calls = get_valid_calls(log)
    spans = aggregate_change_spans(
        calls.select("call_id", "completed_at").distinct(), [], quiet_seconds
    )
    daily_bursts = merge_spans(
        spans.withColumn("day", utc_date("first_change")), ["day"], quiet_seconds
    )
    buckets = F.sequence(
        _time_bucket("first_change", quiet_seconds),
        _time_bucket("last_change", quiet_seconds),
    )
    burst_buckets = merge_spans(daily_bursts, [], quiet_seconds).withColumn(
        "cell", F.explode(buckets)
    )
    job_buckets = calls.select(
        _time_bucket("completed_at", quiet_seconds).alias("cell"), "job_name"
    )
    return (
        skew_join(
            job_buckets.distinct(), burst_buckets, ["cell"], spread_by=["job_name"]
        )
        .groupBy("first_change", "last_change", "changes")
        .agg(F.count_distinct("job_name").alias("jobs"))
        .withColumn("wake_at", quiet_period_end("last_change", quiet_seconds))
        .select("first_change", "last_change", "wake_at", "changes", "jobs")
    )
