"""Hourly outcome counts and update bursts, updated incrementally from the stream of calls.

Both count every call exactly once no matter how late it arrives, which rules out a watermark. Their
state is therefore stored in tables partitioned by day rather than in Spark's state store, where it
could never expire: a micro-batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.dates import utc_date
from batchgate.operators.bursts import (
    aggregate_change_spans,
    merge_spans,
    quiet_period_end,
)
from batchgate.operators.calls import (
    OUTCOME_COUNT_COLUMNS,
    count_hourly_outcomes,
    get_valid_calls,
)
from batchgate.operators.keyed import collect_distinct_dates
from batchgate.schemas import TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen_and_measured
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

HOURLY_OUTCOMES = TableSpec(
    "hourly_outcomes",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(OUTCOME_COUNT_COLUMNS, "bigint"),
        "batch_no": "bigint",
        "day": "date",
    },
    partition_by="day",
)

# Bursts are partitioned by the day on which their quiet period ends.
UPDATE_BURSTS = TableSpec(
    "update_bursts",
    {
        "job_name": "string",
        "first_change": "timestamp",
        "last_change": "timestamp",
        "changes": "bigint",
        "batch_no": "bigint",
        "day": "date",
    },
    partition_by="day",
)


def get_seen_calls_spec(output: TableSpec) -> TableSpec:
    """Return the spec of the table that tracks the call ids already processed for ``output``."""
    columns = {"call_id": "bigint", "batch_no": "bigint", "day": "date"}
    return TableSpec(f"{output.name}_seen_calls", columns, partition_by="day")


def _deduplicate_calls(
    ops: Namespace,
    output: TableSpec,
    calls: DataFrame,
    days: Collection[date],
    batch_no: int,
) -> DataFrame:
    """Return the distinct calls on ``days`` not seen in an earlier micro-batch. Safe to replay."""
    seen_table = ops.table(get_seen_calls_spec(output))
    call_ids = calls.select("call_id", utc_date("completed_at").alias("day")).distinct()
    seen_table.append(call_ids.withColumn("batch_no", F.lit(batch_no)))
    seen_ids = seen_table.read(days).filter(F.col("batch_no") < batch_no)
    # The semi join lets Spark broadcast a small micro-batch instead of shuffling whole days of ids.
    return calls.distinct().join(
        seen_ids.join(call_ids, "call_id", "left_semi"), "call_id", "left_anti"
    )


def _is_batch_applied(stored_df: DataFrame, batch_no: int) -> bool:
    """Return whether the batch was written. Rewrites are atomic, so one tagged row is enough."""
    return not stored_df.filter(F.col("batch_no") == batch_no).isEmpty()


def _update_hourly_outcomes(ops: Namespace, calls: DataFrame, batch_no: int) -> None:
    table = ops.table(HOURLY_OUTCOMES)
    days = collect_distinct_dates(calls, utc_date("completed_at"))
    stored_df = table.read(days)
    if not days or _is_batch_applied(stored_df, batch_no):
        return
    totals = (
        count_hourly_outcomes(
            _deduplicate_calls(ops, HOURLY_OUTCOMES, calls, days, batch_no)
        )
        .unionByName(stored_df.drop("batch_no", "day"))
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS])
    )
    table.rewrite(
        totals.withColumns(
            {"batch_no": F.lit(batch_no), "day": utc_date("hour_start")}
        ),
        days,
    )


def _merge_bursts(ops: Namespace, calls: DataFrame, batch_no: int) -> None:
    """Merge the calls into each job's stored bursts and rewrite only the changed partitions."""
    table = ops.table(UPDATE_BURSTS)
    call_days = collect_distinct_dates(calls, utc_date("completed_at"))
    if not call_days:
        return
    # A call can only affect bursts that end on the same day or later.
    candidate_bursts = table.read().filter(f"day >= DATE '{call_days[0].isoformat()}'")
    if _is_batch_applied(candidate_bursts, batch_no):
        return
    burst_cols = ["job_name", "first_change", "last_change", "changes"]
    old_bursts = candidate_bursts.join(
        calls.select("job_name").distinct(), "job_name", "left_semi"
    ).select(*burst_cols)
    new_spans = aggregate_change_spans(
        _deduplicate_calls(ops, UPDATE_BURSTS, calls, call_days, batch_no), ["job_name"]
    )
    merged_bursts = merge_spans(new_spans.unionByName(old_bursts), ["job_name"])
    diff_df = (
        merged_bursts.withColumn("gain", F.lit(1))
        .unionByName(old_bursts.withColumn("gain", F.lit(-1)))
        .groupBy(*burst_cols, utc_date(quiet_period_end("last_change")).alias("day"))
        .agg(F.sum("gain").alias("gain"), F.lit(batch_no).alias("batch_no"))
        .filter("gain <> 0")
    )
    partitions = F.collect_set(table.partitioning.number_of_key())
    with frozen_and_measured(diff_df, days=partitions) as (changed_df, metrics):
        if days := table.partitioning.dates(metrics["days"] or ()):
            unchanged_df = table.read(days).join(changed_df, burst_cols, "left_anti")
            table.rewrite(
                unchanged_df.unionByName(changed_df.filter("gain > 0").drop("gain")),
                days,
            )


def _apply_with_lock(
    add: Callable, ops: Namespace, output: TableSpec, calls: DataFrame, batch_no: int
) -> None:
    with ops.table(output).exclusive():
        add(ops, calls, batch_no)


def stream_hourly_outcomes(
    ops: Namespace,
    log: DataFrame,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the stream that maintains the counts read by ``compute_failure_rates``."""
    calls = log.drop("row_count", "source_version", "run_id")
    process_batch = partial(
        _apply_with_lock, _update_hourly_outcomes, ops, HOURLY_OUTCOMES
    )
    return start_stream(
        calls, process_batch, ops.checkpoint(HOURLY_OUTCOMES.name), interval_seconds
    )


def compute_failure_rates(ops: Namespace) -> DataFrame:
    """Return call counts by outcome for each UTC hour, with the rate failed / (succeeded + failed)."""
    return (
        ops.table(HOURLY_OUTCOMES)
        .read()
        .select("hour_start", *OUTCOME_COUNT_COLUMNS)
        .withColumn("failure_share", F.expr("try_divide(failed, succeeded + failed)"))
    )


def stream_update_bursts(
    ops: Namespace,
    log: DataFrame,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the bursts read by ``update_bursts``. A late call may merge two stored bursts."""
    calls = get_valid_calls(log).select("call_id", "job_name", "completed_at")
    process_batch = partial(_apply_with_lock, _merge_bursts, ops, UPDATE_BURSTS)
    return start_stream(
        calls, process_batch, ops.checkpoint(UPDATE_BURSTS.name), interval_seconds
    )


def update_bursts(ops: Namespace) -> DataFrame:
    """Return each job's bursts, including open ones. Each ends one quiet period after its last change."""
    return (
        ops.table(UPDATE_BURSTS)
        .read()
        .select(
            "job_name",
            F.col("first_change").alias("burst_start"),
            quiet_period_end("last_change").alias("burst_end"),
            "changes",
        )
    )
