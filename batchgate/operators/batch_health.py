"""Batch health metrics: expired and stale batches, masked failures, SLA attainment and delays."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import MICROS_PER_SECOND, floor_div, seconds_between
from batchgate.functions.quantiles import quantile_columns, quantile_sketch
from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.arrivals import get_arrived_inputs, get_completion_times
from batchgate.operators.day_sets import has_date_sql, pack_dates, unpack_dates
from batchgate.operators.gate import with_launched_dates
from batchgate.operators.manifest import join_dependents
from batchgate.operators.readiness import (
    build_batch_grid,
    build_job_periods,
    is_success,
)
from batchgate.schemas import BATCH_KEY, TABLE_KEY, UPSTREAM_KEY
from batchgate.storage.scratch import materialize


def summarize_expired_batches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, since: date
) -> DataFrame:
    """Summarize each job's unlaunched batches that predate the lookback window and will never launch."""
    is_expired = F.col("batch_date") < since
    periods = with_launched_dates(
        build_job_periods(ledger.filter(is_expired), manifest),
        triggers.filter(is_expired),
    )
    return (
        unpack_dates(periods, "known & ~launched")
        .groupBy("silver_job")
        .agg(
            F.expr(f"count_if({has_date_sql('complete')}) AS complete_batches"),
            F.expr(f"count_if(NOT {has_date_sql('complete')}) AS incomplete_batches"),
            F.min("batch_date").alias("oldest_date"),
            F.max("batch_date").alias("newest_date"),
        )
    )


def sla_attainment(
    ledger: DataFrame, manifest: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each job's on-time, late and incomplete batches among those due before ``as_of``."""
    is_due = F.col("deadline") < as_of
    due_counts = (
        build_batch_grid(manifest, ledger).filter(is_due).groupBy("silver_job").count()
    )
    complete_counts = (
        get_completion_times(ledger, manifest)
        .filter(is_due)
        .groupBy("silver_job")
        .agg(
            F.expr("count_if(complete_at <= deadline) AS on_time"),
            F.expr("count_if(complete_at > deadline) AS late"),
        )
    )
    return (
        due_counts.join(complete_counts, "silver_job", "left")
        .fillna({"on_time": 0, "late": 0})
        .selectExpr(
            "silver_job",
            "count AS due_batches",
            "on_time",
            "late",
            "count - on_time - late AS incomplete",
            "on_time / count AS on_time_share",
        )
    )


def masked_failures(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Find jobs that passed the gate although some tables failed, and count their downstream launches."""
    table_periods = pack_dates(ledger, TABLE_KEY, reported=True, good=is_success())
    has_success = has_date_sql("good")
    partial_failures = materialize(
        unpack_dates(table_periods, "reported")
        .groupBy(*prepend_hash_key(*UPSTREAM_KEY))
        .agg(
            F.expr(f"count_if({has_success}) AS good_tables"),
            F.expr(f"count_if(NOT {has_success}) AS bad_tables"),
            F.expr(f"min(if({has_success}, NULL, table_name)) AS first_bad_table"),
        )
        .filter("good_tables > 0 AND bad_tables > 0")
        .select(*UPSTREAM_KEY, "good_tables", "bad_tables", "first_bad_table")
    )
    affected_dependents = join_dependents(
        pack_dates(partial_failures, ["job_name"], masked=True), manifest
    )
    launches = unpack_dates(
        with_launched_dates(affected_dependents, triggers), "masked & launched"
    )
    launch_counts = launches.groupBy(*UPSTREAM_KEY).agg(
        F.count("*").alias("launched_dependents")
    )
    return partial_failures.join(launch_counts, UPSTREAM_KEY, "left").fillna(
        {"launched_dependents": 0}
    )


def find_stale_batches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return batches with inputs that were reloaded after the batch's latest launch."""
    launches = triggers.groupBy(*BATCH_KEY).agg(
        F.max("triggered_at").alias("launched_at")
    )
    return (
        get_arrived_inputs(ledger, manifest)
        .join(launches, BATCH_KEY)
        .filter("changed_at > launched_at")
        .groupBy(*BATCH_KEY, "launched_at")
        .agg(
            F.sort_array(F.collect_list("job_name")).alias("changed_inputs"),
            F.max("changed_at").alias("last_change_at"),
        )
    )


def find_bottleneck_upstreams(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return bronze jobs that arrive last in complete batches, with their lag behind the previous input."""
    # Sorting by negated timestamp puts the latest arrival first; ties break by ascending job name.
    arrival = F.struct((-F.unix_micros("arrived_at")).alias("earliness"), "job_name")
    wait_seconds = floor_div(
        F.expr("arrivals[1].earliness - arrivals[0].earliness"), MICROS_PER_SECOND
    )
    return (
        get_arrived_inputs(ledger, manifest)
        .filter("required_jobs >= 2")
        .groupBy(*prepend_hash_key(*BATCH_KEY), "required_jobs")
        .agg(F.sort_array(F.collect_list(arrival)).alias("arrivals"))
        .filter("size(arrivals) = required_jobs")
        .select(
            "silver_job",
            F.expr("arrivals[0].job_name AS job_name"),
            wait_seconds.alias("wait"),
        )
        .groupBy("job_name")
        .agg(
            F.count("*").alias("critical_batches"),
            F.count_distinct("silver_job").alias("silver_jobs"),
            F.sum("wait").alias("total_wait_seconds"),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def compute_launch_delays(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Summarize the delay between a batch becoming complete and its first launch, per date."""
    launches = triggers.groupBy(*BATCH_KEY).agg(
        F.min("triggered_at").alias("launched_at")
    )
    return (
        get_completion_times(ledger, manifest)
        .join(launches, BATCH_KEY)
        .withColumn("delay", seconds_between("complete_at", "launched_at"))
        .filter("delay >= 0")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("launches"),
            quantile_sketch("delay").alias("quantiles"),
            F.max("delay").alias("max_seconds"),
        )
        .select(
            "batch_date",
            "launches",
            *quantile_columns("quantiles", "seconds"),
            "max_seconds",
        )
    )


def deadline_slack(
    ledger: DataFrame, manifest: DataFrame, on_time_rate: float = 0.9
) -> DataFrame:
    """Compute how much earlier each job's deadline could be while still meeting ``on_time_rate``.

    Only complete batches count. A negative ``slack_seconds`` is how much later the deadline must be.
    """
    overrun_sql = f"percentile_disc({on_time_rate}) WITHIN GROUP (ORDER BY -slack)"
    return (
        get_completion_times(ledger, manifest)
        .filter("deadline IS NOT NULL")
        .withColumn("slack", seconds_between("complete_at", "deadline"))
        .groupBy("silver_job")
        .agg(
            F.count("*").alias("complete_batches"),
            F.expr(f"-bigint({overrun_sql}) AS slack_seconds"),
            F.min("slack").alias("least_slack_seconds"),
        )
    )
