"""Arrival times of batch inputs. An input's arrival time is its upstream job's first success."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import batch_deadline
from batchgate.operators.manifest import join_dependents
from batchgate.operators.readiness import build_batch_grid, is_success
from batchgate.schemas import BATCH_KEY, UPSTREAM_KEY


def get_upstream_arrivals(ledger: DataFrame) -> DataFrame:
    """Return the first and last success timestamps for each job and date that succeeded."""
    return (
        ledger.filter(is_success())
        .groupBy(*UPSTREAM_KEY)
        .agg(
            F.min("completed_at").alias("arrived_at"),
            F.max("completed_at").alias("changed_at"),
        )
    )


def get_arrived_inputs(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one row per batch and satisfied upstream dependency."""
    return join_dependents(get_upstream_arrivals(ledger), manifest)


def get_completion_times(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return complete batches with their ``deadline`` and last input arrival time (``complete_at``)."""
    return (
        get_arrived_inputs(ledger, manifest)
        .groupBy(*BATCH_KEY, "required_jobs", "sla_seconds")
        .agg(F.count("*").alias("met_jobs"), F.max("arrived_at").alias("complete_at"))
        .filter("met_jobs = required_jobs")
        .select(*BATCH_KEY, "complete_at", batch_deadline().alias("deadline"))
    )


def find_missed_deadlines(
    reports: DataFrame, manifest: DataFrame, now: Column
) -> DataFrame:
    """Return batches due before ``now`` that had inputs ``missing`` at their deadline.

    Unlike an SLA breach, a missed deadline is not cleared by a later success or a launch.
    """
    on_time_inputs = (
        get_arrived_inputs(reports, manifest)
        .filter(F.col("arrived_at") <= batch_deadline())
        .groupBy(*BATCH_KEY)
        .agg(F.collect_list("job_name").alias("timely"))
    )
    return (
        build_batch_grid(manifest, reports)
        .filter(F.col("deadline") < now)
        .join(on_time_inputs, BATCH_KEY, "left")
        .filter("timely IS NULL OR size(timely) < size(requires)")
        .selectExpr(
            *BATCH_KEY,
            "deadline",
            "array_except(requires, coalesce(timely, array())) AS missing",
        )
    )
