"""Input lineage for launches and delivery lag metrics for completion calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import seconds_between, utc_date
from batchgate.operators.calls import deduplicate_calls
from batchgate.operators.manifest import get_gated_jobs
from batchgate.operators.ordered import (
    RunningMax,
    PreviousValue,
    RunningSum,
    with_window_measures,
)
from batchgate.operators.readiness import is_success
from batchgate.schemas import BATCH_KEY, LOAD_KEY, UPSTREAM_KEY
from batchgate.storage.scratch import materialize

_INPUT_COLUMNS = ["completed_at", "table_name", "run_id", "source_version"]


def _build_input_events(ledger: DataFrame) -> DataFrame:
    """Return the ``latest`` success and counts of newly successful tables and runs per upstream and timestamp."""
    successful_loads = ledger.filter(is_success())

    def get_first_successes(column: str, count_alias: str) -> DataFrame:
        grouped = successful_loads.filter(F.col(column).isNotNull()).groupBy(
            *UPSTREAM_KEY, column
        )
        return grouped.agg(
            F.min("completed_at").alias("at"), F.lit(1).alias(count_alias)
        ).drop(column)

    return (
        successful_loads.select(
            *UPSTREAM_KEY,
            F.col("completed_at").alias("at"),
            F.struct(*_INPUT_COLUMNS).alias("latest"),
        )
        .unionByName(
            get_first_successes("table_name", "tables"), allowMissingColumns=True
        )
        .unionByName(get_first_successes("run_id", "runs"), allowMissingColumns=True)
        .groupBy(*UPSTREAM_KEY, "at")
        .agg(
            F.max("latest").alias("latest"),
            F.count("tables").alias("tables"),
            F.count("runs").alias("runs"),
        )
    )


def launch_lineage(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Summarize the successful loads of each required upstream as of each batch's first launch.

    Launches and successes are unioned into one timeline per upstream. For a job with thousands of
    tables and dependents, the cost scales with their sum, whereas a join would scale with their product.
    """
    first_run_id = F.max(F.struct(-F.unix_micros("triggered_at"), "trigger_run_id"))[
        "trigger_run_id"
    ]
    launches = triggers.groupBy(*BATCH_KEY).agg(
        F.min("triggered_at").alias("at"), first_run_id.alias("trigger_run_id")
    )
    requirements = launches.join(get_gated_jobs(manifest), "silver_job").selectExpr(
        *BATCH_KEY,
        "at",
        "trigger_run_id",
        "explode(requires) AS job_name",
        "0L AS tables",
        "0L AS runs",
    )
    # Input events have a null silver_job, so they sort before launches with the same timestamp.
    timeline = with_window_measures(
        materialize(
            requirements.unionByName(
                _build_input_events(ledger), allowMissingColumns=True
            )
        ),
        UPSTREAM_KEY,
        ["at", "silver_job"],
        input_tables=RunningSum("tables"),
        input_runs=RunningSum("runs"),
        last=PreviousValue("latest"),
    )
    return timeline.filter("silver_job IS NOT NULL").selectExpr(
        *BATCH_KEY,
        "job_name",
        "at AS triggered_at",
        "trigger_run_id",
        "input_tables",
        "input_runs",
        *[f"last.{name}" for name in (*_INPUT_COLUMNS[1:], _INPUT_COLUMNS[0])],
    )


def completion_lateness(
    log: DataFrame, receipts: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute per-job delivery lag and counts of undelivered, redelivered, out-of-order and past-lookback calls."""
    arrivals = receipts.groupBy("call_id").agg(
        F.min("received_at").alias("arrived_at"),
        F.max("received_at").alias("last_received_at"),
    )
    negated_arrival_micros = -F.unix_micros("arrived_at")
    calls = deduplicate_calls(log).join(arrivals, "call_id", "left")
    # Sort newest call first. Ties sort by latest arrival so simultaneous calls don't mark each other out of order.
    ranked = with_window_measures(
        calls.withColumns(
            {"age": -F.unix_micros("completed_at"), "earliness": negated_arrival_micros}
        ),
        LOAD_KEY,
        ["age", "earliness", "call_id"],
        sized_by=log,
        greatest_earliness=RunningMax("earliness"),
    )
    lag_seconds = F.when(
        F.col("arrived_at").isNotNull(),
        F.greatest(seconds_between("completed_at", "arrived_at"), F.lit(0)),
    )
    return ranked.groupBy("job_name").agg(
        F.count("*").alias("calls"),
        F.expr("count_if(arrived_at IS NULL) AS no_receipt"),
        F.expr("count_if(last_received_at > arrived_at) AS redelivered"),
        F.expr("count_if(greatest_earliness > earliness) AS overtaken"),
        F.count_if(
            F.date_diff(utc_date("arrived_at"), "batch_date") > lookback_days
        ).alias("past_lookback"),
        F.avg(lag_seconds).alias("mean_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )
