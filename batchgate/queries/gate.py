"""Dry runs of the gate and the intermediate steps behind its decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.functions.messages import format_name_list
from batchgate.operators import gate, readiness
from batchgate.operators.arrivals import get_upstream_arrivals
from batchgate.operators.job_ids import filter_launchable_jobs, resolve_job_ids
from batchgate.operators.manifest import get_required_upstreams
from batchgate.queries.common import (
    BATCH_CTES,
    EXPORT_CLOCK,
    NOW_SQL,
    SINCE_SQL,
    UNMET_TEXT_SQL,
    read_gate_inputs,
)
from batchgate.queries.manifest import JOB_ID_CTES
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    JOB_ID_MAPS,
    MANIFEST,
    TRIGGER_LEDGER,
    UPSTREAM_KEY,
)
from batchgate.sources.exports import Tables, read_input, read_inputs


def gate_decisions(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Classify each batch in the lookback window as already triggered, ready, overdue or waiting.

    Nothing is launched. ``missing`` lists the unmet dependencies of an overdue or waiting batch. Jobs
    without dependencies are excluded, and jobs with an invalid SLA time have no deadline.
    """
    decisions = gate.evaluate_batches(*read_gate_inputs(spark, tables), clock)
    return decisions.select(
        *BATCH_KEY, "decision", format_name_list("missing"), "deadline"
    )


GATE_DECISIONS_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, batch_date,
    CASE WHEN triggered THEN 'already_triggered' WHEN complete THEN 'ready'
         WHEN {NOW_SQL} > deadline THEN 'sla_breach' ELSE 'waiting' END AS decision,
    if(triggered, '', {UNMET_TEXT_SQL}) AS missing, deadline
FROM batch WHERE batch_date >= {SINCE_SQL}
"""


def dependency_readiness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the met and missing dependencies of every job on every ledger date."""
    report = readiness.compute_readiness(
        *read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    )
    return report.withColumns(
        {"met": format_name_list("met"), "missing": format_name_list("missing")}
    )


DEPENDENCY_READINESS_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, batch_date, count(*) AS required_jobs, count(arrived_at) AS met_jobs,
    count(*) = count(arrived_at) AS is_ready,
    coalesce(string_agg(job_name, ',' ORDER BY job_name) FILTER (arrived_at IS NOT NULL), '') AS met,
    coalesce(string_agg(job_name, ',' ORDER BY job_name) FILTER (arrived_at IS NULL), '') AS missing
FROM need GROUP BY ALL
"""


def sla_breaches(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the pending, incomplete batches that are past their deadline.

    A complete batch with late inputs is not a breach. ``batchgate check-sla`` fails if there are any rows.
    """
    breaches = gate.find_sla_breaches(*read_gate_inputs(spark, tables), clock)
    return breaches.select(
        *BATCH_KEY, "deadline", "overdue_seconds", format_name_list("missing")
    )


_BREACHED_SQL = f"batch_date >= {SINCE_SQL} AND NOT triggered AND NOT complete AND deadline < {NOW_SQL}"

SLA_BREACHES_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, batch_date, deadline, (epoch({NOW_SQL}) - epoch(deadline))::BIGINT AS overdue_seconds,
    {UNMET_TEXT_SQL} AS missing
FROM batch WHERE {_BREACHED_SQL}
"""


def gate_messages(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Render each bundle's SLA breach alert.

    Breaches are formatted as ``<job> batch=<date> missing=['a', 'b']`` and concatenated in manifest order.
    """
    return gate.build_bundle_alerts(
        gate.find_sla_breaches(*read_gate_inputs(spark, tables), clock)
    )


GATE_MESSAGES_SQL = f"""
WITH {BATCH_CTES}
SELECT bundle, count(*) AS breaches,
    string_agg(
        silver_job || ' batch=' || batch_date || ' missing=['
            || array_to_string(list_transform(unmet, lambda name: '''' || name || ''''), ', ') || ']',
        '; ' ORDER BY entry_no, silver_job, batch_date) AS message
FROM batch WHERE {_BREACHED_SQL} GROUP BY bundle
"""


def lookback_filter(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Filter the completion ledger to the lookback window."""
    return readiness.filter_lookback(
        read_input(spark, tables, COMPLETION_LEDGER), clock.since
    )


LOOKBACK_FILTER_SQL = (
    f"SELECT * FROM bronze_ingestion_control WHERE batch_date >= {SINCE_SQL}"
)


def candidate_batches(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the dates that the gate evaluates, oldest first."""
    return readiness.get_candidate_dates(lookback_filter(spark, tables, clock)).orderBy(
        "batch_date"
    )


CANDIDATE_BATCHES_SQL = (
    f"SELECT DISTINCT batch_date FROM ({LOOKBACK_FILTER_SQL}) ORDER BY 1"
)


def successful_upstreams(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the time of the first successful load for each required bronze job and date."""
    ledger, manifest = read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    arrivals = get_upstream_arrivals(ledger).select(*UPSTREAM_KEY, "arrived_at")
    return arrivals.join(get_required_upstreams(manifest), "job_name", "left_semi")


SUCCESSFUL_UPSTREAMS_SQL = f"""
WITH {BATCH_CTES}
SELECT DISTINCT job_name, batch_date, arrived_at FROM need WHERE arrived_at IS NOT NULL
"""


def job_batch_grid(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the batches that the gate evaluates: the cross join of gated jobs and candidate dates."""
    manifest = read_input(spark, tables, MANIFEST)
    return readiness.build_batch_grid(
        manifest, lookback_filter(spark, tables, clock)
    ).select(*BATCH_KEY)


JOB_BATCH_GRID_SQL = f"""
WITH {BATCH_CTES} SELECT silver_job, batch_date FROM batch WHERE batch_date >= {SINCE_SQL}
"""


def sla_deadline(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the SLA deadline of every job on every ledger date."""
    grid = readiness.build_batch_grid(
        *read_inputs(spark, tables, MANIFEST, COMPLETION_LEDGER)
    )
    return grid.select(*BATCH_KEY, "deadline")


SLA_DEADLINE_SQL = (
    f"WITH {BATCH_CTES} SELECT silver_job, batch_date, deadline FROM batch"
)


def already_triggered(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the batches in the lookback window that have been launched."""
    triggers = readiness.filter_lookback(
        read_input(spark, tables, TRIGGER_LEDGER), clock.since
    )
    return gate.filter_triggered(job_batch_grid(spark, tables, clock), triggers)


ALREADY_TRIGGERED_SQL = f"{JOB_BATCH_GRID_SQL} AND triggered"


def pending_batches(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the batches in the lookback window that have not been launched."""
    return gate.get_pending_batches(
        *read_gate_inputs(spark, tables), clock.since
    ).select(*BATCH_KEY)


PENDING_BATCHES_SQL = f"{JOB_BATCH_GRID_SQL} AND NOT triggered"


def missing_upstreams(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Return one row per pending batch and missing bronze job."""
    pending_df = gate.get_pending_batches(*read_gate_inputs(spark, tables), clock.since)
    return pending_df.selectExpr(*BATCH_KEY, "explode(missing) AS job_name")


MISSING_UPSTREAMS_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, batch_date, job_name FROM need
WHERE batch_date >= {SINCE_SQL} AND NOT triggered AND arrived_at IS NULL
"""


def launch_requests(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List the launch requests that a gate run would send, with their job ID and date parameter."""
    ledger, triggers, manifest = read_gate_inputs(spark, tables)
    jobs = filter_launchable_jobs(
        resolve_job_ids(manifest, read_input(spark, tables, JOB_ID_MAPS))
    )
    ready_df = gate.get_ready_batches(ledger, triggers, manifest, clock.since)
    return gate.launch_requests(ready_df.join(jobs, "silver_job"))


LAUNCH_REQUESTS_SQL = f"""
WITH {BATCH_CTES}, {JOB_ID_CTES}
SELECT silver_job, batch_date, job_id, batch_date::VARCHAR AS batch_date_parameter,
    silver_job || '@' || batch_date AS trigger_run_id
FROM batch JOIN launchable USING (silver_job)
WHERE batch_date >= {SINCE_SQL} AND complete AND NOT triggered
"""
