"""Silver batch health reports: launches, SLA deadlines and blocking upstreams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.functions.messages import format_name_list
from batchgate.operators import batch_health, lineage, triage
from batchgate.operators.audits import find_invalid_triggers
from batchgate.queries.common import (
    BATCH_CTES,
    EXPORT_CLOCK,
    NOW_SQL,
    REQUIREMENT_CTE,
    SINCE_SQL,
    TODAY_SQL,
    read_gate_inputs,
)
from batchgate.schemas import COMPLETION_LEDGER, MANIFEST
from batchgate.sources.exports import Tables, read_inputs


def stranded_batches(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Count the batches that were never launched and are older than the lookback window."""
    return batch_health.summarize_expired_batches(
        *read_gate_inputs(spark, tables), clock.since
    )


STRANDED_BATCHES_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, count(*) FILTER (complete) AS complete_batches,
    count(*) FILTER (NOT complete) AS incomplete_batches,
    min(batch_date) AS oldest_date, max(batch_date) AS newest_date
FROM batch WHERE batch_date < {SINCE_SQL} AND NOT triggered GROUP BY silver_job
"""


def masked_failures(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find bronze jobs that pass the gate even though only some of their tables loaded successfully."""
    return batch_health.masked_failures(*read_gate_inputs(spark, tables))


MASKED_FAILURES_SQL = f"""
WITH {REQUIREMENT_CTE},
load AS (
    SELECT job_name, batch_date, table_name, bool_or(status = 'success') AS good
    FROM bronze_ingestion_control GROUP BY ALL
)
SELECT job_name, batch_date, count(*) FILTER (good) AS good_tables,
    count(*) FILTER (NOT good) AS bad_tables, min(table_name) FILTER (NOT good) AS first_bad_table,
    (SELECT count(DISTINCT silver_job) FROM requirement r JOIN silver_trigger_control t USING (silver_job)
     WHERE r.job_name = load.job_name AND t.batch_date = load.batch_date) AS launched_dependents
FROM load GROUP BY job_name, batch_date HAVING bool_or(good) AND NOT bool_and(good)
"""


def stale_silver_batches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find batches whose inputs were reloaded after launch.

    The gate never retriggers a batch, so these stay stale until they are rebuilt manually.
    """
    stale_df = batch_health.find_stale_batches(*read_gate_inputs(spark, tables))
    return stale_df.withColumn("changed_inputs", format_name_list("changed_inputs"))


STALE_SILVER_BATCHES_SQL = f"""
WITH {REQUIREMENT_CTE},
launch AS (
    SELECT silver_job, batch_date, max(triggered_at) AS launched_at
    FROM silver_trigger_control GROUP BY ALL
)
SELECT silver_job, batch_date, launched_at,
    string_agg(DISTINCT job_name, ',' ORDER BY job_name) AS changed_inputs,
    max(completed_at) AS last_change_at
FROM launch JOIN requirement USING (silver_job)
JOIN bronze_ingestion_control USING (job_name, batch_date)
WHERE status = 'success' AND completed_at > launched_at GROUP BY ALL
"""


def trigger_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find launches that are duplicated, reference an unknown job or have unmet dependencies."""
    return find_invalid_triggers(*read_gate_inputs(spark, tables)).withColumn(
        "unmet", format_name_list("unmet")
    )


TRIGGER_AUDIT_SQL = f"""
WITH {REQUIREMENT_CTE},
audited AS (
    SELECT silver_job, batch_date, count(*) AS launches, min(triggered_at) AS first_triggered_at,
        silver_job IN (SELECT silver_job FROM silver_dependencies) AS in_manifest,
        (SELECT string_agg(job_name, ',' ORDER BY job_name) FROM requirement r
         WHERE r.silver_job = t.silver_job AND job_name NOT IN (
             SELECT job_name FROM bronze_ingestion_control l
             WHERE l.batch_date = t.batch_date AND status = 'success')) AS unmet
    FROM (SELECT DISTINCT * FROM silver_trigger_control) t GROUP BY silver_job, batch_date
)
SELECT * REPLACE (coalesce(unmet, '') AS unmet) FROM audited
WHERE launches > 1 OR NOT in_manifest OR unmet IS NOT NULL
"""


def sla_attainment(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Measure per silver job how often all its inputs arrived by the deadline."""
    ledger, manifest = read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    return batch_health.sla_attainment(ledger, manifest, clock.as_of)


SLA_ATTAINMENT_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, count(*) AS due_batches,
    count(*) FILTER (complete AND last_arrival <= deadline) AS on_time,
    count(*) FILTER (complete AND last_arrival > deadline) AS late,
    count(*) FILTER (NOT complete) AS incomplete, on_time / due_batches AS on_time_share
FROM batch WHERE deadline < {NOW_SQL} GROUP BY silver_job
"""


def critical_upstreams(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the bottleneck bronze jobs (the last to arrive for a batch) and the delay they add."""
    return batch_health.find_bottleneck_upstreams(
        *read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    )


CRITICAL_UPSTREAMS_SQL = f"""
WITH {BATCH_CTES},
critical AS (
    SELECT silver_job, job_name,
        (epoch_us(arrived_at) - epoch_us(lead(arrived_at) OVER last_first)) // 1000000 AS wait
    FROM need SEMI JOIN (FROM batch WHERE complete) USING (silver_job, batch_date)
    WINDOW last_first AS (PARTITION BY silver_job, batch_date ORDER BY arrived_at DESC, job_name)
    QUALIFY row_number() OVER last_first = 1
)
SELECT job_name, count(*) AS critical_batches, count(DISTINCT silver_job) AS silver_jobs,
    sum(wait)::BIGINT AS total_wait_seconds, max(wait) AS max_wait_seconds
FROM critical WHERE wait IS NOT NULL GROUP BY job_name
"""


def blocking_upstreams(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """List each missing load with the number of batches it blocks and their earliest deadline."""
    return triage.find_blocking_upstreams(*read_gate_inputs(spark, tables), clock.since)


BLOCKING_UPSTREAMS_SQL = f"""
WITH {BATCH_CTES},
blocked AS (
    SELECT *, count(*) OVER (PARTITION BY silver_job, batch_date) AS blockers FROM need
    WHERE batch_date >= {SINCE_SQL} AND NOT triggered AND arrived_at IS NULL
)
SELECT job_name, batch_date,
    if(EXISTS (SELECT 1 FROM bronze_ingestion_control l
               WHERE l.job_name = b.job_name AND l.batch_date = b.batch_date),
       'unsuccessful', 'absent') AS cause,
    count(*) AS blocked_jobs, count(*) FILTER (blockers = 1) AS sole_blocker_of,
    min(deadline) AS earliest_deadline
FROM blocked b GROUP BY job_name, batch_date
"""


def launch_lineage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace each launched batch back to the bronze runs and source versions that it was built from."""
    return lineage.launch_lineage(*read_gate_inputs(spark, tables))


LAUNCH_LINEAGE_SQL = f"""
WITH {REQUIREMENT_CTE},
launch AS (
    SELECT * FROM silver_trigger_control
    QUALIFY row_number() OVER (
        PARTITION BY silver_job, batch_date ORDER BY triggered_at, trigger_run_id DESC NULLS LAST) = 1
)
SELECT silver_job, t.batch_date, r.job_name, triggered_at, trigger_run_id,
    count(DISTINCT table_name) OVER need AS input_tables, count(DISTINCT run_id) OVER need AS input_runs,
    table_name, run_id, source_version, completed_at
FROM launch t JOIN requirement r USING (silver_job)
LEFT JOIN (FROM bronze_ingestion_control WHERE status = 'success') l
    ON l.job_name = r.job_name AND l.batch_date = t.batch_date AND completed_at <= triggered_at
WINDOW need AS (PARTITION BY silver_job, t.batch_date, r.job_name)
QUALIFY row_number() OVER (
    need ORDER BY completed_at DESC, table_name DESC,
        run_id DESC NULLS LAST, source_version DESC NULLS LAST) = 1
"""


def near_miss_reports(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find dependencies unmet only due to case or whitespace in a job name or status, and which side to fix."""
    return triage.find_near_matches(
        *read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    )


NEAR_MISS_REPORTS_SQL = f"""
WITH {BATCH_CTES},
unmet AS (SELECT job_name, batch_date, count(*) AS dependents FROM need WHERE arrived_at IS NULL GROUP BY ALL)
SELECT u.job_name, u.batch_date, l.job_name AS reported_name, status AS reported_status, dependents,
    CASE WHEN l.job_name = u.job_name OR l.job_name <> lower(trim(l.job_name, ' ')) THEN 'report'
         WHEN status = 'success' THEN 'manifest' ELSE 'both' END AS to_correct
FROM unmet u JOIN bronze_ingestion_control l
    ON lower(trim(l.job_name, ' ')) = lower(trim(u.job_name, ' ')) AND l.batch_date = u.batch_date
WHERE lower(trim(status, ' ')) = 'success'
QUALIFY row_number() OVER (PARTITION BY u.job_name, u.batch_date ORDER BY l.job_name, status) = 1
"""


def deadline_slack(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute how far each job's deadline could move and still be met by 90% of complete batches."""
    return batch_health.deadline_slack(
        *read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    )


DEADLINE_SLACK_SQL = f"""
WITH {BATCH_CTES},
timed AS (
    SELECT silver_job, floor((epoch_us(deadline) - epoch_us(last_arrival)) / 1e6)::BIGINT AS slack
    FROM batch WHERE complete AND deadline IS NOT NULL
)
SELECT silver_job, count(*) AS complete_batches,
    list(slack ORDER BY slack DESC)[ceil(0.9 * count(*))::BIGINT] AS slack_seconds,
    min(slack) AS least_slack_seconds
FROM timed GROUP BY silver_job
"""


def rerun_plan(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Greedily select the ten bronze reruns that unblock the most batches."""
    return triage.plan_reruns(*read_gate_inputs(spark, tables), clock)


# Input to the rerun plan: each pending batch's date and unmet dependencies.
PENDING_NEEDS_SQL = f"""
WITH {BATCH_CTES}
SELECT batch_date, unmet FROM batch WHERE NOT triggered AND batch_date BETWEEN {SINCE_SQL} AND {TODAY_SQL}
"""


def launch_delay_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate per-date quantiles of the delay between a batch becoming complete and its launch."""
    return batch_health.compute_launch_delays(*read_gate_inputs(spark, tables))


# The exact delays that the quantiles summarize.
LAUNCH_DELAYS_SQL = f"""
WITH {BATCH_CTES}
SELECT batch_date, floor((epoch_us(min(triggered_at)) - epoch_us(last_arrival)) / 1e6) AS delay
FROM batch JOIN silver_trigger_control USING (silver_job, batch_date) WHERE complete
GROUP BY silver_job, batch_date, last_arrival HAVING delay >= 0
"""
