"""Reports on the completion log: version history, readiness changes, retries and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.operators import bursts, first_ready, history, lineage
from batchgate.queries.common import (
    CALL_CTES,
    EXPORT_CLOCK,
    MERGED_CTES,
    REQUIREMENT_CTE,
    build_complete_batches_sql,
)
from batchgate.schemas import (
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    COMPLETION_RECEIPTS,
    MANIFEST,
    TRIGGER_LEDGER,
)
from batchgate.sources.exports import Tables, read_input, read_inputs


def ledger_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rebuild the SCD Type 2 history of every load, with a validity interval for each version."""
    return history.build_version_history(read_input(spark, tables, COMPLETION_LOG))


LEDGER_HISTORY_SQL = f"""
WITH {CALL_CTES}
SELECT call_id, batch_date, job_name, table_name, row_number() OVER versions AS version_no,
    status, row_count, completed_at AS valid_from, lead(completed_at) OVER versions AS valid_to
FROM valid_call
WINDOW versions AS (PARTITION BY batch_date, job_name, table_name ORDER BY completed_at, call_id)
"""


def ledger_change_feed(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the inserts and updates that merging the log produces, flagging lost success statuses."""
    return history.build_change_feed(
        *read_inputs(spark, tables, COMPLETION_LEDGER, COMPLETION_LOG)
    )


LEDGER_CHANGE_FEED_SQL = f"""
WITH {CALL_CTES},
tally AS (SELECT batch_date, job_name, table_name, count(*) AS calls FROM valid_call GROUP BY ALL)
SELECT batch_date, job_name, table_name, if(count(l.status) > 0, 'update', 'insert') AS change_type,
    calls, call_id, w.status AS new_status,
    count(*) FILTER (l.status = 'success' AND w.status <> 'success') > 0 AS loses_success,
    count(*) FILTER (l.completed_at > w.completed_at) > 0 AS overwrites_newer
FROM winner w JOIN tally USING (batch_date, job_name, table_name)
LEFT JOIN bronze_ingestion_control l USING (batch_date, job_name, table_name)
GROUP BY batch_date, job_name, table_name, calls, call_id, w.status
"""


def readiness_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the batches that become complete or incomplete when the log is merged."""
    return history.find_readiness_changes(
        *read_inputs(
            spark, tables, COMPLETION_LEDGER, COMPLETION_LOG, TRIGGER_LEDGER, MANIFEST
        )
    )


READINESS_CHANGES_SQL = f"""
WITH {REQUIREMENT_CTE}, {MERGED_CTES},
was_complete AS ({build_complete_batches_sql("bronze_ingestion_control")}),
is_complete AS ({build_complete_batches_sql("merged")}),
changed AS (
    SELECT *, 'gained' AS change_type FROM (FROM is_complete EXCEPT FROM was_complete)
    UNION ALL
    SELECT *, 'lost' FROM (FROM was_complete EXCEPT FROM is_complete)
)
SELECT *, EXISTS (SELECT 1 FROM silver_trigger_control t
                  WHERE t.silver_job = c.silver_job AND t.batch_date = c.batch_date) AS was_triggered
FROM changed c
"""


def first_ready_times(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the completion call that first made each batch ready."""
    return first_ready.find_first_ready_calls(
        *read_inputs(spark, tables, COMPLETION_LOG, MANIFEST)
    )


FIRST_READY_TIMES_SQL = f"""
WITH {REQUIREMENT_CTE}, {CALL_CTES},
turn AS (SELECT *, row_number() OVER (ORDER BY completed_at, call_id) AS n FROM valid_call),
success AS (
    SELECT batch_date, job_name, n AS since,
        lead(n, 1, 1e18::BIGINT) OVER (PARTITION BY batch_date, job_name, table_name ORDER BY n) AS till
    FROM turn QUALIFY status = 'success'
),
state AS (
    SELECT woken.silver_job, t.batch_date, t.n, t.call_id, t.completed_at,
        bool_and(EXISTS (
            SELECT 1 FROM success s
            WHERE s.job_name = r.job_name AND s.batch_date = t.batch_date
                AND s.since <= t.n AND t.n < s.till)) AS ready
    FROM turn t JOIN requirement woken USING (job_name)
    JOIN requirement r ON r.silver_job = woken.silver_job
    GROUP BY ALL
)
SELECT silver_job, batch_date, arg_min(call_id, n) FILTER (ready) AS call_id,
    min(completed_at) FILTER (ready) AS ready_at, arg_max(ready, n) AS still_ready
FROM state GROUP BY ALL HAVING bool_or(ready)
"""


def retry_recovery(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure per bronze job how often, and how quickly, a retry recovers a failed load."""
    return history.retry_recovery(read_input(spark, tables, COMPLETION_LOG))


RETRY_RECOVERY_SQL = f"""
WITH {CALL_CTES},
attempt AS (
    SELECT *, count(*) FILTER (status = 'success') OVER (
        PARTITION BY batch_date, job_name, table_name ORDER BY completed_at, call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM valid_call WHERE status IN ('success', 'failed')
),
incident AS (
    SELECT job_name, count(*) FILTER (status = 'failed') AS failures,
        (epoch_us(max(completed_at) FILTER (status = 'success')) - epoch_us(min(completed_at)))
            // 1000000 AS seconds
    FROM attempt GROUP BY batch_date, job_name, table_name, successes_before HAVING failures > 0
)
SELECT job_name, count(*) AS incidents, count(seconds) AS recovered,
    sum(failures)::BIGINT AS failed_calls,
    avg(seconds) AS mean_recovery_seconds, max(seconds) AS max_recovery_seconds
FROM incident GROUP BY job_name
"""


def gate_wakeups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute when the gate would wake up if log changes were debounced across all jobs."""
    return bursts.gate_wakeups(read_input(spark, tables, COMPLETION_LOG))


GATE_WAKEUPS_SQL = f"""
WITH {CALL_CTES},
spaced AS (
    SELECT *, epoch_us(completed_at) - epoch_us(lag(completed_at) OVER (ORDER BY completed_at)) AS gap
    FROM valid_call
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (ORDER BY completed_at) AS burst FROM spaced
)
SELECT min(completed_at) AS first_change, max(completed_at) AS last_change,
    max(completed_at) + INTERVAL 120 SECONDS AS wake_at,
    count(*) AS changes, count(DISTINCT job_name) AS jobs
FROM numbered GROUP BY burst
"""


def completion_lateness(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Measure delivery lag per job, and count calls received out of order or past the lookback window."""
    log, receipts = read_inputs(spark, tables, COMPLETION_LOG, COMPLETION_RECEIPTS)
    return lineage.completion_lateness(log, receipts, clock.lookback_days)


COMPLETION_LATENESS_SQL = f"""
WITH {CALL_CTES},
receipt AS (
    SELECT call_id, min(received_at) AS arrival, count(DISTINCT received_at) AS deliveries
    FROM completion_receipts GROUP BY call_id
),
arrived AS (
    SELECT *, if(arrival < completed_at, 0, (epoch_us(arrival) - epoch_us(completed_at)) // 1000000) AS lag
    FROM valid_call LEFT JOIN receipt USING (call_id)
)
SELECT job_name, count(*) AS calls, count(*) - count(arrival) AS no_receipt,
    count(*) FILTER (deliveries > 1) AS redelivered,
    count(*) FILTER (call_id IN (
        SELECT a.call_id FROM arrived a JOIN arrived b USING (batch_date, job_name, table_name)
        WHERE b.completed_at > a.completed_at AND b.arrival < a.arrival)) AS overtaken,
    count(*) FILTER (timezone('UTC', arrival)::DATE - batch_date > {EXPORT_CLOCK.lookback_days})
        AS past_lookback,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM arrived GROUP BY job_name
"""
