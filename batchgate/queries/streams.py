"""Queries that run the streaming jobs until an export is fully processed."""

from __future__ import annotations

from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.messages import format_name_list
from batchgate.operators.readiness import get_complete_batches, filter_lookback
from batchgate.plans.gatekeeper import BREACH, GATE_LOG, LAUNCH
from batchgate.queries.common import (
    CALL_CTES,
    DEADLINE_SQL,
    EXPORT_CLOCK,
    LEDGER_COLUMNS_SQL,
    MERGED_CTES,
    NOW_SQL,
    REQUIREMENT_CTE,
    SINCE_SQL,
    TODAY_SQL,
    build_complete_batches_sql,
    get_new_triggers,
    copy_to_scratch_namespace,
)
from batchgate.queries.gate_runs import GATEKEEPER_RUN_SQL
from batchgate.queries.landing import LANDING_CTES
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    JOB_ID_MAPS,
    LANDING_FILES,
    MANIFEST,
    TRIGGER_LEDGER,
    TRIPS,
)
from batchgate.sources.exports import Tables, read_input, read_inputs, stream_export
from batchgate.storage.namespace import Namespace
from batchgate.streaming import activity, alerts, files, gate, ledger, zones
from batchgate.streaming.runner import AVAILABLE_NOW


def stream_ledger_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert the completion log stream into an initially empty ledger and return that ledger."""
    namespace = Namespace.scratch(spark)
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    ledger.stream_ledger(
        namespace, log_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    return namespace.table(COMPLETION_LEDGER).read()


STREAM_LEDGER_UPSERT_SQL = f"WITH {CALL_CTES} SELECT {LEDGER_COLUMNS_SQL} FROM winner"


def streaming_gate(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Run the gate as calls arrive and return launches whose upstream loads are still complete.

    A launch whose upstream loads later failed stays recorded but is not returned, so the result does not
    depend on micro-batch boundaries. ``batchgate watch`` runs the same job indefinitely.
    """
    namespace = copy_to_scratch_namespace(
        spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER
    )
    manifest = read_input(spark, tables, MANIFEST)
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    context = gate.GateContext(namespace, manifest, read_clock=lambda: clock)
    gate.stream_gate(
        context, log_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()

    recent_loads = filter_lookback(
        namespace.table(COMPLETION_LEDGER).read(), clock.since
    )
    return (
        filter_lookback(get_new_triggers(namespace, tables), clock.since)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("trigger_rows"))
        .join(get_complete_batches(recent_loads, manifest), BATCH_KEY, "left_semi")
    )


STREAMING_GATE_SQL = f"""
WITH {REQUIREMENT_CTE}, {MERGED_CTES}
SELECT silver_job, batch_date, 1::BIGINT AS trigger_rows
FROM ({build_complete_batches_sql("merged")}) ANTI JOIN silver_trigger_control USING (silver_job, batch_date)
WHERE batch_date >= {SINCE_SQL}
"""


def debounced_gate(
    spark: SparkSession,
    tables: Tables,
    clock: GateClock = EXPORT_CLOCK,
    quiet_seconds: float = 2,
) -> DataFrame:
    """Run the gate once the log has been idle for ``quiet_seconds``; return launches and SLA breaches.

    The debounce uses wall-clock time, while deadlines are evaluated against ``clock``. The default wait
    is short because an export receives no new data. ``batchgate watch --debounce`` runs indefinitely
    with a two-minute debounce.
    """
    namespace = copy_to_scratch_namespace(
        spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER
    )
    has_run = Event()
    context = gate.GateContext(
        namespace,
        *read_inputs(spark, tables, MANIFEST, JOB_ID_MAPS),
        read_clock=lambda: clock,
        report=lambda _: has_run.set(),
    )
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    debouncer = gate.Debouncer(timedelta(seconds=quiet_seconds))
    query = gate.start_debounced_gate(
        context, log_stream, debounce=debouncer, poll_seconds=1
    )
    try:
        while not has_run.is_set() and not query.awaitTermination(0.05):
            pass
    finally:
        query.stop()
    actions = namespace.read(GATE_LOG).filter(F.col("action").isin(LAUNCH, BREACH))
    return actions.select(
        "run_at", *BATCH_KEY, "action", "job_id", format_name_list("missing")
    )


DEBOUNCED_GATE_SQL = f"""
WITH {MERGED_CTES}
SELECT {NOW_SQL} AS run_at, *
FROM (WITH bronze_ingestion_control AS (FROM merged) FROM ({GATEKEEPER_RUN_SQL}))
"""


def update_bursts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize each job's calls into bursts using a two-minute inactivity gap."""
    namespace = Namespace.scratch(spark)
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    activity.stream_update_bursts(
        namespace, log_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    return activity.update_bursts(namespace)


UPDATE_BURSTS_SQL = f"""
WITH {CALL_CTES},
spaced AS (
    SELECT *, epoch_us(completed_at)
        - epoch_us(lag(completed_at) OVER (PARTITION BY job_name ORDER BY completed_at)) AS gap
    FROM valid_call
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000)
        OVER (PARTITION BY job_name ORDER BY completed_at) AS burst
    FROM spaced
)
SELECT job_name, min(completed_at) AS burst_start,
    max(completed_at) + INTERVAL 120 SECONDS AS burst_end, count(*) AS changes
FROM numbered GROUP BY job_name, burst
"""


def stream_failure_rates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute hourly load outcome counts and failure rates from the completion log stream."""
    namespace = Namespace.scratch(spark)
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    activity.stream_hourly_outcomes(
        namespace, log_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    return activity.compute_failure_rates(namespace)


STREAM_FAILURE_RATES_SQL = f"""
WITH {CALL_CTES}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', c.completed_at))) AS hour_start,
    count(*) AS calls,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status NOT IN ('success', 'failed')) AS unclear,
    count(*) FILTER (status IS NULL) AS rejected,
    failed / nullif(succeeded + failed, 0) AS failure_share
FROM (SELECT DISTINCT call_id, completed_at FROM completion_log) c LEFT JOIN valid_call USING (call_id)
GROUP BY 1
"""


def stream_sla_alerts(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Maintain one alert per batch that missed its SLA deadline, for dates after ``clock.today``."""
    namespace = Namespace.scratch(spark)
    log_stream = stream_export(spark, tables, COMPLETION_LOG)
    manifest = read_input(spark, tables, MANIFEST)
    first_date = clock.today + timedelta(days=1)
    query = alerts.stream_sla_alerts(
        namespace, log_stream, manifest, first_date, interval_seconds=AVAILABLE_NOW
    )
    query.awaitTermination()
    return (
        namespace.table(alerts.SLA_ALERTS)
        .read()
        .withColumn("missing", format_name_list("missing"))
    )


STREAM_SLA_ALERTS_SQL = f"""
WITH {REQUIREMENT_CTE}, {CALL_CTES},
need AS (
    SELECT silver_job, batch_date, job_name, {DEADLINE_SQL} AS deadline
    FROM requirement JOIN silver_dependencies USING (silver_job),
        (SELECT DISTINCT batch_date FROM valid_call WHERE batch_date > {TODAY_SQL})
)
SELECT silver_job, batch_date, deadline, string_agg(job_name, ',' ORDER BY job_name) AS missing
FROM need n
WHERE deadline < (SELECT max(completed_at) FROM valid_call) AND NOT EXISTS (
    SELECT 1 FROM valid_call c
    WHERE c.job_name = n.job_name AND c.batch_date = n.batch_date
        AND status = 'success' AND completed_at <= deadline)
GROUP BY ALL
"""


def stream_file_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ingest each landed file exactly once and return loaded and rejected counts per load."""
    namespace = Namespace.scratch(spark)
    file_stream = stream_export(spark, tables, LANDING_FILES)
    files.stream_file_ingest(
        namespace, file_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    return files.get_ingest_progress(namespace)


STREAM_FILE_INGEST_SQL = f"""
WITH {LANDING_CTES}
SELECT job_name, table_name, batch_date, count(records) AS loaded_files,
    count(*) - count(records) AS rejected_files, coalesce(sum(records), 0)::BIGINT AS stored_rows
FROM landed GROUP BY ALL
"""


def stream_zone_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Maintain running fare totals per pickup zone from the trip stream."""
    target = Namespace.scratch(spark)
    trip_stream = stream_export(spark, tables, TRIPS)
    zones.stream_zone_totals(
        target, trip_stream, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    return target.table(zones.LIVE_ZONE_TOTALS).read()


STREAM_ZONE_TOTALS_SQL = """
SELECT pickup_zip, count(*) AS trips, sum(fare_amount) AS total_fare FROM taxi_trips GROUP BY ALL
"""
