"""Health reports for bronze jobs and the tables they load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.operators import load_health
from batchgate.operators.audits import reconcile_row_counts
from batchgate.plans.smoke import check_row_counts
from batchgate.queries.common import EXPORT_CLOCK, REQUIREMENT_CTE, TODAY_SQL
from batchgate.schemas import (
    COMPLETION_LEDGER,
    CUSTOMERS,
    MANIFEST,
    ORDER_LINES,
    ORDERS,
    STOCK,
    TRIPS,
    WAREHOUSES,
)
from batchgate.sources.exports import Tables, read_input, read_inputs

CHANGE_TABLES = (ORDERS, ORDER_LINES, CUSTOMERS, STOCK)
SOURCE_TABLES = (TRIPS, *CHANGE_TABLES, WAREHOUSES)


def table_row_checks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check that each source table is readable and has more than five rows."""
    return check_row_counts(spark, SOURCE_TABLES, partial(read_input, spark, tables))


TABLE_ROW_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, count(*) > 5 AS passed"
    f" FROM {spec.name}"
    for spec in SOURCE_TABLES
)


def row_count_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the row counts recorded in the ledger against the change tables."""
    change_tables = {
        spec.name: read_input(spark, tables, spec) for spec in CHANGE_TABLES
    }
    return reconcile_row_counts(
        read_input(spark, tables, COMPLETION_LEDGER), change_tables
    )


_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS job_name, batch_date FROM {spec.name}"
    for spec in CHANGE_TABLES
)

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH raw AS ({_RAW_ROWS_SQL}),
success AS (
    SELECT job_name, batch_date, table_name, max(row_count) AS row_count
    FROM bronze_ingestion_control WHERE status = 'success' GROUP BY ALL
),
known AS (
    SELECT job_name, batch_date FROM bronze_ingestion_control
    WHERE job_name IN ('bronze_orders', 'bronze_order_lines', 'bronze_customer', 'bronze_stock')
    UNION
    SELECT * FROM raw
),
counted AS (
    SELECT k.job_name, k.batch_date, count(table_name) AS tables, sum(row_count)::BIGINT AS recorded_rows,
        (SELECT count(*) FROM raw WHERE job_name = k.job_name AND batch_date = k.batch_date) AS actual_rows
    FROM known k LEFT JOIN success USING (job_name, batch_date) GROUP BY k.job_name, k.batch_date
)
SELECT job_name, batch_date, recorded_rows, actual_rows,
    CASE WHEN tables = 0 THEN 'no_success' WHEN recorded_rows IS NULL THEN 'no_count'
         WHEN recorded_rows = actual_rows THEN 'match' ELSE 'mismatch' END AS outcome
FROM counted
"""


def table_freshness(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Return each table's latest successful batch date and its lag in days."""
    return load_health.table_freshness(
        read_input(spark, tables, COMPLETION_LEDGER), clock.today
    )


TABLE_FRESHNESS_SQL = f"""
WITH dated AS (
    SELECT *, max(batch_date) FILTER (status = 'success')
        OVER (PARTITION BY job_name, table_name) AS last_success_date
    FROM bronze_ingestion_control WHERE batch_date <= {TODAY_SQL}
)
SELECT job_name, table_name, max(batch_date) AS last_reported_date, last_success_date,
    max(completed_at) FILTER (status = 'success' AND batch_date = last_success_date) AS last_success_at,
    {TODAY_SQL} - last_success_date AS days_behind,
    count(DISTINCT batch_date) FILTER (last_success_date IS NULL OR batch_date > last_success_date)
        AS unsuccessful_dates
FROM dated GROUP BY job_name, table_name, last_success_date
"""


def failure_streaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find streaks of consecutive unsuccessful loads per table, with their recovery dates."""
    return load_health.failure_streaks(read_input(spark, tables, COMPLETION_LEDGER))


FAILURE_STREAKS_SQL = """
WITH dated AS (
    SELECT job_name, table_name, batch_date, bool_or(status = 'success') AS good
    FROM bronze_ingestion_control GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (good) OVER dates AS streak, lead(batch_date) OVER dates AS next_date
    FROM dated WINDOW dates AS (PARTITION BY job_name, table_name ORDER BY batch_date)
)
SELECT job_name, table_name, min(batch_date) AS first_date, max(batch_date) AS last_date,
    count(*) AS bad_dates, last(next_date ORDER BY batch_date) AS recovered_on
FROM numbered WHERE NOT good GROUP BY job_name, table_name, streak HAVING count(*) >= 2
"""


def missing_load_dates(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Find calendar date ranges in which a required bronze job has no ledger rows.

    The gate never evaluates a date without ledger rows, so a day on which no job reported shows up
    only here.
    """
    ledger, manifest = read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    return load_health.find_reporting_gaps(ledger, manifest, clock.today)


MISSING_LOAD_DATES_SQL = f"""
WITH {REQUIREMENT_CTE},
calendar AS (
    SELECT unnest(generate_series(min(batch_date), {TODAY_SQL}, INTERVAL 1 DAY))::DATE AS batch_date
    FROM bronze_ingestion_control
),
silent AS (
    SELECT job_name, batch_date FROM requirement, calendar
    EXCEPT
    SELECT job_name, batch_date FROM bronze_ingestion_control
),
numbered AS (
    SELECT *, batch_date - (row_number() OVER (PARTITION BY job_name ORDER BY batch_date))::INT AS gap
    FROM silent
)
SELECT job_name, min(batch_date) AS gap_start, max(batch_date) AS gap_end, count(*) AS gap_days
FROM numbered GROUP BY job_name, gap
"""


def row_count_anomalies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag successful loads whose row count is far above or below the table's rolling median."""
    return load_health.find_row_count_anomalies(
        read_input(spark, tables, COMPLETION_LEDGER)
    )


ROW_COUNT_ANOMALIES_SQL = """
WITH counted AS (
    SELECT job_name, table_name, batch_date, max(row_count) AS row_count FROM bronze_ingestion_control
    WHERE status = 'success' AND row_count IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT c.*, median(p.row_count)::DOUBLE AS baseline
    FROM counted c JOIN counted p ON c.job_name = p.job_name AND c.table_name = p.table_name
        AND p.batch_date BETWEEN c.batch_date - 14 AND c.batch_date - 1
    GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, if(row_count < baseline, 'low', 'high') AS direction FROM compared
WHERE baseline > 0 AND (row_count::DOUBLE * 3 < baseline OR row_count > 3 * baseline)
"""


def source_version_regressions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find successful loads whose source version is no newer than one loaded for an earlier date."""
    return load_health.find_version_regressions(
        read_input(spark, tables, COMPLETION_LEDGER)
    )


SOURCE_VERSION_REGRESSIONS_SQL = """
WITH versioned AS (
    SELECT job_name, table_name, batch_date, max(source_version) AS source_version
    FROM bronze_ingestion_control WHERE status = 'success' AND source_version IS NOT NULL GROUP BY ALL
)
SELECT v.*, max(p.source_version) AS highest_before,
    first(p.batch_date ORDER BY p.source_version DESC, p.batch_date) AS highest_date,
    if(bool_or(p.source_version > v.source_version), 'went_back', 'unchanged') AS finding
FROM versioned v JOIN versioned p ON v.job_name = p.job_name AND v.table_name = p.table_name
    AND p.batch_date < v.batch_date AND p.source_version >= v.source_version
GROUP BY ALL
"""


def load_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize load outcomes and volumes per date, per job and overall."""
    return load_health.summarize_loads(read_input(spark, tables, COMPLETION_LEDGER))


LOAD_SUMMARY_SQL = """
WITH load AS (
    SELECT batch_date, job_name, table_name, max(row_count) FILTER (status = 'success') AS volume,
        CASE WHEN bool_or(status = 'success') THEN 'succeeded'
             WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'unclear' END AS outcome
    FROM bronze_ingestion_control GROUP BY ALL
)
SELECT CASE grouping(batch_date, job_name) WHEN 1 THEN 'date' WHEN 2 THEN 'job' ELSE 'all' END AS grain,
    batch_date, job_name, count(*) AS loads, count(*) FILTER (outcome = 'succeeded') AS succeeded,
    count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'unclear') AS unclear,
    coalesce(sum(volume), 0)::BIGINT AS rows_loaded
FROM load GROUP BY GROUPING SETS ((batch_date), (job_name), ())
"""


def active_tables_estimate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of loaded tables."""
    return load_health.estimate_active_tables(
        read_input(spark, tables, COMPLETION_LEDGER)
    )


# Exact input to the approximate counts: one (date, table) row per successful load.
SUCCESSFUL_TABLES_SQL = """
SELECT batch_date, to_json([job_name, table_name]) FROM bronze_ingestion_control WHERE status = 'success'
"""
