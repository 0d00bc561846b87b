"""Shared query helpers: the default clock, scratch copies of exported tables, and SQL fragments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.operators.keyed import anti_join
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    MANIFEST,
    TRIGGER_LEDGER,
    TableSpec,
)
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.storage.namespace import Namespace

# Default as-of time for queries over an export.
EXPORT_CLOCK = GateClock(datetime(2024, 3, 1, 23, 30, tzinfo=UTC))


def read_gate_inputs(spark: SparkSession, tables: Tables) -> list[DataFrame]:
    """Read the completion ledger, the trigger ledger and the manifest."""
    return read_inputs(spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER, MANIFEST)


def copy_to_scratch_namespace(
    spark: SparkSession, tables: Tables, *specs: TableSpec
) -> Namespace:
    """Copy the given exported tables into a new scratch namespace and return it."""
    namespace = Namespace.scratch(spark)

    def copy_table(spec: TableSpec) -> None:
        namespace.table(spec).append(read_input(spark, tables, spec))

    with ThreadPoolExecutor() as pool:
        # Wrap once per table so each thread gets its own copy of the Spark local properties.
        for future in [
            pool.submit(inheritable_thread_target(spark)(copy_table), spec)
            for spec in specs
        ]:
            future.result()
    return namespace


def get_new_triggers(ops: Namespace, tables: Tables) -> DataFrame:
    """Return the stored trigger rows for batches that are not in the exported trigger ledger."""
    exported_triggers = read_input(ops.spark, tables, TRIGGER_LEDGER)
    return anti_join(ops.table(TRIGGER_LEDGER).read(), exported_triggers, BATCH_KEY)


NOW_SQL = f"TIMESTAMPTZ '{EXPORT_CLOCK.as_of}'"
TODAY_SQL = f"DATE '{EXPORT_CLOCK.today}'"
SINCE_SQL = f"DATE '{EXPORT_CLOCK.since}'"

REQUIREMENT_CTE = """
requirement AS (
    SELECT DISTINCT silver_job, job_name
    FROM (SELECT silver_job, unnest(requires) AS job_name FROM silver_dependencies)
    WHERE job_name IS NOT NULL
)"""

DEADLINE_SQL = """
CASE WHEN coalesce(sla_hour_jst, 9) BETWEEN 0 AND 23 AND coalesce(sla_minute_jst, 0) BETWEEN 0 AND 59
     THEN timezone('Etc/GMT-9', batch_date + INTERVAL 1 DAY
         + to_hours(coalesce(sla_hour_jst, 9)) + to_minutes(coalesce(sla_minute_jst, 0)))
END"""

# ``need``: one row per dependency and ledger date. ``batch``: aggregated per silver job and date.
BATCH_CTES = f"""{REQUIREMENT_CTE},
need AS (
    SELECT r.silver_job, m.bundle, m.entry_no, d.batch_date, r.job_name, {DEADLINE_SQL} AS deadline,
        (SELECT min(completed_at) FROM bronze_ingestion_control l
         WHERE l.job_name = r.job_name AND l.batch_date = d.batch_date AND l.status = 'success'
        ) AS arrived_at,
        EXISTS (SELECT 1 FROM silver_trigger_control t
                WHERE t.silver_job = r.silver_job AND t.batch_date = d.batch_date) AS triggered
    FROM requirement r JOIN silver_dependencies m USING (silver_job),
        (SELECT DISTINCT batch_date FROM bronze_ingestion_control) d
),
batch AS (
    SELECT silver_job, bundle, entry_no, batch_date, deadline, triggered,
        bool_and(arrived_at IS NOT NULL) AS complete,
        max(arrived_at) AS last_arrival,
        coalesce(list(job_name ORDER BY job_name) FILTER (arrived_at IS NULL), []) AS unmet
    FROM need GROUP BY ALL
)"""

UNMET_TEXT_SQL = "coalesce(array_to_string(unmet, ','), '')"

GOOD_DATE_SQL = """(
    regexp_full_match(batch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND batch_date >= '0001'
    AND try_cast(batch_date AS DATE) IS NOT NULL
)"""

LEDGER_COLUMNS_SQL = ", ".join(COMPLETION_LEDGER.columns)

# ``valid_call``: deduplicated valid calls. ``winner``: the latest call per load.
CALL_CTES = f"""
valid_call AS (
    SELECT DISTINCT * REPLACE (try_cast(batch_date AS DATE) AS batch_date) FROM completion_log
    WHERE job_name IS NOT NULL AND table_name IS NOT NULL AND status IS NOT NULL AND {GOOD_DATE_SQL}
),
winner AS (
    SELECT * FROM valid_call
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, job_name, table_name ORDER BY completed_at DESC, call_id DESC) = 1
)"""

# ``merged``: the completion ledger after upserting the log.
MERGED_CTES = f"""{CALL_CTES},
merged AS (
    SELECT {LEDGER_COLUMNS_SQL} FROM winner
    UNION ALL
    SELECT {LEDGER_COLUMNS_SQL}
    FROM bronze_ingestion_control ANTI JOIN winner USING (batch_date, job_name, table_name)
)"""


def build_complete_batches_sql(ledger_table: str) -> str:
    """Build a query for the complete batches in a ledger. Requires the ``requirement`` CTE."""
    return f"""
    SELECT r.silver_job, d.batch_date
    FROM requirement r, (SELECT DISTINCT batch_date FROM {ledger_table}) d
    GROUP BY ALL
    HAVING bool_and(EXISTS (
        SELECT 1 FROM {ledger_table} l
        WHERE l.job_name = r.job_name AND l.batch_date = d.batch_date AND l.status = 'success'))"""
