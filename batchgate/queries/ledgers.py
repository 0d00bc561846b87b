"""Queries that create, populate, audit and repair the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.dates import parse_iso_date, format_iso_date
from batchgate.operators import audits
from batchgate.operators.calls import get_rejected_calls, get_valid_calls
from batchgate.plans import ledgers
from batchgate.queries.common import (
    CALL_CTES,
    GOOD_DATE_SQL,
    LEDGER_COLUMNS_SQL,
    MERGED_CTES,
    copy_to_scratch_namespace,
)
from batchgate.schemas import COMPLETION_LEDGER, COMPLETION_LOG, TRIGGER_LEDGER
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.storage.namespace import Namespace


def create_ledgers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Create and populate both ledgers, rerun the setup, and profile the stored columns.

    Keys are not enforced, so duplicate rows are kept; a null in a required column fails the load.
    CLI: ``batchgate create-ledgers`` and ``batchgate import-ledgers``.
    """
    namespace = Namespace.scratch(spark)
    for table in ledgers.create_ledgers(namespace):
        table.append(read_input(spark, tables, table.spec))
    reopened = ledgers.create_ledgers(
        Namespace(spark, f"{namespace.catalog}.{namespace.schema}")
    )
    completions, triggers = (
        audits.profile_columns(table.spec.name, table.read()) for table in reopened
    )
    return completions.unionByName(triggers)


CREATE_LEDGERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{spec.name}' AS ledger, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS stored_rows, count(*) - count({column}) AS null_rows FROM {spec.name}"""
    for spec in (COMPLETION_LEDGER, TRIGGER_LEDGER)
    for column, data_type in spec.columns.items()
)


def completion_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate valid calls and project them onto the completion ledger schema."""
    valid_calls = get_valid_calls(read_input(spark, tables, COMPLETION_LOG))
    return valid_calls.distinct().select(*COMPLETION_LEDGER.columns)


COMPLETION_RECORDS_SQL = f"WITH {CALL_CTES} SELECT {LEDGER_COLUMNS_SQL} FROM valid_call"


def batch_date_iso(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each distinct date string in the log with its parsed date (null if invalid) and row count."""
    raw_date_counts = (
        read_input(spark, tables, COMPLETION_LOG).groupBy("batch_date").count()
    )
    parsed_date = parse_iso_date(F.col("batch_date"))
    return raw_date_counts.select(
        F.col("batch_date").alias("batch_date_text"),
        parsed_date.alias("batch_date"),
        format_iso_date(parsed_date).alias("iso_text"),
        F.col("count").alias("log_rows"),
    )


BATCH_DATE_ISO_SQL = f"""
SELECT batch_date AS batch_date_text, day AS batch_date, day::VARCHAR AS iso_text, count(*) AS log_rows
FROM (SELECT batch_date, if({GOOD_DATE_SQL}, try_cast(batch_date AS DATE), NULL) AS day
      FROM completion_log)
GROUP BY 1, 2, 3
"""


def record_completions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert the log into a copy of the completion ledger and return the stored ledger.

    The latest valid call for each load replaces its existing rows, invalid calls are quarantined, and
    all other rows are unchanged. CLI: ``batchgate merge-log``.
    """
    namespace = copy_to_scratch_namespace(spark, tables, COMPLETION_LEDGER)
    ledgers.record_completions(namespace, read_input(spark, tables, COMPLETION_LOG))
    return namespace.table(COMPLETION_LEDGER).read()


RECORD_COMPLETIONS_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged"


def rejected_completions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Quarantine calls that fail validation and return them with all rejection reasons."""
    namespace = Namespace.scratch(spark)
    ledgers.quarantine_calls(
        namespace, get_rejected_calls(read_input(spark, tables, COMPLETION_LOG))
    )
    rejected_calls = namespace.table(ledgers.REJECTED_CALLS).read()
    return rejected_calls.selectExpr(
        "call_id", "batch_date AS batch_date_text", "job_name", "reasons"
    )


REJECTED_COMPLETIONS_SQL = f"""
SELECT DISTINCT call_id, batch_date AS batch_date_text, job_name,
    concat_ws(',',
        if(batch_date IS NULL, 'missing_date', NULL),
        if(batch_date IS NOT NULL AND NOT {GOOD_DATE_SQL}, 'bad_date', NULL),
        if(job_name IS NULL, 'missing_job', NULL),
        if(table_name IS NULL, 'missing_table', NULL),
        if(status IS NULL, 'missing_status', NULL)) AS reasons
FROM completion_log WHERE reasons <> ''
"""


def ledger_repair(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate a copy of the completion ledger by load key and return the stored ledger.

    The latest row per load is kept intact. CLI: ``batchgate repair-ledger``.
    """
    namespace = copy_to_scratch_namespace(spark, tables, COMPLETION_LEDGER)
    ledgers.deduplicate_ledger(namespace)
    return namespace.table(COMPLETION_LEDGER).read()


LEDGER_REPAIR_SQL = """
SELECT * FROM bronze_ingestion_control
QUALIFY row_number() OVER (
    PARTITION BY batch_date, job_name, table_name
    ORDER BY completed_at DESC, status DESC, row_count DESC NULLS LAST,
        source_version DESC NULLS LAST, run_id DESC NULLS LAST) = 1
"""


def constraint_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check both ledgers for duplicate keys, nulls in required columns and unknown statuses."""
    return audits.find_constraint_violations(
        *read_inputs(spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER)
    )


CONSTRAINT_AUDIT_SQL = """
WITH entry AS (
    SELECT 'bronze_ingestion_control' AS ledger, batch_date, job_name, table_name, status,
        status IS NULL OR completed_at IS NULL AS lacks_value, to_json(l)::VARCHAR AS whole
    FROM bronze_ingestion_control l
    UNION ALL
    SELECT 'silver_trigger_control', batch_date, silver_job, '', NULL, triggered_at IS NULL, to_json(t)
    FROM silver_trigger_control t
),
offence AS (
    SELECT 'duplicate_key' AS rule, * FROM entry
    QUALIFY count(*) OVER (PARTITION BY ledger, batch_date, job_name, table_name) > 1
    UNION ALL
    SELECT 'unknown_status', * FROM entry WHERE status NOT IN ('success', 'failed')
    UNION ALL
    SELECT 'null_required', * FROM entry
    WHERE lacks_value OR batch_date IS NULL OR job_name IS NULL OR table_name IS NULL
)
SELECT ledger, rule, batch_date, job_name, table_name,
    count(*) AS offending_rows, count(DISTINCT whole) AS distinct_rows
FROM offence GROUP BY ALL
"""
