"""Column expressions that format the gate's log and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgate.functions.dates import format_iso_date

# Log searches and alert rules depend on these message formats.
TRIGGERED_FORMAT = "[triggered] %s batch=%s run_id=%s"
FAILED_LAUNCH_FORMAT = "%s batch=%s error=%s"
BREACH_FORMAT = "%s batch=%s missing=['%s']"
UNMAPPED_FORMAT = "%s bundle=%s reason=%s"
FAILED_LOAD_FORMAT = "%s table=%s batch=%s problem=%s"


def format_triggered_message() -> Column:
    """Format a launch message from ``silver_job``, ``batch_date`` and ``trigger_run_id``."""
    batch_date = format_iso_date(F.col("batch_date"))
    return F.format_string(TRIGGERED_FORMAT, "silver_job", batch_date, "trigger_run_id")


def format_failed_launch_message() -> Column:
    """Format a launch failure message from ``silver_job``, ``batch_date`` and ``error``."""
    batch_date = format_iso_date(F.col("batch_date"))
    return F.format_string(FAILED_LAUNCH_FORMAT, "silver_job", batch_date, "error")


def format_breach_message() -> Column:
    """Format an SLA breach message from ``silver_job``, ``batch_date`` and the sorted array ``missing``."""
    batch_date = format_iso_date(F.col("batch_date"))
    return F.format_string(
        BREACH_FORMAT, "silver_job", batch_date, F.array_join("missing", "', '")
    )


def format_unmapped_message() -> Column:
    """Format a missing scheduler id message from ``silver_job``, ``bundle`` and ``reason``."""
    return F.format_string(UNMAPPED_FORMAT, "silver_job", "bundle", "reason")


def format_failed_load_message() -> Column:
    """Format a load failure message from the load key and ``problem``."""
    batch_date = format_iso_date(F.col("batch_date"))
    return F.format_string(
        FAILED_LOAD_FORMAT, "job_name", "table_name", batch_date, "problem"
    )


def format_name_list(column: str) -> Column:
    """Join a sorted array of names into a comma-separated string, keeping the column name."""
    return F.array_join(column, ",").alias(column)
