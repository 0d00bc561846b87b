"""Validation of the completion reports ("calls") sent by bronze jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import parse_iso_date
from batchgate.operators.keyed import get_latest_records
from batchgate.schemas import CALL_ORDER, FAILED, LOAD_KEY, SUCCESS


def is_valid_call() -> Column:
    """Return a predicate for calls the ledger accepts. Empty names and unknown statuses are valid."""
    has_required_fields = F.expr(
        "job_name IS NOT NULL AND table_name IS NOT NULL AND status IS NOT NULL"
    )
    return has_required_fields & parse_iso_date(F.col("batch_date")).isNotNull()


def get_valid_calls(log: DataFrame) -> DataFrame:
    """Return valid calls with ``batch_date`` cast to a date. Redelivered calls are not deduplicated."""
    return log.filter(is_valid_call()).withColumn(
        "batch_date", F.col("batch_date").try_cast("date")
    )


def deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid calls with their load key, ordering columns and any extra ``columns``."""
    return get_valid_calls(log).select(*LOAD_KEY, *CALL_ORDER, *columns).distinct()


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest of the given valid calls for each load key, regardless of arrival order."""
    return get_latest_records(calls, LOAD_KEY, CALL_ORDER)


def _rejection_reasons() -> Column:
    raw_date = F.col("batch_date")
    return F.concat_ws(
        ",",
        F.when(raw_date.isNull(), "missing_date").when(
            parse_iso_date(raw_date).isNull(), "bad_date"
        ),
        F.when(F.col("job_name").isNull(), "missing_job"),
        F.when(F.col("table_name").isNull(), "missing_table"),
        F.when(F.col("status").isNull(), "missing_status"),
    )


def get_rejected_calls(log: DataFrame) -> DataFrame:
    """Return distinct invalid calls with all their columns and comma-separated rejection ``reasons``."""
    return (
        log.filter(~is_valid_call())
        .distinct()
        .withColumn("reasons", _rejection_reasons())
    )


def get_latest_and_rejected_calls(log: DataFrame) -> DataFrame:
    """Return the latest valid calls and the rejected calls in a single pass.

    Valid calls have empty ``reasons``. ``batch_date`` remains a string.
    """
    validated_calls = log.withColumn("reasons", _rejection_reasons()).withColumn(
        "apart", F.expr("if(reasons = '', NULL, call_id)")
    )
    return get_latest_records(validated_calls, [*LOAD_KEY, "apart"], CALL_ORDER).drop(
        "apart"
    )


OUTCOME_COUNT_COLUMNS = ["calls", "succeeded", "failed", "unclear", "rejected"]


def count_hourly_outcomes(log: DataFrame) -> DataFrame:
    """Count log rows by UTC hour and outcome."""
    outcome = (
        F.when(~is_valid_call(), "rejected")
        .when(F.col("status") == SUCCESS, "succeeded")
        .when(F.col("status") == FAILED, "failed")
        .otherwise("unclear")
    )
    return (
        log.withColumn("outcome", outcome)
        .groupBy(F.window("completed_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in OUTCOME_COUNT_COLUMNS[1:]
            ],
        )
    )
