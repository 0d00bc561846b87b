"""Evaluate every batch in the gate's lookback window, using one query plan for any number of jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.dates import format_iso_date, seconds_between
from batchgate.functions.messages import format_breach_message
from batchgate.operators.day_sets import has_date_sql, pack_dates, unpack_dates
from batchgate.operators.readiness import (
    explode_batches,
    get_complete_periods,
    build_job_periods,
    filter_lookback,
)
from batchgate.schemas import BATCH_KEY

# Gate decisions, in order of precedence. A batch with complete inputs is ready even past its deadline.
ALREADY_TRIGGERED = "already_triggered"
READY = "ready"
SLA_BREACH = "sla_breach"
WAITING = "waiting"


def get_launched_batches(triggers: DataFrame) -> DataFrame:
    """Return the distinct batches in the trigger ledger."""
    return triggers.select(*BATCH_KEY).distinct()


def filter_triggered(batches: DataFrame, triggers: DataFrame) -> DataFrame:
    return batches.join(get_launched_batches(triggers), BATCH_KEY, "left_semi")


def exclude_triggered(batches: DataFrame, triggers: DataFrame) -> DataFrame:
    return batches.join(get_launched_batches(triggers), BATCH_KEY, "left_anti")


def with_launched_dates(periods: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add the ``launched`` date bitmask. A date stays launched even if its inputs later fail."""
    launches = pack_dates(triggers, ["silver_job"], launched=True)
    return periods.join(launches, ["silver_job", "period"], "left").fillna(
        {"launched": 0}
    )


def _get_recent_periods(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, since: date
) -> DataFrame:
    periods = build_job_periods(filter_lookback(ledger, since), manifest)
    return with_launched_dates(periods, filter_lookback(triggers, since))


def get_pending_batches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, since: date
) -> DataFrame:
    """Return the unlaunched batches on or after ``since``, with their ``missing`` inputs."""
    return explode_batches(
        _get_recent_periods(ledger, triggers, manifest, since), "known & ~launched"
    )


def get_blocked_batches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, since: date
) -> DataFrame:
    """Return the pending batches that are missing at least one input."""
    periods = _get_recent_periods(ledger, triggers, manifest, since)
    return explode_batches(periods, "known & ~launched & ~complete")


def get_ready_batches(
    ledger: DataFrame,
    triggers: DataFrame,
    manifest: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Return the complete, unlaunched batches, optionally limited to dates on or after ``since``."""
    if since is not None:
        ledger = filter_lookback(ledger, since)
        triggers = filter_lookback(triggers, since)
    periods = with_launched_dates(get_complete_periods(ledger, manifest), triggers)
    return unpack_dates(periods, "complete & ~launched").select(*BATCH_KEY)


def evaluate_batches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, clock: GateClock
) -> DataFrame:
    """Return each batch's ``decision``, its ``deadline`` and any ``missing`` inputs blocking it."""
    was_launched = F.expr(has_date_sql("launched"))
    decision = (
        F.when(was_launched, ALREADY_TRIGGERED)
        .when(F.expr(has_date_sql("complete")), READY)
        .when(F.col("deadline") < clock.as_of, SLA_BREACH)
        .otherwise(WAITING)
    )
    return explode_batches(
        _get_recent_periods(ledger, triggers, manifest, clock.since), "known"
    ).select(
        *BATCH_KEY,
        "bundle",
        "entry_no",
        decision.alias("decision"),
        F.when(was_launched, F.array()).otherwise(F.col("missing")).alias("missing"),
        "deadline",
    )


def find_sla_breaches(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, clock: GateClock
) -> DataFrame:
    """Return the blocked batches whose deadline has passed, with ``overdue_seconds``."""
    overdue_seconds = seconds_between("deadline", F.lit(clock.as_of)).alias(
        "overdue_seconds"
    )
    return (
        get_blocked_batches(ledger, triggers, manifest, clock.since)
        .filter(F.col("deadline") < clock.as_of)
        .select(
            *BATCH_KEY, "bundle", "entry_no", "missing", "deadline", overdue_seconds
        )
    )


def build_bundle_alerts(breaches: DataFrame) -> DataFrame:
    """Build one alert per bundle, listing its breaches in manifest order and then by date.

    An alert is a single string, so its size grows with the bundle's breaches. Lines are concatenated
    per job first, so the bundle's task only performs the final concatenation.
    """
    job_alerts = (
        breaches.withColumn("line", format_breach_message())
        .groupBy("bundle", "entry_no", "silver_job")
        .agg(
            F.count("*").alias("breaches"),
            _concat_sorted_lines("batch_date").alias("line"),
        )
    )
    return job_alerts.groupBy("bundle").agg(
        F.sum("breaches").alias("breaches"),
        _concat_sorted_lines("entry_no", "silver_job").alias("message"),
    )


def _concat_sorted_lines(*order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "line")))["line"], "; "
    )


def with_run_id(batches: DataFrame) -> DataFrame:
    """Add ``trigger_run_id``, derived only from the batch key so duplicate launches can be detected."""
    iso_date = format_iso_date(F.col("batch_date"))
    return batches.withColumn(
        "trigger_run_id", F.concat_ws("@", "silver_job", iso_date)
    )


def trigger_rows(batches: DataFrame, triggered_at: datetime | Column) -> DataFrame:
    """Build the trigger ledger rows that record the launch of the given batches."""
    return with_run_id(batches).select(
        *BATCH_KEY, F.lit(triggered_at).alias("triggered_at"), "trigger_run_id"
    )


def launch_requests(launches: DataFrame) -> DataFrame:
    """Build a scheduler request for each batch, with the ``job_id`` and the batch date as a parameter."""
    return with_run_id(launches).select(
        *BATCH_KEY,
        "job_id",
        format_iso_date(F.col("batch_date")).alias("batch_date_parameter"),
        "trigger_run_id",
    )
