"""SLA alerts: one row per batch whose inputs had not all succeeded by its deadline.

Deadlines are evaluated in event time: the maximum ``completed_at`` seen so far. A late-arriving call
that completed on time retracts or corrects the affected alerts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.dates import MICROS_PER_DAY
from batchgate.operators.arrivals import find_missed_deadlines
from batchgate.operators.calls import get_valid_calls
from batchgate.operators.readiness import is_success, filter_lookback
from batchgate.schemas import FAILED, SUCCESS, UPSTREAM_KEY, TableSpec
from batchgate.sources.literals import create_literal_df
from batchgate.storage.namespace import Namespace
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

SLA_ALERTS = TableSpec(
    "sla_alerts",
    {
        "silver_job": "string",
        "batch_date": "date",
        "deadline": "timestamp",
        "missing": "array<string>",
    },
    partition_by="batch_date",
)

# Each micro-batch's earliest success and earliest non-success report per job and date.
FIRST_REPORTS = TableSpec(
    "sla_first_reports",
    {
        "job_name": "string",
        "batch_date": "date",
        "status": "string",
        "completed_at": "timestamp",
    },
    partition_by="batch_date",
)

LOG_TIME = TableSpec("sla_log_time", {"unix_micros": "bigint"})


def _deadlines_passed(day: date, unix_micros: int) -> bool:
    """Return whether all deadlines for ``day`` have passed. None falls later than the next UTC day."""
    return (day - date(1970, 1, 1)).days + 1 < unix_micros // MICROS_PER_DAY


def update_alerts(
    ops: Namespace, log: DataFrame, manifest: DataFrame, first_date: date
) -> None:
    """Ingest a batch of calls and re-evaluate alerts for their dates and any dates still open.

    The event time is saved last, so a replay after an interruption evaluates the same dates.
    """
    calls = get_valid_calls(log)
    covered_date = F.when(F.col("batch_date") >= first_date, F.col("batch_date"))
    max_micros, batch_dates = calls.agg(
        F.max(F.unix_micros("completed_at")), F.collect_set(covered_date)
    ).first()
    if max_micros is None:
        return
    reports = ops.table(FIRST_REPORTS)
    log_time = ops.table(LOG_TIME)
    reports.append(
        filter_lookback(calls, first_date)
        .groupBy(
            *UPSTREAM_KEY,
            F.when(is_success(), SUCCESS).otherwise(FAILED).alias("status"),
        )
        .agg(F.min("completed_at").alias("completed_at"))
    )

    prev_time = log_time.read().first()
    now_micros = max(max_micros, prev_time.unix_micros) if prev_time else max_micros
    open_dates = {
        day
        for day in reports.dates()
        if not (prev_time and _deadlines_passed(day, prev_time.unix_micros))
    }
    if dates := open_dates.union(batch_dates):
        alerts = find_missed_deadlines(
            reports.read(dates), manifest, F.timestamp_micros(F.lit(now_micros))
        )
        ops.table(SLA_ALERTS).overwrite(alerts, dates)
    log_time.rewrite(
        create_literal_df(ops.spark, [{"unix_micros": now_micros}], LOG_TIME.ddl)
    )


def stream_sla_alerts(
    ops: Namespace,
    log: DataFrame,
    manifest: DataFrame,
    first_date: date,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the alert table from ``first_date`` onward. The log must fully cover those dates."""
    return start_stream(
        log,
        lambda calls, _: update_alerts(ops, calls, manifest, first_date),
        ops.checkpoint(SLA_ALERTS.name),
        interval_seconds,
    )
