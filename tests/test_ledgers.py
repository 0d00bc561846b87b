"""Tests for recording load completions in the ledger."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from batchgate.clock import GateClock, parse_batch_date
from batchgate.functions.dates import parse_iso_date
from batchgate.operators.audits import find_constraint_violations
from batchgate.plans import ledgers
from batchgate.schemas import COMPLETION_LEDGER, COMPLETION_LOG, TRIGGER_LEDGER
from tests.awkward import BAD_DATES
from tests.rows import (
    DAY,
    NOON,
    Stop,
    at,
    make_call,
    create_dataframe,
    load,
    stop,
    values,
)

LOAD_KEY = {"job_name": "a", "table_name": "t", "batch_date": "2024-03-01"}


def test_call_overwrites_newer_success_including_with_nulls(spark, ops):
    ledger = ops.table(COMPLETION_LEDGER)
    ledger.append(
        create_dataframe(
            spark, COMPLETION_LEDGER, [load("a", row_count=10, completed_at=at(99))]
        )
    )
    ledgers.record_completions(
        ops, create_dataframe(spark, COMPLETION_LOG, [make_call(1, "a", "failed")])
    )
    assert values(ledger.read(), "status", "row_count", "completed_at") == [
        ("failed", None, NOON)
    ]


def test_record_completions_is_idempotent_for_ledger_and_quarantine(spark, ops, caplog):
    invalid_call = make_call(3, None, batch_date="2024-3-1")
    log_df = create_dataframe(
        spark,
        COMPLETION_LOG,
        [make_call(2, "a"), make_call(1, "a", "failed"), invalid_call, invalid_call],
    )
    for _ in range(2):
        ledgers.record_completions(ops, log_df)
        assert values(ops.table(COMPLETION_LEDGER).read(), "status") == [("success",)]
        rejected_df = ops.table(ledgers.REJECTED_CALLS).read()
        assert values(rejected_df, "call_id", "status", "reasons") == [
            (3, "success", "bad_date,missing_job")
        ]
    assert "1 invalid calls" in caplog.text


def test_stores_calendar_boundary_dates(spark, ops):
    dates = [date.min, date(1582, 10, 10), date.max]
    rows = [
        make_call(call_id, "a", batch_date=batch_date.isoformat())
        for call_id, batch_date in enumerate(dates)
    ]
    for _ in range(2):
        ledgers.record_completions(ops, create_dataframe(spark, COMPLETION_LOG, rows))
    assert values(ops.table(COMPLETION_LEDGER).read(), "batch_date") == [
        (batch_date,) for batch_date in dates
    ]


def test_audited_load_records_success_then_failure(spark, ops):
    report = partial(ledgers.record_completions, ops)
    ledger = ops.table(COMPLETION_LEDGER)
    started_at = datetime.now(UTC)
    assert (
        ledgers.run_audited_load(spark, lambda: 2**40, report, run_id="r1", **LOAD_KEY)
        == 2**40
    )
    ((*stored_values, completed_at),) = values(ledger.read())
    assert stored_values == [DAY, "a", "t", "success", 2**40, None, "r1"]
    assert started_at <= completed_at <= datetime.now(UTC)

    with pytest.raises(Stop):
        ledgers.run_audited_load(spark, stop, report, **LOAD_KEY)
    assert values(ledger.read(), "status", "row_count") == [("failed", None)]


def test_audited_load_validates_batch_date_before_loading(spark):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        ledgers.run_audited_load(
            spark, stop, stop, **{**LOAD_KEY, "batch_date": "20240301"}
        )


def test_only_strict_iso_dates_are_accepted(spark):
    invalid_dates = [
        *filter(None, BAD_DATES),
        "",
        "2024-03",
        "2024-W10-2",
        " 2024-03-05",
        "2023-02-29",
    ]
    log_df = create_dataframe(
        spark,
        COMPLETION_LOG,
        [{"batch_date": date_str} for date_str in [*invalid_dates, "2024-02-29"]],
    )
    assert values(log_df.select(parse_iso_date(F.col("batch_date"))).dropna()) == [
        (date(2024, 2, 29),)
    ]
    for date_str in invalid_dates:
        with pytest.raises(ValueError):
            parse_batch_date(date_str)


def test_audit_reports_nulls_in_required_columns(spark):
    ledger_df = create_dataframe(spark, COMPLETION_LEDGER, [load("a", None), load("b")])
    triggers_df = create_dataframe(
        spark, TRIGGER_LEDGER, [{"silver_job": "s", "triggered_at": NOON}]
    )
    violations = values(
        find_constraint_violations(ledger_df, triggers_df), "rule", "job_name"
    )
    assert violations == [("null_required", "a"), ("null_required", "s")]


def test_clock_requires_time_zone_and_uses_utc_date():
    with pytest.raises(ValueError, match="time zone"):
        GateClock(datetime(2024, 3, 1))
    assert GateClock(datetime.fromisoformat("2024-03-02T08:30+09:00")).since == date(
        2024, 2, 27
    )
