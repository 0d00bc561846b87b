"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from queue import Queue

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from batchgate.functions.messages import format_name_list
from batchgate.operators.readiness import get_complete_batches
from batchgate.plans.ledgers import REJECTED_CALLS, completion_call, record_completions
from batchgate.queries import streams
from batchgate.queries.common import (
    EXPORT_CLOCK,
    get_new_triggers,
    copy_to_scratch_namespace,
)
from batchgate.queries.ledgers import RECORD_COMPLETIONS_SQL, REJECTED_COMPLETIONS_SQL
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    LANDING_FILES,
    MANIFEST,
    TRIGGER_LEDGER,
    TRIPS,
    TableSpec,
)
from batchgate.sources.exports import read_input, stream_files
from batchgate.streaming import activity, alerts, files, gate, ledger, zones
from batchgate.streaming.runner import AVAILABLE_NOW
from tests.awkward import BAD_FILES
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    DAY,
    Stop,
    make_arrow_table,
    at,
    make_call,
    day,
    create_dataframe,
    job,
    read_parquet_rows,
    values,
)


@pytest.fixture
def deliver(spark, awkward_export, tmp_path, monkeypatch) -> Callable:
    """Stream a table in three out-of-order micro-batches, failing and restarting after the second.

    The failure occurs after that micro-batch is processed but before Spark commits it, so the restart replays it.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_second_batch(
        writer: DataStreamWriter, process_batch: Callable
    ) -> DataStreamWriter:
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise Stop

        return original_foreach_batch(writer, process_then_fail)

    def run_with_restart(
        spec: TableSpec, start_query: Callable, first_arg: object, *extra_args: object
    ) -> None:
        rows = read_parquet_rows(awkward_export, spec)
        for part in range(3):
            pyarrow.parquet.write_table(
                make_arrow_table(spec, rows[part::3]), tmp_path / f"{part}.parquet"
            )
        stream_df = stream_files(spark, str(tmp_path), spec, files_per_batch=1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
            start_query(
                first_arg, stream_df, *extra_args, interval_seconds=AVAILABLE_NOW
            ).awaitTermination()
        start_query(
            first_arg, stream_df, *extra_args, interval_seconds=AVAILABLE_NOW
        ).awaitTermination()

    return run_with_restart


def test_gate_updates_ledger_and_launches_each_batch_once(
    spark, awkward_export, deliver, caplog
):
    ops = copy_to_scratch_namespace(
        spark, awkward_export, COMPLETION_LEDGER, TRIGGER_LEDGER
    )
    manifest_df = read_input(spark, awkward_export, MANIFEST)
    launched_batches = []
    context = gate.GateContext(
        ops,
        manifest_df,
        launch=lambda batches_df: launched_batches.extend(
            values(batches_df, *BATCH_KEY)
        ),
        read_clock=lambda: EXPORT_CLOCK,
    )
    deliver(COMPLETION_LOG, gate.stream_gate, context)

    ledger_df = ops.table(COMPLETION_LEDGER).read()
    triggers_df = get_new_triggers(ops, awkward_export)
    assert_matches_sql(ledger_df, awkward_export, RECORD_COMPLETIONS_SQL)
    assert sorted(launched_batches) == values(triggers_df, *BATCH_KEY)
    trigger_counts_df = triggers_df.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("trigger_rows")
    )
    still_ready_df = trigger_counts_df.join(
        get_complete_batches(ledger_df, manifest_df), BATCH_KEY
    )
    assert_matches_sql(still_ready_df, awkward_export, streams.STREAMING_GATE_SQL)
    expected_rejections = run_sql(awkward_export, REJECTED_COMPLETIONS_SQL)
    assert ops.table(REJECTED_CALLS).read().count() == expected_rejections.num_rows
    assert "SLA breach" in caplog.text


def test_bursts(ops, awkward_export, deliver):
    deliver(COMPLETION_LOG, activity.stream_update_bursts, ops)
    assert_matches_sql(
        activity.update_bursts(ops), awkward_export, streams.UPDATE_BURSTS_SQL
    )


def test_hourly_outcomes(ops, awkward_export, deliver):
    deliver(COMPLETION_LOG, activity.stream_hourly_outcomes, ops)
    assert_matches_sql(
        activity.compute_failure_rates(ops),
        awkward_export,
        streams.STREAM_FAILURE_RATES_SQL,
    )


def test_sla_alerts(spark, ops, awkward_export, deliver):
    manifest_df = read_input(spark, awkward_export, MANIFEST)
    deliver(COMPLETION_LOG, alerts.stream_sla_alerts, ops, manifest_df, day(1))
    alerts_df = (
        ops.table(alerts.SLA_ALERTS)
        .read()
        .withColumn("missing", format_name_list("missing"))
    )
    assert_matches_sql(alerts_df, awkward_export, streams.STREAM_SLA_ALERTS_SQL)


def test_file_ingest(ops, awkward_export, deliver):
    deliver(LANDING_FILES, files.stream_file_ingest, ops)
    assert_matches_sql(
        files.get_ingest_progress(ops), awkward_export, streams.STREAM_FILE_INGEST_SQL
    )
    assert values(
        ops.table(files.QUARANTINED_FILES).read(), "file_name", "body"
    ) == sorted(BAD_FILES)


def test_zone_totals(ops, awkward_export, deliver):
    deliver(TRIPS, zones.stream_zone_totals, ops)
    totals_df = ops.table(zones.LIVE_ZONE_TOTALS).read()
    assert_matches_sql(totals_df, awkward_export, streams.STREAM_ZONE_TOTALS_SQL)


def test_late_call_merges_two_bursts_across_midnight(spark, ops, tmp_path):
    inbox = ledger.Inbox(str(tmp_path))
    start = 12 * 3600 - 130
    expected = [[(at(start), 1), (at(start + 240), 1)], [(at(start), 3)]]
    for offsets, expected_bursts in zip([(0, 240), (120, 240)], expected):
        inbox.submit(
            create_dataframe(
                spark,
                COMPLETION_LOG,
                [make_call(n, "a", seconds=start + n) for n in offsets],
            )
        )
        query = activity.stream_update_bursts(
            ops, inbox.stream(spark), interval_seconds=AVAILABLE_NOW
        )
        query.awaitTermination()
        assert (
            values(activity.update_bursts(ops), "burst_start", "changes")
            == expected_bursts
        )


def test_alert_fires_on_event_time_and_clears_when_on_time_call_arrives_late(
    spark, ops
):
    manifest_df = create_dataframe(spark, MANIFEST, [job("s", "a")])
    deadline = 12 * 3600
    steps = [
        (make_call(1, "a", "failed", deadline), []),
        (
            make_call(2, "other", seconds=9 * deadline, batch_date="2024-01-01"),
            [("s", DAY, ["a"])],
        ),
        (make_call(3, "a", seconds=deadline), []),
    ]
    for call, expected in steps:
        alerts.update_alerts(
            ops, create_dataframe(spark, COMPLETION_LOG, [call]), manifest_df, DAY
        )
        assert (
            values(ops.table(alerts.SLA_ALERTS).read(), *BATCH_KEY, "missing")
            == expected
        )


def test_concurrent_writers_lose_no_updates_and_reader_sees_consistent_snapshots(
    spark, ops, tmp_path
):
    inbox = ledger.Inbox(str(tmp_path / "inbox"))
    snapshots = []

    def submit_calls(job_index: int) -> None:
        for status in ("failed", "success"):
            key = {
                "job_name": f"job{job_index}",
                "table_name": "t",
                "batch_date": "2024-03-01",
            }
            inbox.submit(completion_call(spark, status=status, **key))

    query = ledger.stream_ledger(
        ops,
        inbox.stream(spark),
        after_batch=lambda ledger_df: snapshots.append(
            values(ledger_df, "job_name", "status")
        ),
        interval_seconds=0.1,
    )
    try:
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(submit_calls, range(8)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert snapshots[-1] == [(f"job{job_index}", "success") for job_index in range(8)]
    assert all(len(dict(rows)) == len(rows) for rows in snapshots)
    assert [len(rows) for rows in snapshots] == sorted(map(len, snapshots))


def test_debouncer_waits_for_quiet_period_and_min_interval():
    debouncer = gate.Debouncer(changed_at=at(0))
    assert [debouncer.is_due(at(seconds)) for seconds in (119.9, 120)] == [False, True]
    debouncer.ran(at(120))
    assert not debouncer.is_due(at(9_999))
    debouncer.quiet, debouncer.changed_at = timedelta(seconds=1), at(121)
    assert [debouncer.is_due(at(seconds)) for seconds in (179.9, 180)] == [False, True]


def test_debounced_gate_runs_once_after_wall_clock_quiet_period(spark, ops, tmp_path):
    inbox = ledger.Inbox(str(tmp_path))
    runs = Queue()
    quiet_period = timedelta(seconds=2)
    reported_at = datetime.now(UTC)
    today = reported_at.date().isoformat()
    inbox.submit(
        completion_call(
            spark, job_name="a", table_name="t", batch_date=today, status="success"
        )
    )
    context = gate.GateContext(
        ops, create_dataframe(spark, MANIFEST, [job("s", "a")]), report=runs.put
    )
    debouncer = gate.Debouncer(quiet_period, min_interval=timedelta(0))
    query = gate.start_debounced_gate(
        context, inbox.stream(spark), debounce=debouncer, poll_seconds=0.2
    )
    try:
        run = runs.get(timeout=180)
        time.sleep(quiet_period.total_seconds() + 1)
    finally:
        query.stop()
    ((action, run_at),) = values(run.log, "action", "run_at")
    assert action == "launch" and run_at >= reported_at + quiet_period
    assert runs.empty()


def test_direct_ledger_write_triggers_debounced_gate(spark, ops):
    runs = Queue()
    manifest_df = create_dataframe(spark, MANIFEST, [job("s", "a")])
    context = gate.GateContext(
        ops, manifest_df, read_clock=lambda: EXPORT_CLOCK, report=runs.put
    )
    no_delay_debouncer = gate.Debouncer(timedelta(0), timedelta(0))
    query = gate.start_debounced_gate(
        context,
        ledger.Inbox.of(ops).stream(spark),
        debounce=no_delay_debouncer,
        poll_seconds=0.2,
    )
    try:
        assert runs.get(timeout=180).totals["launch"] == 0
        record_completions(
            ops, create_dataframe(spark, COMPLETION_LOG, [make_call(1, "a")])
        )
        assert runs.get(timeout=180).totals["launch"] == 1
    finally:
        query.stop()
