"""Tests for gate decisions and recovery from interrupted runs."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

import pytest

from batchgate import errors
from batchgate.clock import GateClock
from batchgate.operators.gate import evaluate_batches
from batchgate.plans import backlog, gatekeeper
from batchgate.queries.common import (
    EXPORT_CLOCK,
    get_new_triggers,
    copy_to_scratch_namespace,
)
from batchgate.queries.gate_runs import CATCH_UP_RUNS, GATE_CATCH_UP_SQL
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    JOB_ID_MAPS,
    MANIFEST,
    TRIGGER_LEDGER,
)
from batchgate.sources.exports import read_inputs
from batchgate.sources.manifest import (
    ManifestEntry,
    create_id_map_df,
    create_manifest_df,
)
from tests.comparison import assert_matches_sql
from tests.rows import (
    NOON,
    Stop,
    make_call,
    day,
    create_dataframe,
    job,
    load,
    stop,
    values,
)

# This time is exactly the SLA deadline of the previous day's sales batch.
MIDNIGHT_CLOCK = GateClock(datetime(2024, 3, 1, tzinfo=UTC))
JOB_IDS_JSON = '{"silver_sales": "101", "silver_inventory": 102, "extra": 7}'
EXPECTED_LAUNCHES = [("silver_inventory", day(-3)), ("silver_sales", day(0))]


@pytest.fixture
def ledger(spark):
    sales_dependencies = ["bronze_orders", "bronze_order_lines", "bronze_customer"]
    rows = [
        load("bronze_orders", on=day(-4)),
        load("bronze_customer", "failed", day(-3)),
        load("bronze_stock", on=day(-3)),
        load("bronze_warehouse", on=day(-3)),
        load("bronze_orders", on=day(-1)),
        load("bronze_orders", on=day(-1), table="archive"),
        load("bronze_order_lines", on=day(-1)),
        load("bronze_customer", "SUCCESS", day(-1)),
        load("bronze_stock", on=day(-1)),
        *map(load, sales_dependencies),
        load("bronze_orders", "failed", table="archive"),
        load("bronze_other", "failed", day(2)),
    ]
    return create_dataframe(spark, COMPLETION_LEDGER, rows)


@pytest.fixture
def triggers(spark, ops):
    table = ops.table(TRIGGER_LEDGER)
    row = {"silver_job": "silver_sales", "batch_date": day(-3), "triggered_at": NOON}
    table.append(create_dataframe(spark, TRIGGER_LEDGER, [row]))
    return table


@pytest.fixture
def run_gate(spark, ops, ledger, triggers):
    def run(job_ids_json: str = JOB_IDS_JSON, **options) -> gatekeeper.GateRun:
        id_maps = create_id_map_df(spark, job_ids_json)
        return gatekeeper.run_gate(
            ops,
            ledger,
            create_manifest_df(spark),
            MIDNIGHT_CLOCK,
            id_maps=id_maps,
            **options,
        )

    return run


def test_each_batch_gets_first_matching_decision(spark, ledger, triggers):
    decisions = evaluate_batches(
        ledger, triggers.read(), create_manifest_df(spark), MIDNIGHT_CLOCK
    )
    assert values(decisions, *BATCH_KEY, "decision", "missing") == [
        ("silver_inventory", day(-3), "ready", []),
        ("silver_inventory", day(-1), "sla_breach", ["bronze_warehouse"]),
        ("silver_inventory", day(0), "waiting", ["bronze_stock", "bronze_warehouse"]),
        ("silver_inventory", day(2), "waiting", ["bronze_stock", "bronze_warehouse"]),
        ("silver_sales", day(-3), "already_triggered", []),
        ("silver_sales", day(-1), "waiting", ["bronze_customer"]),
        ("silver_sales", day(0), "ready", []),
        (
            "silver_sales",
            day(2),
            "waiting",
            ["bronze_customer", "bronze_order_lines", "bronze_orders"],
        ),
    ]


@pytest.mark.parametrize(
    "micros, overdue_sales", [(-1, [(day(-4),)]), (0, []), (1, [(day(-1),)])]
)
def test_lookback_and_deadline_boundaries_have_microsecond_precision(
    spark, ledger, triggers, micros, overdue_sales
):
    clock = MIDNIGHT_CLOCK.later(timedelta(microseconds=micros))
    decisions = evaluate_batches(
        ledger, triggers.read(), create_manifest_df(spark), clock
    )
    overdue_df = decisions.filter(
        "decision = 'sla_breach' AND silver_job = 'silver_sales'"
    )
    assert values(overdue_df, "batch_date") == overdue_sales


def test_gate_launches_once_and_rerun_only_reports_breach(
    ops, run_gate, triggers, caplog
):
    caplog.set_level(logging.INFO, "batchgate")
    first_run, second_run = run_gate(), run_gate()

    assert values(first_run.actions("launch"), *BATCH_KEY) == EXPECTED_LAUNCHES
    assert values(second_run.log, "action") == [("breach",)]
    assert triggers.read().count() == 3
    requests = ops.table(gatekeeper.LAUNCH_REQUESTS).read()
    assert values(requests, "job_id", "batch_date_parameter") == [
        (101, "2024-03-01"),
        (102, "2024-02-27"),
    ]
    assert caplog.messages == [
        "[triggered] silver_sales batch=2024-03-01 run_id=silver_sales@2024-03-01",
        "[triggered] silver_inventory batch=2024-02-27 run_id=silver_inventory@2024-02-27",
    ]
    with pytest.raises(errors.SlaBreach) as exc_info:
        second_run.raise_on_failure()
    breach_message = "silver_inventory batch=2024-02-29 missing=['bronze_warehouse']"
    assert str(exc_info.value) == f"SLA breach (1): {breach_message}"


@pytest.mark.parametrize(
    "spec",
    [gatekeeper.LAUNCH_REQUESTS, gatekeeper.GATE_LOG, TRIGGER_LEDGER],
    ids=lambda spec: spec.name,
)
def test_crash_after_any_write_causes_no_data_loss_or_duplicates(
    ops, run_gate, triggers, monkeypatch, spec
):
    original_append = ops.table(spec).append
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ops.table(spec), "append", lambda df: stop(original_append(df)))
        run_gate()
    run_gate()
    assert (
        values(ops.table(gatekeeper.LAUNCH_REQUESTS).read(), *BATCH_KEY)
        == EXPECTED_LAUNCHES
    )
    assert (
        values(
            ops.read(gatekeeper.GATE_LOG).filter("message LIKE '[triggered]%'"),
            *BATCH_KEY,
        )
        == EXPECTED_LAUNCHES
    )
    assert triggers.read().count() == 3


def test_trigger_ledger_and_gate_log_record_latest_launcher_run_id(
    ops, run_gate, triggers, monkeypatch
):
    def make_launcher(attempt: int):
        return lambda batches: batches.selectExpr(
            *BATCH_KEY, f"job_id * 10 + {attempt} AS trigger_run_id"
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(triggers, "append", stop)
        run_gate(launch=make_launcher(1))
    run_gate(launch=make_launcher(2))
    assert values(triggers.read(), "trigger_run_id") == [(None,), ("1012",), ("1022",)]
    assert values(
        ops.read(gatekeeper.GATE_LOG).filter("action = 'launch'"), "message"
    ) == [
        ("[triggered] silver_inventory batch=2024-02-27 run_id=1022",),
        ("[triggered] silver_sales batch=2024-03-01 run_id=1012",),
    ]


def test_failed_launch_is_not_recorded(run_gate, triggers):
    with pytest.raises(Stop):
        run_gate(launch=stop)
    assert triggers.read().count() == 1


def test_bundle_with_an_unmapped_job_launches_nothing(run_gate, triggers):
    with pytest.raises(
        errors.UnmappedJobs, match="silver_inventory bundle=core reason=no_id"
    ):
        run_gate('{"silver_sales": 101}').raise_on_failure()
    assert triggers.read().count() == 1


def test_error_message_reports_total_count_and_truncates_findings(spark, ops):
    manifest = create_dataframe(
        spark, MANIFEST, [job(f"s{index:03}") for index in range(60)]
    )
    with pytest.raises(
        errors.UnmappedJobs,
        match=r"\(60\): s000 .*s049 [^;]*; and 10 more, all in .*findings",
    ):
        gatekeeper.require_job_ids(
            ops, manifest, create_dataframe(spark, JOB_ID_MAPS, [])
        )


@pytest.mark.parametrize("entry", [((),), ("one name",), (("a",), 24), (("a",), 9, 60)])
def test_manifest_entry_rejects_invalid_arguments(entry):
    with pytest.raises(ValueError):
        ManifestEntry("s", *entry)


def test_backfill_ignores_the_lookback_and_launches_once(spark, ops):
    ledger = create_dataframe(spark, COMPLETION_LEDGER, [load("a", on=day(-400))])
    manifest = create_dataframe(spark, MANIFEST, [job("s", "a")])
    launched = []
    for _ in range(2):
        backlog.backfill(
            ops,
            ledger,
            manifest,
            MIDNIGHT_CLOCK,
            launch=lambda batches: launched.extend(values(batches, *BATCH_KEY)),
        )
    assert (
        launched
        == values(ops.table(TRIGGER_LEDGER).read(), *BATCH_KEY)
        == [("s", day(-400))]
    )


def test_repeated_catch_up_does_not_apply_later_events_to_earlier_runs(spark, ops):
    five_days_seconds = 5 * 86_400
    events = [
        make_call(1, "late", seconds=five_days_seconds),
        make_call(2, "undone"),
        make_call(3, "undone", "failed", 60),
    ]
    events.append(make_call(4, "beyond", seconds=2 * five_days_seconds))
    completion_log = create_dataframe(spark, COMPLETION_LOG, events)
    manifest = create_dataframe(
        spark, MANIFEST, [job("s_late", "late"), job("s_undone", "undone")]
    )
    for _ in range(2):
        backlog.catch_up(ops, completion_log, manifest, GateClock(NOON), runs=6)
        assert values(
            ops.table(TRIGGER_LEDGER).read(), "silver_job", "triggered_at"
        ) == [("s_undone", NOON)]
        stored_statuses = values(
            ops.table(COMPLETION_LEDGER).read(), "job_name", "status"
        )
        assert stored_statuses == [("late", "success"), ("undone", "failed")]


def test_resumed_catch_up_matches_uninterrupted_run(spark, awkward_export, monkeypatch):
    ops = copy_to_scratch_namespace(
        spark, awkward_export, COMPLETION_LEDGER, TRIGGER_LEDGER
    )
    completion_log, manifest = read_inputs(
        spark, awkward_export, COMPLETION_LOG, MANIFEST
    )
    backlog.catch_up(ops, completion_log, manifest, EXPORT_CLOCK, runs=2)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(backlog, "record_completions", stop)
        backlog.catch_up(ops, completion_log, manifest, EXPORT_CLOCK, runs=4)
    backlog.catch_up(ops, completion_log, manifest, EXPORT_CLOCK, CATCH_UP_RUNS)
    launches = get_new_triggers(ops, awkward_export).select(*BATCH_KEY, "triggered_at")
    assert_matches_sql(launches, awkward_export, GATE_CATCH_UP_SQL)
