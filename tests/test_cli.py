"""Tests for the CLI. Each command runs against a fresh schema to simulate a new process."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from uuid import uuid4

import pytest

from batchgate.cli.main import main
from batchgate.queries.silver import SILVER_SALES_SQL
from batchgate.schemas import (
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    JOB_ID_MAPS,
    LANDING_FILES,
    MANIFEST,
)
from tests.comparison import run_sql
from tests.rows import (
    make_call,
    job,
    make_landed_file,
    read_parquet_rows,
    values,
    write_export,
)

JOB_IDS_JSON = '{"silver_sales": 101, "silver_inventory": 102}'


@pytest.fixture
def batchgate(spark, tmp_path):
    def run_command(command: str, *extra_args: str) -> int:
        namespace_args = [
            "--schema",
            f"cli_{uuid4().hex}",
            "--location",
            f"{tmp_path}/ops",
        ]
        return main([*command.split(), *extra_args, *namespace_args])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: spark.read.parquet(f"{tmp_path}/ops/{table}")


@pytest.fixture
def inputs(tmp_path) -> str:
    tables = [
        (MANIFEST, [job("s", "a")]),
        (JOB_ID_MAPS, [{"bundle": "core", "silver_job_ids": '{"s": 5}'}]),
        (COMPLETION_LOG, [make_call(1, "a")]),
        (
            LANDING_FILES,
            [
                make_landed_file(1, "a", "a.csv", "id\n1\n"),
                make_landed_file(2, "b", "b.txt", ""),
            ],
        ),
    ]
    return f"--data-dir={write_export(tmp_path, tables)}"


def test_gate_fails_on_sla_breach_after_launching(batchgate, stored, tmp_path, caplog):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "stock.csv").write_text("sku\n1\n2\n")
    load_args = "--table-name t --batch-date 2024-03-01"
    assert batchgate("create-ledgers") == 0
    assert (
        batchgate(
            f"ingest-folder --job-name bronze_stock {load_args}", f"{tmp_path}/landed"
        )
        == 0
    )
    assert (
        batchgate(f"record --job-name bronze_warehouse {load_args} --status success")
        == 0
    )
    assert values(stored(COMPLETION_LEDGER.name), "row_count") == [(None,), (2,)]

    assert (
        batchgate("check-sla --as-of 2024-03-02T00:00Z --silver-job-ids", JOB_IDS_JSON)
        == 0
    )
    assert (
        batchgate("check-sla --as-of 2024-03-02T00:01Z --silver-job-ids", JOB_IDS_JSON)
        == 1
    )
    assert (
        batchgate("run-gate --as-of 2024-03-02T00:01Z --silver-job-ids", JOB_IDS_JSON)
        == 1
    )
    assert values(stored("launch_requests"), "job_id") == [(102,)]
    assert caplog.messages[-2].startswith(
        "[triggered] silver_inventory batch=2024-03-01"
    )
    assert caplog.messages[-1].startswith(
        "SLA breach (1): silver_sales batch=2024-03-01"
    )


def test_check_ids_reports_unmapped_jobs(batchgate, caplog):
    assert batchgate("check-ids --silver-job-ids", JOB_IDS_JSON) == 0
    assert batchgate("check-ids --silver-job-ids", '{"silver_sales": 1}') == 1
    assert "silver_inventory" in caplog.text


def test_ingest_and_gate_launches_ready_jobs_despite_failed_load(
    batchgate, stored, inputs
):
    assert batchgate("ingest-landed", inputs) == 1
    assert batchgate("ingest-and-gate --as-of 2024-03-01T13:00Z", inputs) == 1
    assert values(stored("launch_requests"), "job_id") == [(5,)]


@pytest.mark.parametrize(
    "lines",
    [
        ["merge-log", "repair-ledger", "compact bronze_ingestion_control", "backfill"],
        ["catch-up --runs 2 --as-of 2024-03-01T00:00Z"],
    ],
)
def test_backlog_commands_write_launch_requests(batchgate, stored, inputs, lines):
    assert all(batchgate(command, inputs) == 0 for command in lines)
    assert values(stored("launch_requests"), "job_id", "batch_date_parameter") == [
        (5, "2024-03-01")
    ]


def test_streaming_commands_consume_inbox(batchgate, stored, inputs, tmp_path):
    inbox_arg = f"--inbox={tmp_path}/inbox"
    batchgate(
        "record --job-name a --table-name t --batch-date 2024-03-01 --status success",
        inbox_arg,
    )
    for command, table in [
        ("watch --as-of 2024-03-01T13:00Z", "launch_requests"),
        ("stream-calls --into bursts", "update_bursts"),
        ("stream-alerts --first-date 2024-03-01", "sla_alerts"),
    ]:
        assert batchgate(command, "--until-drained", inbox_arg, inputs) == 0
        assert stored(table).count() == 1


def test_silver_commands_on_an_imported_ledger(batchgate, stored, small_export):
    for _ in range(2):
        assert batchgate("import-ledgers", small_export) == 0
    assert stored(COMPLETION_LEDGER.name).count() == len(
        read_parquet_rows(small_export, COMPLETION_LEDGER)
    )
    expected = run_sql(
        small_export,
        f"SELECT batch_date, count(*) FROM ({SILVER_SALES_SQL}) GROUP BY 1",
    )
    batch_date, expected_count = expected.to_pylist()[0].values()
    assert (
        batchgate(f"build sales --batch-date {batch_date} --data-dir", small_export)
        == 0
    )
    assert stored("silver_sales").count() == expected_count
    assert (
        batchgate(f"upsert-orders --batch-date {batch_date} --data-dir", small_export)
        == 0
    )
    assert (
        batchgate("build-ready --as-of 2024-03-01T23:30Z --data-dir", small_export) == 0
    )
    assert (
        stored("current_orders").count() > 0 and stored("silver_inventory").count() > 0
    )


def test_trip_commands(batchgate, stored, small_export):
    refresh_commands = [
        "refresh-trips --dataset trips",
        "refresh-trips --dataset zone_fares",
    ]
    for command in [
        *refresh_commands,
        "add-trips --delivery d",
        "add-trips --delivery d",
    ]:
        assert batchgate(command, "--data-dir", small_export) == 0
    assert (
        batchgate("stream-trips --until-drained --source", f"{small_export}/taxi_*")
        == 0
    )
    streaming_totals = values(stored("live_zone_totals"), "pickup_zip", "trips")
    assert (
        values(stored("running_zone_totals"), "pickup_zip", "trips") == streaming_totals
    )
    assert stored("zone_fares").count() == len(streaming_totals) > 5


def test_preview_requires_namespace_and_shows_five_rows(spark, ops, capsys):
    with pytest.raises(SystemExit):
        main(["preview", "--schema", ops.schema])
    ops.save("taxi_trips", spark.range(9).selectExpr("'a trip' AS what"))
    assert main(["preview", "--catalog", ops.catalog, "--schema", ops.schema]) == 0
    assert capsys.readouterr().out.count("a trip") == 5


def test_query_applies_as_of_and_lookback_options(spark, small_export, tmp_path):
    clock_args = ["--as-of", "2024-03-06T00:00Z", "--lookback-days", "1"]
    io_args = ["--data-dir", small_export, "--output", f"{tmp_path}/result"]
    assert main(["query", "candidate_batches", *clock_args, *io_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_folder_ingest_triggers_gate_and_in_process_build(
    batchgate, stored, small_export, tmp_path
):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "rows.csv").write_text("id\n1\n")
    for job_name in ("bronze_stock", "bronze_warehouse"):
        load_args = (
            f"--job-name {job_name} --table-name t --batch-date 2024-03-01 --inbox"
        )
        assert batchgate(f"ingest-folder {tmp_path}/landed {load_args}") == 0
    assert (
        batchgate(
            "watch --build --until-drained --as-of 2024-03-01T13:00Z --data-dir",
            small_export,
        )
        == 0
    )
    assert values(stored("silver_trigger_control"), "trigger_run_id") == values(
        stored("build_runs"), "build_run_id"
    )
    assert stored("silver_inventory").count() > 0
    assert (
        batchgate("run-gate --build --as-of 2024-03-02T00:01Z --data-dir", small_export)
        == 1
    )
    assert stored("silver_trigger_control").count() == 1


@pytest.mark.parametrize(
    "lines",
    [["merge-log", "backfill"], ["catch-up --runs 2 --as-of 2024-03-01T00:00Z"]],
)
def test_backlog_commands_launch_mapped_bundles_then_fail_on_unmapped_jobs(
    batchgate, stored, inputs, tmp_path, lines, caplog
):
    write_export(
        tmp_path, [(MANIFEST, [job("s", "a"), job("stray", "a", bundle="other")])]
    )
    assert [batchgate(command, inputs) for command in lines][-1] == 1
    assert values(stored("silver_trigger_control"), "silver_job") == [("s",)]
    assert "stray bundle=other reason=no_map" in caplog.text


def test_query_defaults_to_stored_ledgers_and_current_time(batchgate, spark, tmp_path):
    (tmp_path / "manifest.json").write_text(
        '[{"silver_job": "s", "bundle": "core", "requires": ["a"]}]'
    )
    assert (
        batchgate(
            f"import-file {tmp_path}/manifest.json --table {MANIFEST.name} --columns",
            MANIFEST.ddl,
        )
        == 0
    )
    overdue_date = datetime.now(UTC).date() - timedelta(days=2)
    batchgate(
        f"record --job-name a --table-name t --batch-date {overdue_date} --status failed"
    )
    assert batchgate("query sla_breaches --output", f"{tmp_path}/result") == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/result"), "silver_job", "batch_date"
    ) == [("s", overdue_date)]
