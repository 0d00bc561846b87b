"""Tests for write jobs: idempotency on large-data code paths, upsert scope, and concurrent writers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow.parquet
import pytest

from batchgate.errors import WriterBusyError
from batchgate.plans import backlog, builds, ingest, ledgers, maintenance, silver, trips
from batchgate.plans.gatekeeper import GATE_LOG, LAUNCH_REQUESTS, run_gate
from batchgate.queries.common import EXPORT_CLOCK
from batchgate.schemas import (
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    CUSTOMERS,
    LANDING_FILES,
    MANIFEST,
    ORDER_LINES,
    ORDERS,
    TRIGGER_LEDGER,
    TRIPS,
)
from batchgate.sources.exports import read_input, read_inputs, stream_files
from batchgate.storage import lease
from batchgate.storage.folder import Folder
from batchgate.storage.namespace import Namespace
from batchgate.streaming import activity, alerts, files
from batchgate.streaming.ledger import Inbox, upsert_calls
from batchgate.streaming.runner import AVAILABLE_NOW
from tests.rows import (
    Stop,
    make_arrow_table,
    make_call,
    day,
    create_dataframe,
    make_landed_file,
    load,
    stop,
    values,
)

# Maps each writer name to (job, output table spec). Each job takes a namespace and an input reader.
WRITERS = {
    "record": (
        lambda ops, read: ledgers.record_completions(ops, *read(COMPLETION_LOG)),
        COMPLETION_LEDGER,
    ),
    "fold": (
        lambda ops, read: upsert_calls(ops, *read(COMPLETION_LOG)),
        COMPLETION_LEDGER,
    ),
    "repair": (lambda ops, read: ledgers.deduplicate_ledger(ops), COMPLETION_LEDGER),
    "compact": (
        lambda ops, read: maintenance.compact_table(ops.table(COMPLETION_LEDGER), 0),
        COMPLETION_LEDGER,
    ),
    "ingest and gate": (
        lambda ops, read: ingest.ingest_and_gate(
            ops, *read(LANDING_FILES, MANIFEST), EXPORT_CLOCK
        ),
        ingest.RAW_RECORDS,
    ),
    "gate": (
        lambda ops, read: run_gate(
            ops, *read(COMPLETION_LEDGER, MANIFEST), EXPORT_CLOCK
        ),
        LAUNCH_REQUESTS,
    ),
    "backfill": (
        lambda ops, read: backlog.backfill(
            ops, *read(COMPLETION_LEDGER, MANIFEST), EXPORT_CLOCK
        ),
        GATE_LOG,
    ),
    "catch up": (
        lambda ops, read: backlog.catch_up(
            ops, *read(COMPLETION_LOG, MANIFEST), EXPORT_CLOCK, 2
        ),
        TRIGGER_LEDGER,
    ),
    "sales": (
        lambda ops, read: builds.BuildSpec.write(
            silver.make_sales_build(*read(ORDER_LINES, ORDERS, CUSTOMERS)),
            ops,
            [day(0)],
        ),
        silver.SALES,
    ),
    "orders": (
        lambda ops, read: silver.upsert_orders(ops, *read(ORDERS)),
        silver.CURRENT_ORDERS,
    ),
    "alerts": (
        lambda ops, read: alerts.update_alerts(
            ops, *read(COMPLETION_LOG, MANIFEST), day(1)
        ),
        alerts.SLA_ALERTS,
    ),
}


def reopen_namespace(ops: Namespace) -> Namespace:
    return Namespace(ops.spark, f"reopened_{uuid4().hex}", ops.location)


def test_writers_are_idempotent_on_large_data_code_paths(
    spark, awkward_export, as_if_large
):
    def assert_idempotent(name: str) -> None:
        job, output_spec = WRITERS[name]
        ops = Namespace.scratch(spark, buckets=2)
        results = []
        ledger_df = read_input(spark, awkward_export, COMPLETION_LEDGER)
        ops.table(COMPLETION_LEDGER).append(
            ledger_df.filter(ledger_df.batch_date >= day(-1))
        )
        for _ in range(2):
            job(ops, lambda *specs: read_inputs(spark, awkward_export, *specs))
            results.append(
                values(ops.read(output_spec).selectExpr("to_json(struct(*))"))
            )
        assert results[0] == results[1] != [], name

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(assert_idempotent, WRITERS))


def test_file_stream_replay_is_idempotent_with_skewed_files(
    spark, ops, as_if_large, tmp_path, monkeypatch
):
    landed_files = [
        make_landed_file(1, "a", "hot.json", "[" + "{}," * 5_999 + "{}]"),
        make_landed_file(2, "a", "b.csv", "x\n1"),
    ]
    pyarrow.parquet.write_table(
        make_arrow_table(LANDING_FILES, landed_files), tmp_path / "landed.parquet"
    )
    stream_df = stream_files(spark, str(tmp_path), LANDING_FILES)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(ops.table(files.QUARANTINED_FILES), "upsert", stop)
        files.stream_file_ingest(
            ops, stream_df, interval_seconds=AVAILABLE_NOW
        ).awaitTermination()
    files.stream_file_ingest(
        ops, stream_df, interval_seconds=AVAILABLE_NOW
    ).awaitTermination()
    assert values(files.get_ingest_progress(ops), "loaded_files", "stored_rows") == [
        (2, 6_001)
    ]


def test_single_call_or_file_reload_rewrites_one_bucket(spark):
    ops = Namespace.scratch(spark, buckets=8)
    landed_files = [
        make_landed_file(i, f"job{i}", "a.csv", "id\n1\n") for i in range(80)
    ]
    ingest.ingest_files(ops, create_dataframe(spark, LANDING_FILES, landed_files))
    updates = [
        (
            COMPLETION_LEDGER,
            lambda ops: ledgers.record_completions(
                ops, create_dataframe(spark, COMPLETION_LOG, [make_call(1, "job3")])
            ),
        ),
        (
            ingest.RAW_RECORDS,
            lambda ops: ingest.ingest_files(
                ops, create_dataframe(spark, LANDING_FILES, landed_files[:1])
            ),
        ),
    ]
    for spec, apply_update in updates:
        files_before = set(ops.read(spec).inputFiles())
        apply_update(reopen_namespace(ops))
        files_after = set(ops.read(spec).inputFiles())
        assert (
            len(files_before),
            len(files_before - files_after),
            len(files_after - files_before),
        ) == (8, 1, 1)
        assert ops.read(spec).count() == 80


def test_bucket_lost_in_interrupted_upsert_is_read_from_staging_and_restored(
    spark, monkeypatch
):
    ops = Namespace.scratch(spark, buckets=4)
    table = ops.table(COMPLETION_LEDGER)
    job_names = [(f"job{i:02}",) for i in range(20)]
    table.append(
        create_dataframe(
            spark, COMPLETION_LEDGER, [load(name) for (name,) in job_names]
        )
    )
    [(bucket,)] = values(
        table.read()
        .filter("job_name = 'job00'")
        .select(table.partitioning.number_of_key())
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            table,
            "_insert",
            lambda *_, **__: stop(table._overwrite_with_nothing(bucket)),
        )
        ledgers.record_completions(
            ops,
            create_dataframe(spark, COMPLETION_LOG, [make_call(1, "job00", "failed")]),
        )
    assert (
        values(reopen_namespace(ops).read(COMPLETION_LEDGER), "job_name") == job_names
    )
    reopen_namespace(ops).table(COMPLETION_LEDGER).dates()
    assert (
        values(
            spark.read.parquet(f"{ops.location}/{COMPLETION_LEDGER.name}"), "job_name"
        )
        == job_names
    )


def test_late_call_rewrites_only_affected_burst_partition(spark, ops):
    def process_calls(*calls: dict) -> set[str]:
        Inbox.of(ops).submit(create_dataframe(spark, COMPLETION_LOG, calls))
        activity.stream_update_bursts(
            ops, Inbox.of(ops).stream(spark), interval_seconds=AVAILABLE_NOW
        ).awaitTermination()
        return set(ops.read(activity.UPDATE_BURSTS).inputFiles())

    files_before = process_calls(
        *[make_call(i, "a", seconds=86_400 * i) for i in range(4)]
    )
    assert len(files_before & process_calls(make_call(9, "a", seconds=60))) == 3
    assert values(activity.update_bursts(ops), "changes") == [(1,), (1,), (1,), (2,)]


def test_concurrent_direct_writers_do_not_lose_updates(spark, ops):
    job_names = [f"job{i}" for i in range(4)]
    ops.table(COMPLETION_LEDGER).append(
        create_dataframe(
            spark, COMPLETION_LEDGER, [load(name, "failed") for name in job_names]
        )
    )

    def record_job_completions(job_index: int) -> None:
        calls = [
            make_call(1, job_names[job_index]),
            make_call(2, "shared", batch_date="2024-03-02"),
        ]
        ledgers.record_completions(
            reopen_namespace(ops), create_dataframe(spark, COMPLETION_LOG, calls)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(record_job_completions, range(4)))
    assert values(ops.read(COMPLETION_LEDGER), "job_name", "status") == [
        (name, "success") for name in [*job_names, "shared"]
    ]


def test_active_lease_blocks_other_writers_and_stale_lease_expires(
    spark, ops, monkeypatch
):
    monkeypatch.setattr(lease, "LEASE_SECONDS", 2)
    monkeypatch.setattr(lease, "PATIENCE_SECONDS", 4)
    other_writer = reopen_namespace(ops).table(COMPLETION_LEDGER)
    ledger_df = create_dataframe(spark, COMPLETION_LEDGER, [load("a")])
    with ops.table(COMPLETION_LEDGER).exclusive(), pytest.raises(WriterBusyError):
        other_writer.append(ledger_df)
    assert other_writer.read().isEmpty()

    Folder(spark, f"{ops.location}/_writers/{COMPLETION_LEDGER.name}").new_path(
        "killed"
    ).touch()
    other_writer.append(ledger_df)
    assert ops.read(COMPLETION_LEDGER).count() == 1


def test_lease_does_not_expire_after_one_failed_renewal(spark, ops, monkeypatch):
    monkeypatch.setattr(lease, "LEASE_SECONDS", 4)
    monkeypatch.setattr(lease, "PATIENCE_SECONDS", 6)
    marker_dir = Folder(spark, f"{ops.location}/markers")
    original_touch = Folder.touch
    # Inject a single file system error by touching the directory instead of the marker file.
    invalid_targets = [marker_dir]
    with lease.lease(marker_dir):
        monkeypatch.setattr(
            Folder,
            "touch",
            lambda self: original_touch(
                invalid_targets.pop() if invalid_targets else self
            ),
        )
        while invalid_targets:
            time.sleep(0.05)
        with pytest.raises(WriterBusyError), lease.lease(marker_dir):
            pass


def test_failed_refresh_preserves_datasets_and_empty_refresh_truncates_them(spark, ops):
    source_df = create_dataframe(spark, TRIPS, [{"pickup_zip": 1, "fare_amount": 2.5}])
    trips.refresh_trips(ops, source_df)
    failing_df = spark.range(9).selectExpr(
        "id AS pickup_zip", "if(id = 8, raise_error('broken'), 1d) AS fare_amount"
    )
    with pytest.raises(Exception, match="broken"):
        trips.refresh_trips(ops, failing_df)
    for namespace in (ops, reopen_namespace(ops)):
        assert [
            values(namespace.saved(name), "pickup_zip") for name in trips.DATASETS
        ] == [[(1,)]] * 3
    trips.refresh_trips(ops, source_df.filter("pickup_zip = 0"))
    assert [ops.saved(name).count() for name in trips.DATASETS] == [0, 0, 0]
