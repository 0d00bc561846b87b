"""Tests for ingesting landed files. The malformed files are synthetic."""

from __future__ import annotations

import pytest

from batchgate.clock import GateClock
from batchgate.errors import FailedLoads
from batchgate.plans.gatekeeper import GATE_LOG, LAUNCH_REQUESTS
from batchgate.plans.ingest import RAW_RECORDS, ingest_and_gate, ingest_files
from batchgate.schemas import COMPLETION_LEDGER, LANDING_FILES, MANIFEST, TRIGGER_LEDGER
from batchgate.sources.files import read_load_folder
from tests.rows import NOON, Stop, create_dataframe, job, make_landed_file, stop, values

FILES = [
    make_landed_file(1, "good", "a.csv", "id,note\n01,x\n01,x\n02\n"),
    make_landed_file(2, "good", "b.json", '[{"id": 3, "to": {"zip": "04"}}]'),
    make_landed_file(3, "bad", "c.json", '[{"id": 5}]'),
    make_landed_file(4, "bad", "d.json", '[{"id": 6},'),
]


def read_raw_records(ops) -> list[tuple]:
    return values(
        ops.table(RAW_RECORDS).read().selectExpr("file_id", "to_json(record)")
    )


def read_load_statuses(ops) -> list[tuple]:
    return values(
        ops.table(COMPLETION_LEDGER).read(), "job_name", "status", "row_count"
    )


def test_failed_load_writes_no_records_and_rerun_is_idempotent(spark, ops):
    for _ in range(2):
        run = ingest_files(ops, create_dataframe(spark, LANDING_FILES, FILES))
        assert read_load_statuses(ops) == [
            ("bad", "failed", None),
            ("good", "success", 4),
        ]
        assert read_raw_records(ops) == [
            (1, '{"id":"01","note":"x"}'),
            (1, '{"id":"01","note":"x"}'),
            (1, '{"id":"02","note":null}'),
            (2, '{"id":3,"to":{"zip":"04"}}'),
        ]
    with pytest.raises(
        FailedLoads, match="bad table=t batch=2024-03-01 problem=bad_json"
    ):
        run.raise_on_failure()


def test_empty_reload_deletes_existing_records_and_failed_reload_preserves_them(
    spark, ops
):
    initial_files = [
        make_landed_file(1, "a", "a.json", "[{}]"),
        make_landed_file(2, "b", "b.json", "[{}]"),
    ]
    reload_files = [
        make_landed_file(3, "a", "a.json", "[]"),
        make_landed_file(4, "b", "b.json", None),
    ]
    for files in (initial_files, reload_files):
        ingest_files(ops, create_dataframe(spark, LANDING_FILES, files))
    assert read_load_statuses(ops) == [("a", "success", 0), ("b", "failed", None)]
    assert read_raw_records(ops) == [(2, "{}")]


@pytest.mark.parametrize(
    "bodies, outcome",
    [
        ({"a 100%+注.csv": "id\n1\n", "empty.csv": ""}, ("success", 1)),
        ({"a.csv": "id\n1\n", "empty.json": ""}, ("failed", None)),
        ({}, ("failed", None)),
        (None, ("failed", None)),
    ],
    ids=["empty csv", "empty json", "no files", "no folder"],
)
def test_folder_ingest_records_status_for_empty_or_missing_input(
    spark, ops, tmp_path, bodies, outcome
):
    for name, body in (bodies or {}).items():
        (tmp_path / name).write_text(body)
    folder = tmp_path / "absent" if bodies is None else tmp_path
    files = read_load_folder(
        spark, str(folder), job_name="a", table_name="t", batch_date="2024-03-01"
    )
    ingest_files(ops, files)
    assert read_load_statuses(ops) == [("a", *outcome)]


@pytest.mark.parametrize(
    "spec", [COMPLETION_LEDGER, TRIGGER_LEDGER, GATE_LOG], ids=lambda spec: spec.name
)
def test_ingest_and_gate_rerun_recovers_from_crash_before_write(
    spark, ops, monkeypatch, spec
):
    manifest = create_dataframe(
        spark, MANIFEST, [job("s_good", "good"), job("s_bad", "bad")]
    )
    args = (
        ops,
        create_dataframe(spark, LANDING_FILES, FILES),
        manifest,
        GateClock(NOON),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ops.table(spec), "append", stop)
        ingest_and_gate(*args)
    ingest_and_gate(*args)
    assert (len(read_raw_records(ops)), len(read_load_statuses(ops))) == (4, 2)
    for table_spec in (TRIGGER_LEDGER, LAUNCH_REQUESTS):
        assert values(ops.table(table_spec).read(), "silver_job") == [("s_good",)]
