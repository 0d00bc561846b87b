"""Tests that all findings are persisted, regardless of count. The malformed files and ID maps are synthetic."""

from __future__ import annotations

import pytest

from batchgate import errors
from batchgate.clock import GateClock
from batchgate.operators.landing import parse_files
from batchgate.plans import gatekeeper, ingest
from batchgate.schemas import COMPLETION_LEDGER, JOB_ID_MAPS, LANDING_FILES, MANIFEST
from batchgate.sources.files import read_load_folder
from tests.rows import NOON, day, create_dataframe, job, make_landed_file, load, values

NAMES = [f"n{index:03}" for index in range(200)]


def read_stored_names(spark, message: str) -> list[str]:
    """Query the findings referenced at the end of an error message and return the name in each."""
    assert "(200)" in message
    findings_df = spark.sql(
        f"SELECT message FROM {message.rpartition('more, all in ')[2]}"
    )
    return [finding[:4] for (finding,) in values(findings_df)]


def test_persists_all_unmapped_jobs_and_sla_breaches(spark, ops):
    manifest = create_dataframe(
        spark, MANIFEST, [job(name, "absent") for name in NAMES]
    )
    ledger = create_dataframe(spark, COMPLETION_LEDGER, [load("other", on=day(-2))])
    clock = GateClock(NOON)
    for check in (
        lambda: gatekeeper.require_job_ids(
            ops, manifest, create_dataframe(spark, JOB_ID_MAPS, [])
        ),
        lambda: gatekeeper.require_sla(ops, ledger, manifest, clock),
        lambda: gatekeeper.run_gate(ops, ledger, manifest, clock).raise_on_failure(),
    ):
        with pytest.raises(errors.JobFailure) as exc_info:
            check()
        assert read_stored_names(spark, str(exc_info.value)) == NAMES


def test_persists_findings_for_all_invalid_id_maps(spark, ops, caplog):
    id_maps = create_dataframe(
        spark, JOB_ID_MAPS, [{"bundle": name, "silver_job_ids": "{"} for name in NAMES]
    )
    gatekeeper.report_invalid_id_maps(ops, id_maps)
    assert read_stored_names(spark, caplog.messages[-1]) == NAMES


def test_persists_findings_for_all_failed_loads(spark, ops):
    files = [
        make_landed_file(file_id, name, "a.json", "[")
        for file_id, name in enumerate(NAMES)
    ]
    [failure] = ingest.ingest_files(
        ops, create_dataframe(spark, LANDING_FILES, files)
    ).failures()
    assert read_stored_names(spark, str(failure)) == NAMES


def test_persists_findings_for_all_unreadable_files_including_empty_files(
    spark, ops, tmp_path, caplog
):
    for index, name in enumerate(NAMES):
        (tmp_path / f"{name}.{('json', 'txt')[index % 2]}").write_text(
            "[" * (index % 3)
        )
    assert ingest.read_order_files(ops, str(tmp_path), "json").isEmpty()
    assert read_stored_names(spark, caplog.messages[-1]) == NAMES


def test_loads_hidden_files_and_skips_only_marker_files(spark, ops, tmp_path):
    (tmp_path / "_part").mkdir()
    bodies = {
        "a.csv": "id\n1\n",
        "_b.csv": "id\n2\n3\n",
        ".c.json": "[{}]",
        "_part/d.csv": "id\n4",
        "_SUCCESS": "",
    }
    for name, body in (bodies | {".gone.csv.crc": "x"}).items():
        (tmp_path / name).write_text(body)
    ingest.ingest_files(
        ops,
        read_load_folder(
            spark, str(tmp_path), job_name="a", table_name="t", batch_date="2024-03-01"
        ),
    )
    assert values(ops.read(COMPLETION_LEDGER), "status", "row_count") == [
        ("success", 5)
    ]


def test_large_json_is_parsed_or_flagged_as_over_limit_not_malformed(spark):
    members = [
        '"a": "' + "x" * 21_000_000 + '"',
        '"a": ' + "7" * 1_100,
        '"a": ' + "[" * 1_100 + "]" * 1_100,
    ]
    members.append('"' + "k" * 60_000 + '": 1')
    files = [
        make_landed_file(file_id, "a", "a.json", f"[{{{member}}}]")
        for file_id, member in enumerate(members)
    ]
    assert values(
        parse_files(create_dataframe(spark, LANDING_FILES, files)),
        "file_id",
        "record_count",
        "problem",
    ) == [
        (0, 1, None),
        (1, 1, None),
        (2, None, "beyond_json_limits"),
        (3, None, "beyond_json_limits"),
    ]
