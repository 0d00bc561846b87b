"""Tests on small inputs with hand-computed expected results, independent of the reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from batchgate import schemas
from batchgate.queries.registry import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    DAY,
    NOON,
    at,
    make_call,
    day,
    job,
    make_landed_file,
    load,
    values,
    write_export,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on tables passed by name. Omitted tables are empty."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        specs = [spec for spec, _ in generate_edge_case_tables(seed=0)]
        return values(
            QUERIES[query_name](
                spark,
                write_export(
                    tmp_path, [(spec, tables.get(spec.name, [])) for spec in specs]
                ),
            )
        )

    return run_query


def make_change_rows(spec: schemas.TableSpec, *rows: tuple) -> list[dict]:
    """Build change table rows from ``(change_id, day_offset, *values)`` tuples, in schema order."""
    return [
        dict(zip(spec.columns, (change_id, day(offset), *rest)))
        for change_id, offset, *rest in rows
    ]


def trigger(
    silver_job: str, seconds: float = 0, run_id: str | None = None, batch_date=DAY
) -> dict:
    return {
        "silver_job": silver_job,
        "batch_date": batch_date,
        "triggered_at": at(seconds),
        "trigger_run_id": run_id,
    }


SALES_TABLES = {
    "bronze_customer": make_change_rows(
        schemas.CUSTOMERS,
        (1, -1, 7, "Ann", "retail", "north"),
        (2, 1, 7, "Ann", "retail", "south"),
        (3, 2, 8),
    ),
    "bronze_orders": make_change_rows(
        schemas.ORDERS,
        (5, 0, 1, 7, NOON, "web"),
        (4, 1, 1, 7, NOON, "stale"),
        (6, 0, 2, 8),
        (7, 3, 3, 7),
    ),
    "bronze_order_lines": make_change_rows(
        schemas.ORDER_LINES,
        (1, 0, 1, 1, 50, 9, Decimal("2.50")),
        (2, 0, 1, 1, 50, 4, Decimal("2.50")),
        (3, 0, 1, 2, 51, -1, Decimal("3.00")),
        (4, 1, 1, 3, 50, 3, None),
        (5, 0, 2, 1, 52, 1, Decimal("1.00")),
        (6, 0, 3, 1, 52, 1, Decimal("1.00")),
        (7, 0, None, 1, 50, 100, Decimal("1.00")),
    ),
    "bronze_ingestion_control": [
        load(name, on=day(offset))
        for name in ("bronze_orders", "bronze_order_lines", "bronze_customer")
        for offset in (0, 1)
    ],
}

# Load "a" fails twice, recovers after 90.5 seconds and fails again; "b" succeeds in between.
RETRY_CALLS = [
    make_call(1, "a", "failed", 0),
    make_call(2, "a", "failed", 30),
    make_call(3, "a", "success", 90.5, row_count=4),
    make_call(3, "a", "success", 90.5, row_count=4),
    make_call(4, "b", "success", 100),
    make_call(5, "a", "failed", 100),
    make_call(6, "c", "success", 200),
    make_call(7, "a", "success", 300, batch_date="2024-3-1"),
]


def test_silver_sales(result):
    assert result("silver_sales", **SALES_TABLES) == [
        (
            DAY,
            1,
            1,
            50,
            4,
            Decimal("2.50"),
            Decimal("10.00"),
            7,
            NOON,
            "web",
            "retail",
            "north",
        ),
        (
            DAY,
            1,
            2,
            51,
            -1,
            Decimal("3.00"),
            Decimal("-3.00"),
            7,
            NOON,
            "web",
            "retail",
            "north",
        ),
        (day(1), 1, 3, 50, 3, None, None, 7, NOON, "web", "retail", "south"),
    ]


def test_sales_daily_totals(result):
    assert result("sales_daily_totals", **SALES_TABLES) == [
        (DAY, "north", 2, 1, 1, Decimal("7.00")),
        (day(1), "south", 1, 1, 1, None),
    ]


def test_silver_sales_orphans(result):
    assert result("silver_sales_orphans", **SALES_TABLES) == [
        (5, DAY, 2, 1, "no_customer", day(2)),
        (6, DAY, 3, 1, "no_order", day(3)),
        (7, DAY, None, 1, "no_key", None),
    ]


def test_stock_cover(result):
    stock_counts = [
        (1, 1, 1, 50, "x", 99),
        (2, 1, 1, 50, "x", 10),
        (3, 1, 1, 50, None, 4),
        (4, 1, 9, 50, "x", 500),
    ]
    stock_rows = make_change_rows(
        schemas.STOCK, *stock_counts, (5, 7, 1, 50, "x", 6), (6, 0, 1, 51, "x", 2)
    )
    assert result(
        "stock_cover",
        **SALES_TABLES,
        bronze_stock=stock_rows,
        bronze_warehouse=[{"warehouse_id": 1}],
    ) == [
        (DAY, 51, 2, -1, None),
        (day(1), 50, 14, 7, 14.0),
        (day(7), 50, 6, 3, 14.0),
    ]


def test_ledger_repair(result):
    ledger = [
        load("a", row_count=9),
        load("a", "failed", completed_at=at(1)),
        load("b", "failed"),
        load("b"),
        load("b"),
    ]
    assert result("ledger_repair", bronze_ingestion_control=ledger) == [
        (DAY, "a", "t", "failed", None, None, None, at(1)),
        (DAY, "b", "t", "success", None, None, None, NOON),
    ]


def test_ledger_history(result):
    assert [
        (row[0], *row[4:])
        for row in result("ledger_history", completion_log=RETRY_CALLS)
    ] == [
        (1, 1, "failed", None, at(0), at(30)),
        (2, 2, "failed", None, at(30), at(90.5)),
        (3, 3, "success", 4, at(90.5), at(100)),
        (4, 1, "success", None, at(100), None),
        (5, 4, "failed", None, at(100), None),
        (6, 1, "success", None, at(200), None),
    ]


def test_first_ready_times(result):
    manifest = [job("ab", "a", "b"), job("ac", "a", "c"), job("bc", "b", "c")]
    assert result(
        "first_ready_times", completion_log=RETRY_CALLS, silver_dependencies=manifest
    ) == [
        ("ab", DAY, 4, at(100), False),
        ("bc", DAY, 6, at(200), True),
    ]


def test_retry_recovery(result):
    assert result("retry_recovery", completion_log=RETRY_CALLS) == [
        ("a", 2, 1, 3, 90.0, 90)
    ]


def test_completion_lateness(result):
    deliveries = [
        (1, 50),
        (2, 40),
        (2, 45),
        (3, 80),
        (4, 100 + 4 * 86_400),
        (4, 100 + 4 * 86_400),
        (99, 0),
    ]
    receipts = [
        {"call_id": call_id, "received_at": at(seconds)}
        for call_id, seconds in deliveries
    ]
    assert result(
        "completion_lateness", completion_log=RETRY_CALLS, completion_receipts=receipts
    ) == [
        ("a", 4, 1, 1, 1, 0, 20.0, 50),
        ("b", 1, 0, 0, 0, 1, 345_600.0, 345_600),
        ("c", 1, 1, 0, 0, 0, None, None),
    ]


def test_gate_messages(result):
    manifest = [
        job("first", "z", "y", "a"),
        job("also", "y", entry_no=2),
        job("done", "a", bundle="other"),
    ]
    ledger = [load("a", on=day(-1))]
    assert result(
        "gate_messages", bronze_ingestion_control=ledger, silver_dependencies=manifest
    ) == [
        (
            "core",
            2,
            "first batch=2024-02-29 missing=['y', 'z']; also batch=2024-02-29 missing=['y']",
        )
    ]


LAUNCHED_JOB_TABLES = {
    "silver_dependencies": [job("s", "a", "b", "a")],
    "silver_trigger_control": [
        trigger("s", 10, "r1"),
        trigger("s", 10, "r2"),
        trigger("retired"),
    ],
    "bronze_ingestion_control": [
        load("a", run_id="x", source_version=3),
        load("a", table="u", run_id="x", source_version=8, completed_at=at(10)),
        load("a", "failed", table="v"),
        load("b", completed_at=at(11)),
    ],
}


def test_launch_lineage(result):
    assert result("launch_lineage", **LAUNCHED_JOB_TABLES) == [
        ("s", DAY, "a", at(10), "r2", 2, 1, "u", "x", 8, at(10)),
        ("s", DAY, "b", at(10), "r2", 0, 0, None, None, None, None),
    ]


def test_launched_batch_audits(result):
    assert result("masked_failures", **LAUNCHED_JOB_TABLES) == [
        ("a", DAY, 2, 1, "v", 1)
    ]
    assert result("stale_silver_batches", **LAUNCHED_JOB_TABLES) == [
        ("s", DAY, at(10), "b", at(11))
    ]
    assert result("trigger_audit", **LAUNCHED_JOB_TABLES) == [
        ("retired", DAY, 1, NOON, False, ""),
        ("s", DAY, 2, at(10), True, ""),
    ]


def test_single_table_health_metrics(result):
    outcomes = [
        (-9, "success", 5),
        (-8, "failed", 9),
        (-6, "SUCCESS", 9),
        (-5, "success", 4),
        (-1, "failed", None),
    ]
    ledger = [
        load(
            "a",
            status,
            day(offset),
            source_version=version,
            completed_at=at(-9 * 86_400) if offset == -9 else NOON,
        )
        for offset, status, version in outcomes
    ]
    tables = {
        "bronze_ingestion_control": ledger,
        "silver_dependencies": [job("s", "a")],
    }
    assert result("table_freshness", **tables) == [
        ("a", "t", day(-1), day(-5), NOON, 5, 1)
    ]
    assert result("failure_streaks", **tables) == [
        ("a", "t", day(-8), day(-6), 2, day(-5))
    ]
    assert result("source_version_regressions", **tables) == [
        ("a", "t", day(-5), 4, 5, day(-9), "went_back")
    ]
    assert result("sla_attainment", **tables) == [("s", 5, 1, 1, 3, 0.2)]


def test_near_miss_reports_identify_mismatch_source(result):
    ledger = [
        load("a"),
        load("B "),
        load("c", "SUCCESS"),
        load("d", "success "),
        load("e"),
    ]
    manifest = [job("s", "A", "b", "c", "D", "e")]
    assert result(
        "near_miss_reports",
        bronze_ingestion_control=ledger,
        silver_dependencies=manifest,
    ) == [
        ("A", DAY, "a", "success", 1, "manifest"),
        ("D", DAY, "d", "success ", 1, "both"),
        ("b", DAY, "B ", "success", 1, "report"),
        ("c", DAY, "c", "SUCCESS", 1, "report"),
    ]


def test_deadline_slack(result):
    ledger = [
        load(
            "a", on=day(-offset), completed_at=at(3_600 * 2 * offset - 86_400 * offset)
        )
        for offset in range(10)
    ]
    assert result(
        "deadline_slack",
        bronze_ingestion_control=ledger,
        silver_dependencies=[job("s", "a")],
    ) == [("s", 10, -4 * 3_600, -6 * 3_600)]


def test_duplicate_file_detection_ignores_files_without_loadable_records(result):
    file_contents = [
        ("a.txt", "[{}]"),
        ("a.json", "[{}]"),
        ("b.json", "[{}]"),
        *[("cut.json", "[{")] * 2,
        *[("e.json", "[]")] * 2,
    ]
    files = [
        make_landed_file(file_id, "a", name, body)
        for file_id, (name, body) in enumerate(file_contents)
    ]
    assert result("resent_files", landing_files=files) == [(2, "a", "t", DAY, 1, DAY)]
