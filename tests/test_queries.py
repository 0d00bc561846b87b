"""Tests that compare each query with its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow
import pytest

from batchgate.queries.gate_runs import BUILT_BATCHES_SQL
from batchgate.queries.registry import QUERIES, get_query_sql
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tests.rows import session_settings

STATED_IN_SQL = [name for name in QUERIES if get_query_sql(name)]

# Together, these queries cover every type of salted join and every sliced window.
QUERIES_WITH_HOT_KEY_PATHS = [
    "gate_decisions",
    "launch_requests",
    "ledger_history",
    "first_ready_times",
    "retry_recovery",
    "gate_wakeups",
    "manifest_audit",
    "silver_sales",
    "silver_sales_orphans",
    "stock_cover",
    "constraint_audit",
    "ledger_repair",
    "record_completions",
    "audited_ingest",
    "gatekeeper_run",
    "launch_lineage",
    "completion_lateness",
]

QUERIES_WITH_TIME_ARITHMETIC = [
    "sla_breaches",
    "gate_messages",
    "gate_wakeups",
    "trips_profile",
    "rejected_completions",
    "stream_failure_rates",
]


@pytest.fixture(
    scope="module", params=["small_export", "awkward_export", "empty_export"]
)
def export(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, export) -> dict[str, Future]:
    """Run the selected queries concurrently, since on small tables each mostly waits for Spark."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    def run_query(name: str) -> pyarrow.Table:
        return QUERIES[name](spark, export).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in reversed(STATED_IN_SQL)
            if name in selected_names
        }


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(export, results, name):
    assert_same_table(results[name].result(), run_sql(export, get_query_sql(name)))


@pytest.mark.parametrize("name", QUERIES_WITH_HOT_KEY_PATHS)
def test_hot_key_splitting_preserves_results(spark, awkward_export, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_export), awkward_export, get_query_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_TIME_ARITHMETIC)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, awkward_export, name
):
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_matches_sql(
            QUERIES[name](spark, awkward_export), awkward_export, get_query_sql(name)
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if not get_query_sql(name)])
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_export, name):
    assert QUERIES[name](spark, empty_export).collect() == []


def test_gate_launches_builds_and_records_their_unique_run_ids(spark, medium_export):
    launches = QUERIES["gate_and_build"](spark, medium_export).toArrow()
    assert_same_table(
        launches.select(range(4)), run_sql(medium_export, BUILT_BATCHES_SQL)
    )
    run_ids = launches["build_run_id"].to_pylist()
    assert run_ids == launches["trigger_run_id"].to_pylist()
    assert len(set(run_ids) - {None}) == len(run_ids) > 0
