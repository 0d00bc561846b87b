"""Tests for gated builds, the current orders table and the trip tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from batchgate.clock import GateClock
from batchgate.errors import LaunchFailedError
from batchgate.operators import sales
from batchgate.plans import builds, silver, trips
from batchgate.plans.gatekeeper import LAUNCH, run_gate
from batchgate.queries.load_health import table_row_checks
from batchgate.queries.trips import trips_preview
from batchgate.schemas import (
    COMPLETION_LEDGER,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    STOCK,
    TRIGGER_LEDGER,
    TRIPS,
    WAREHOUSES,
)
from batchgate.sources.catalog import scan_table
from batchgate.sources.manifest import ManifestEntry, create_manifest_df
from batchgate.storage.namespace import Namespace
from tests.rows import (
    NOON,
    Stop,
    day,
    create_dataframe,
    load,
    read_parquet_rows,
    stop,
    values,
    write_export,
)

CLOCK = GateClock(NOON)


@pytest.fixture
def ledger(spark):
    completed_loads = [
        load(name, on=day(n))
        for name in ("bronze_stock", "bronze_warehouse")
        for n in (-9, -1, 0)
    ]
    return create_dataframe(
        spark, COMPLETION_LEDGER, [*completed_loads, load("bronze_stock", on=day(1))]
    )


def create_inventory_build(spark, on_hand_by_day: dict[int, int]) -> builds.BuildSpec:
    stock_rows = [
        {
            "change_id": n,
            "batch_date": day(n),
            "warehouse_id": 1,
            "sku_id": 1,
            "on_hand": on_hand,
        }
        for n, on_hand in on_hand_by_day.items()
    ]
    warehouses = create_dataframe(spark, WAREHOUSES, [{"warehouse_id": 1}])
    return silver.make_inventory_build(
        create_dataframe(spark, STOCK, stock_rows), warehouses
    )


def read_inventory(ops) -> list[tuple]:
    return values(ops.table(silver.INVENTORY).read(), "batch_date", "on_hand")


def test_rebuild_overwrites_only_requested_dates_even_with_empty_output(
    spark, ops, ledger
):
    date_strings = [day(n).isoformat() for n in (-9, -1, 0, 1)]
    built_dates = builds.build_dates(
        ops,
        create_inventory_build(spark, {-9: 1, -1: 1, 0: 1, 1: 1}),
        ledger,
        date_strings,
    )
    assert built_dates == [day(-9), day(-1), day(0)]
    builds.build_dates(
        ops, create_inventory_build(spark, {-9: 2, -1: 2}), ledger, date_strings[1:]
    )
    assert read_inventory(ops) == [(day(-9), 1), (day(-1), 2)]


@pytest.mark.parametrize("texts", [[], [""], ["2024-03-01", "2024-3-2"]])
def test_rejects_empty_or_malformed_batch_date(spark, ops, ledger, texts):
    with pytest.raises(ValueError, match="batch date"):
        builds.build_dates(ops, create_inventory_build(spark, {}), ledger, texts)


def test_rerun_recovers_from_crash_between_output_and_trigger_writes(
    spark, ops, ledger, monkeypatch
):
    build = create_inventory_build(spark, {-9: 1, 0: 2, 1: 3})
    triggers = ops.table(TRIGGER_LEDGER)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(triggers, "append", stop)
        builds.run_gated_builds(ops, ops, ledger, [build], CLOCK)
    builds.run_gated_builds(ops, ops, ledger, [build], CLOCK)
    noop_result = builds.run_gated_builds(
        ops, ops, ledger, [replace(build, compute=stop)], CLOCK
    )
    assert noop_result == {"silver_inventory": []}
    assert read_inventory(ops) == [(day(0), 2)]
    assert values(triggers.read(), "batch_date") == [(day(-1),), (day(0),)]


def test_failed_build_is_not_recorded_and_does_not_block_others(spark, ops, ledger):
    working_build = create_inventory_build(spark, {0: 1})
    failing_build = replace(
        working_build, job=ManifestEntry("failing", ["bronze_stock"]), compute=stop
    )
    with pytest.raises(ExceptionGroup):
        builds.run_gated_builds(ops, ops, ledger, [failing_build, working_build], CLOCK)
    assert set(values(ops.table(TRIGGER_LEDGER).read(), "silver_job")) == {
        ("silver_inventory",)
    }


def test_gate_runs_builds_through_build_launcher(spark, ops, ledger):
    with pytest.raises(KeyError, match="silver_inventory"):
        run_gate(
            ops,
            ledger,
            create_manifest_df(spark),
            CLOCK,
            launch=builds.make_build_launcher(ops, []),
        )
    launcher = builds.make_build_launcher(
        ops, [create_inventory_build(spark, {0: 4, 1: 5})]
    )
    run_gate(ops, ledger, create_manifest_df(spark), CLOCK, launch=launcher)
    assert read_inventory(ops) == [(day(0), 4)]


def test_gate_reports_and_retries_failed_build_without_blocking_others(
    spark, ops, ledger
):
    working_build = create_inventory_build(spark, {0: 1})
    job = ManifestEntry("flaky", ["bronze_warehouse"])
    output = replace(working_build.output, name="flaky")
    fixed_build = replace(working_build, job=job, output=output)
    manifest = create_manifest_df(spark, [job, working_build.job])

    def run_gate_with_builds(*build_specs: builds.BuildSpec):
        return run_gate(
            ops,
            ledger,
            manifest,
            CLOCK,
            launch=builds.make_build_launcher(ops, build_specs),
        )

    run = run_gate_with_builds(replace(fixed_build, compute=stop), working_build)
    with pytest.raises(
        LaunchFailedError, match=rf"\(2\): flaky batch={day(-1)} error=Stop"
    ):
        run.raise_on_failure()
    for recorded_df in (
        ops.read(TRIGGER_LEDGER),
        ops.read(builds.BUILD_RUNS),
        run.actions(LAUNCH),
    ):
        assert values(recorded_df, "silver_job") == [("silver_inventory",)] * 2

    assert not run_gate_with_builds(
        fixed_build, replace(working_build, compute=stop)
    ).failures()
    triggers = values(
        ops.read(TRIGGER_LEDGER), "silver_job", "batch_date", "trigger_run_id"
    )
    assert triggers == values(
        ops.read(builds.BUILD_RUNS), "silver_job", "batch_date", "build_run_id"
    )
    assert len(triggers) == 4


@pytest.mark.parametrize("order", [(0, 1, 2, 2), (2, 1, 0, 1)])
def test_upsert_is_independent_of_delivery_order(spark, ops, order):
    changes = [
        [(1, 10), (2, 11), (None, 12)],
        [(1, 20), (2, 21), (2, 21)],
        [(1, 15), (3, 30)],
    ]
    for n in order:
        rows = [
            {"order_id": order_id, "change_id": change_id, "batch_date": day(n)}
            for order_id, change_id in changes[n]
        ]
        silver.upsert_orders(ops, create_dataframe(spark, ORDERS, rows))
    stored_orders = values(
        ops.table(silver.CURRENT_ORDERS).read(), "order_id", "change_id", "batch_date"
    )
    assert stored_orders == [(1, 20, day(1)), (2, 21, day(1)), (3, 30, day(2))]


def create_trips_df(spark, *zones_and_fares: tuple):
    return create_dataframe(
        spark,
        TRIPS,
        [{"pickup_zip": zone, "fare_amount": fare} for zone, fare in zones_and_fares],
    )


def test_refresh_overwrites_only_selected_datasets(spark, ops):
    trips.refresh_trips(ops, create_trips_df(spark, (1, 1.0)))
    trips.refresh_trips(
        ops,
        create_trips_df(spark, (2, 2.0)),
        [trips.SECOND_TRIPS_COPY, trips.ZONE_FARES],
    )
    zones = [values(ops.saved(dataset), "pickup_zip") for dataset in trips.DATASETS]
    assert zones == [[(1,)], [(2,)], [(1,)]]
    with pytest.raises(ValueError, match="Unknown datasets"):
        trips.refresh_trips(ops, create_trips_df(spark), ["other"])


def test_replaying_any_earlier_delivery_is_a_noop(spark, ops):
    deliveries = {
        "a": create_trips_df(spark, (None, 1.0), (1, None)),
        "b": create_trips_df(spark, (None, 2.0)),
    }
    added = [trips.add_delivery(ops, name, deliveries[name]) for name in "abba"]
    assert added == [True, True, False, False]
    totals = ops.table(trips.RUNNING_ZONE_TOTALS).read().drop("delivery")
    assert values(totals) == [(None, 2, 3.0, True), (1, 1, None, False)]


def test_scan_applies_namespace_only_to_unqualified_names_and_restores_database(
    spark, ops
):
    other_namespace = Namespace.scratch(spark)
    ops.save("t", create_trips_df(spark, (1, 0.0)))
    other_namespace.save("t", create_trips_df(spark, (2, 0.0)))
    namespace_options = {"catalog": ops.catalog, "schema": ops.schema}
    assert values(scan_table(spark, "t", **namespace_options), "pickup_zip") == [(1,)]
    assert values(
        scan_table(spark, other_namespace.qualified("t"), **namespace_options),
        "pickup_zip",
    ) == [(2,)]
    assert spark.catalog.currentDatabase() == "default"


def test_preview_returns_five_source_rows(spark, small_export):
    preview_rows = values(trips_preview(spark, small_export))
    assert len(preview_rows) == 5
    assert set(preview_rows) <= {
        tuple(row.values()) for row in read_parquet_rows(small_export, TRIPS)
    }


def test_unreadable_table_fails_its_own_check_only(spark, tmp_path):
    write_export(tmp_path, [(TRIPS, [{}] * 6), (ORDERS, [{}] * 5)])
    (tmp_path / f"{STOCK.name}.parquet").write_text(
        "a corrupt file, made up for the test"
    )
    checks = {
        name: result for name, *result in values(table_row_checks(spark, str(tmp_path)))
    }
    assert (checks[TRIPS.name], checks[ORDERS.name]) == ([6, True], [5, False])
    assert checks[STOCK.name] == checks[WAREHOUSES.name] == [None, False]


def test_single_date_sales_build_prefilters_orders_and_customers_before_joins(
    spark, as_if_large
):
    def create_changes_df(spec, count: int, batch_date=day(-1)):
        key_columns = ("change_id", "order_id", "customer_id", "line_no")
        return create_dataframe(
            spark,
            spec,
            [
                {"batch_date": batch_date, **dict.fromkeys(key_columns, n)}
                for n in range(count)
            ],
        )

    inputs = (
        create_changes_df(ORDER_LINES, 3, day(0)),
        create_changes_df(ORDERS, 500),
        create_changes_df(CUSTOMERS, 500),
    )
    assert [df.count() for df in sales._prefilter_inputs([day(0)], *inputs)] == [
        3,
        3,
        3,
    ]
    assert values(sales.sales_lines(*inputs, [day(0)]), "customer_id") == [
        (0,),
        (1,),
        (2,),
    ]
