"""Validate sketches against exact results, the greedy plan against a Python reference, and forecasts on holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import pytest

from batchgate.queries import batch_health, forecasts, load_health, trips
from batchgate.schemas import BATCH_KEY, COMPLETION_LEDGER, MANIFEST
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, to_tuples
from tests.rows import read_parquet_rows, values, write_export

HOLDOUT_START_DATE = date(2024, 2, 23)


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def query_sorted_groups(data_dir: str, sql: str) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in to_tuples(run_sql(data_dir, sql)):
        groups[key].append(value)
    return {key: sorted(group_values) for key, group_values in groups.items()}


def assert_quantiles(result_rows: list[tuple], groups: dict[object, list]) -> None:
    assert Counter(row[0] for row in result_rows) == Counter(groups.keys())
    for key, size, *quantiles in result_rows:
        group_values = groups[key]
        assert size == len(group_values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(group_values, value) + 1
            max_rank = bisect_right(group_values, value)
            tolerance = 0.005 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_fare_quantiles_are_within_their_rank_error(spark, export):
    fares = query_sorted_groups(export, trips.KNOWN_FARES_SQL)
    assert_quantiles(values(trips.zone_fare_quantiles(spark, export)), fares)


def test_delay_quantiles_are_within_their_rank_error(spark, export):
    result_rows = values(batch_health.launch_delay_quantiles(spark, export))
    delays = query_sorted_groups(export, batch_health.LAUNCH_DELAYS_SQL)
    assert_quantiles(result_rows, delays)
    assert all(row[-1] == delays[row[0]][-1] for row in result_rows)


def test_active_table_estimates_are_within_five_percent(spark, export):
    tables_by_date = query_sorted_groups(export, load_health.SUCCESSFUL_TABLES_SQL)
    result_rows = values(load_health.active_tables_estimate(spark, export))
    assert [row[:2] for row in result_rows] == sorted(
        (day, len(tables)) for day, tables in tables_by_date.items()
    )
    for day, _, *estimates in result_rows:
        for window_days, estimate in zip((1, 7, 10_000), estimates):
            exact_count = len(
                {
                    name
                    for load_date in tables_by_date
                    if 0 <= (day - load_date).days < window_days
                    for name in tables_by_date[load_date]
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_rerun_plan_matches_greedy_reference_implementation(spark, export):
    pending_batches = to_tuples(run_sql(export, batch_health.PENDING_NEEDS_SQL))
    missing_by_batch = [
        {(day, name) for name in names} for day, names in pending_batches
    ]
    expected = []
    while len(expected) < 10 and any(missing_by_batch):
        dependent_counts = Counter(
            rerun for missing in missing_by_batch for rerun in missing
        )
        unblocked_counts = Counter(
            rerun
            for missing in missing_by_batch
            if len(missing) == 1
            for rerun in missing
        )
        best_rerun = min(
            dependent_counts,
            key=lambda rerun: (
                -unblocked_counts[rerun],
                -dependent_counts[rerun],
                rerun,
            ),
        )
        expected.append(
            (
                len(expected) + 1,
                best_rerun[1],
                best_rerun[0],
                unblocked_counts[best_rerun],
                dependent_counts[best_rerun],
            )
        )
        missing_by_batch = [missing - {best_rerun} for missing in missing_by_batch]
    assert values(batch_health.rerun_plan(spark, export)) == expected


def split_train_holdout(
    data_dir: str, sql: str
) -> tuple[dict[tuple, list], list[tuple]]:
    """Return training values by key and a week of holdout rows for keys with at least 14 training values."""
    rows = to_tuples(run_sql(data_dir, sql))
    actuals = {row[:-1]: row[-1] for row in rows}
    training = defaultdict(list)
    for *key, day, value in rows:
        if day < HOLDOUT_START_DATE:
            training[tuple(key)].append(value)
    holdout_dates = [HOLDOUT_START_DATE + timedelta(days=offset) for offset in range(7)]
    holdout_keys = [
        (*key, day)
        for key, history in training.items()
        if len(history) >= 14
        for day in holdout_dates
    ]
    return training, [
        (*holdout_key, actuals.get(holdout_key)) for holdout_key in holdout_keys
    ]


@pytest.mark.parametrize(
    "query, sql, predictions",
    [
        (forecasts.load_volume_forecast, forecasts.DAILY_ROW_COUNTS_SQL, 1),
        (forecasts.arrival_time_forecast, forecasts.ARRIVAL_MINUTES_SQL, 2),
    ],
    ids=["volume", "arrival"],
)
def test_forecast_covers_every_key_with_enough_history(
    spark, export, query, sql, predictions
):
    result_rows = values(query(spark, export))
    assert_same_rows(
        [row[:-predictions] for row in result_rows], split_train_holdout(export, sql)[1]
    )
    assert result_rows and all(
        -1e18 < row[-predictions] <= row[-1] < 1e18 for row in result_rows
    )


def test_volume_forecast_beats_last_value_baseline(spark, medium_export):
    training, _ = split_train_holdout(medium_export, forecasts.DAILY_ROW_COUNTS_SQL)
    result_rows = [
        row
        for row in values(forecasts.load_volume_forecast(spark, medium_export))
        if row[3]
    ]
    forecast_error = median(
        abs(forecast - actual) / actual for *_, actual, forecast in result_rows
    )
    baseline_error = median(
        abs(training[row[:2]][-1] - row[3]) / row[3] for row in result_rows
    )
    assert forecast_error <= 0.5 * baseline_error


def test_arrival_forecast_is_calibrated_and_beats_median_baseline(spark, medium_export):
    training, _ = split_train_holdout(medium_export, forecasts.ARRIVAL_MINUTES_SQL)
    global_median = median(
        minutes for history in training.values() for minutes in history
    )
    result_rows = values(forecasts.arrival_time_forecast(spark, medium_export).dropna())
    assert (
        0.86
        <= mean(actual <= upper_bound for *_, actual, _, upper_bound in result_rows)
        <= 0.94
    )
    forecast_error = mean(
        abs(actual - forecast) for *_, actual, forecast, _ in result_rows
    )
    assert forecast_error <= 0.7 * mean(
        abs(row[2] - global_median) for row in result_rows
    )


def test_sla_miss_risk_includes_actual_outcome(spark, export):
    risks = forecasts.sla_miss_risk(spark, export).filter("risk BETWEEN 0 AND 1")
    assert_matches_sql(
        risks.select(*BATCH_KEY, "missed"), export, forecasts.MISSED_DEADLINES_SQL
    )


def test_sla_miss_risk_meets_auc_threshold(spark, medium_export):
    result_rows = values(
        forecasts.sla_miss_risk(spark, medium_export), "risk", "missed"
    )
    on_time_risks = [risk for risk, missed in result_rows if not missed]
    miss_ranks = [
        (bisect_left(on_time_risks, risk) + bisect_right(on_time_risks, risk)) / 2
        for risk, missed in result_rows
        if missed
    ]
    assert mean(miss_ranks) / len(on_time_risks) >= 0.7


@pytest.mark.parametrize(
    "query, outcome",
    [
        (forecasts.sla_miss_risk, "missed"),
        (forecasts.load_volume_forecast, "actual_rows"),
        (forecasts.arrival_time_forecast, "actual_minutes"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_export, tmp_path, query, outcome
):
    rows = read_parquet_rows(small_export, COMPLETION_LEDGER)
    for row in rows:
        if row["batch_date"] >= HOLDOUT_START_DATE:
            row.update(
                row_count=1, completed_at=row["completed_at"] + timedelta(days=2)
            )
    tables = [
        (COMPLETION_LEDGER, rows),
        (MANIFEST, read_parquet_rows(small_export, MANIFEST)),
    ]
    perturbed_result = query(spark, write_export(tmp_path, tables)).drop(outcome)
    assert_same_rows(
        values(perturbed_result), values(query(spark, small_export).drop(outcome))
    )
