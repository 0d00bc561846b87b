"""Forecast backtests: hold out the week before the as-of date and compare predictions with actuals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.operators import forecasts
from batchgate.queries.common import BATCH_CTES, EXPORT_CLOCK, TODAY_SQL
from batchgate.schemas import COMPLETION_LEDGER, MANIFEST
from batchgate.sources.exports import Tables, read_input, read_inputs


def _get_holdout_start(clock: GateClock) -> date:
    return clock.today - timedelta(days=forecasts.HORIZON_DAYS)


def sla_miss_risk(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Predict how likely each silver job is to miss its deadline on each day."""
    ledger, manifest = read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST)
    return forecasts.sla_miss_risk(ledger, manifest, _get_holdout_start(clock))


# Ground truth for evaluating the predicted risks.
MISSED_DEADLINES_SQL = f"""
WITH {BATCH_CTES}
SELECT silver_job, batch_date, NOT complete OR last_arrival > deadline AS missed FROM batch
WHERE deadline IS NOT NULL AND {TODAY_SQL} - batch_date BETWEEN 1 AND 7
"""


def load_volume_forecast(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Forecast each table's daily row count."""
    ledger = read_input(spark, tables, COMPLETION_LEDGER)
    return forecasts.forecast_volume(ledger, _get_holdout_start(clock))


# Input time series for the volume forecast.
DAILY_ROW_COUNTS_SQL = """
SELECT job_name, table_name, batch_date, max(row_count) FROM bronze_ingestion_control
WHERE status = 'success' AND row_count IS NOT NULL GROUP BY ALL ORDER BY batch_date
"""


def arrival_time_forecast(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Predict each bronze job's arrival time and the threshold after which it counts as late."""
    ledger = read_input(spark, tables, COMPLETION_LEDGER)
    return forecasts.forecast_arrivals(ledger, _get_holdout_start(clock))


# Input time series for the arrival time forecast.
ARRIVAL_MINUTES_SQL = """
SELECT job_name, batch_date, floor((epoch_us(min(completed_at)) - epoch_us(batch_date)) / 6e7)::BIGINT
FROM bronze_ingestion_control WHERE status = 'success' GROUP BY 1, 2
"""
