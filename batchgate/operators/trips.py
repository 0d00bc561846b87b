"""Fare totals and data quality metrics for taxi trips. Null pickup zones form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import utc_date
from batchgate.functions.quantiles import quantile_columns, quantile_sketch

_HAS_FARE = "fare_amount IS NOT NULL AND NOT isnan(fare_amount)"


def compute_zone_totals(trips: DataFrame) -> DataFrame:
    """Return the ``trips`` count and unfiltered ``total_fare`` per pickup zone. Supports streaming input."""
    return trips.groupBy("pickup_zip").agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("total_fare")
    )


def zone_fares(trips: DataFrame) -> DataFrame:
    """Return the ``total_fare`` per pickup zone."""
    return compute_zone_totals(trips).drop("trips")


def estimate_zone_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate fare quantiles per pickup zone, ignoring null and NaN fares."""
    return (
        trips.filter(_HAS_FARE)
        .groupBy("pickup_zip")
        .agg(
            F.count("*").alias("fares"),
            quantile_sketch("fare_amount").alias("quantiles"),
        )
        .select("pickup_zip", "fares", *quantile_columns("quantiles", "fare"))
    )


def profile_daily_trips(trips: DataFrame) -> DataFrame:
    """Count duplicate and invalid trips per UTC pickup date, and sum the fares added by duplicates."""
    quality_checks = {
        "no_zone": "pickup_zip IS NULL",
        "no_fare": f"NOT ({_HAS_FARE})",
        "negative_fare": "fare_amount < 0",
        "reversed_times": "dropoff_at < pickup_at",
    }
    duplicate_fare_sql = (
        f"CASE WHEN copies > 1 AND {_HAS_FARE} THEN (copies - 1) * fare_amount END"
    )
    return (
        trips.groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(utc_date("pickup_at").alias("pickup_date"))
        .agg(
            F.sum("copies").alias("trips"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            *[
                F.expr(f"sum(if({rule}, copies, 0)) AS {name}")
                for name, rule in quality_checks.items()
            ],
            F.expr(f"coalesce(sum({duplicate_fare_sql}), 0D) AS repeated_fare"),
        )
    )
