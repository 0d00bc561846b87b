"""Queries that read, copy, aggregate and profile taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import trips
from batchgate.plans.trips import TRIPS_COPY, ZONE_FARES, refresh_trips
from batchgate.schemas import TRIPS
from batchgate.sources.catalog import preview_table, scan_table
from batchgate.sources.exports import Tables, export_path, read_input
from batchgate.storage.namespace import Namespace


def table_scan(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read all trips by unqualified table name in a selected namespace."""
    source = Namespace.scratch(spark)
    source.register(TRIPS.name, export_path(tables, TRIPS))
    return scan_table(spark, TRIPS.name, catalog=source.catalog, schema=source.schema)


TABLE_SCAN_SQL = "SELECT * FROM taxi_trips"


def trips_preview(
    spark: SparkSession,
    tables: Tables,
    catalog: str = "spark_catalog",
    schema: str = "default",
) -> DataFrame:
    """Preview five trips by qualified table name while a different namespace is selected.

    CLI: ``batchgate preview --catalog ... --schema ...``.
    """
    qualified_name = Namespace.scratch(spark).register(
        TRIPS.name, export_path(tables, TRIPS)
    )
    return preview_table(spark, qualified_name, catalog=catalog, schema=schema)


def trips_copy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run two refreshes of only the ``TRIPS_COPY`` dataset and return the stored table.

    Each refresh overwrites the table, so the operation is idempotent. CLI: ``batchgate refresh-trips
    --dataset trips``.
    """
    target = Namespace.scratch(spark)
    for _ in range(2):
        refresh_trips(target, read_input(spark, tables, TRIPS), [TRIPS_COPY])
    return target.saved(TRIPS_COPY)


TRIPS_COPY_SQL = TABLE_SCAN_SQL


def grouped_total(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum fares per pickup zone directly from the source table."""
    return trips.zone_fares(read_input(spark, tables, TRIPS))


GROUPED_TOTAL_SQL = (
    "SELECT pickup_zip, sum(fare_amount) AS total_fare FROM taxi_trips GROUP BY ALL"
)


def trips_refresh(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write two copies of the trips, then write and return zone fare totals computed from the first.

    No filtering or rounding is applied. CLI: ``batchgate refresh-trips``.
    """
    target = Namespace.scratch(spark)
    refresh_trips(target, read_input(spark, tables, TRIPS))
    return target.saved(ZONE_FARES)


TRIPS_REFRESH_SQL = GROUPED_TOTAL_SQL


def trips_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count duplicate trips and trips with missing or invalid values per day."""
    return trips.profile_daily_trips(read_input(spark, tables, TRIPS))


TRIPS_PROFILE_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_at, dropoff_at, trip_distance, fare_amount, pickup_zip, dropoff_zip) AS copy
    FROM taxi_trips
)
SELECT timezone('UTC', pickup_at)::DATE AS pickup_date, count(*) AS trips,
    count(*) FILTER (copy > 1) AS repeated_rows,
    count(*) FILTER (pickup_zip IS NULL) AS no_zone,
    count(*) FILTER (fare_amount IS NULL OR isnan(fare_amount)) AS no_fare,
    count(*) FILTER (fare_amount < 0) AS negative_fare,
    count(*) FILTER (dropoff_at < pickup_at) AS reversed_times,
    coalesce(sum(fare_amount) FILTER (copy > 1 AND NOT isnan(fare_amount)), 0) AS repeated_fare
FROM numbered GROUP BY ALL
"""


def zone_fare_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per pickup zone."""
    return trips.estimate_zone_fare_quantiles(read_input(spark, tables, TRIPS))


# Exact input to the approximate quantiles: all non-null, non-NaN fares.
KNOWN_FARES_SQL = (
    "SELECT pickup_zip, fare_amount FROM taxi_trips WHERE NOT isnan(fare_amount)"
)
