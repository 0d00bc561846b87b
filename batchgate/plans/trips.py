"""Full refreshes and incremental updates of the trip tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.trips import zone_fares, compute_zone_totals
from batchgate.schemas import TableSpec
from batchgate.storage.namespace import Namespace

TRIPS_COPY = "trips"
SECOND_TRIPS_COPY = "trips_second_copy"
ZONE_FARES = "zone_fares"
DATASETS = (TRIPS_COPY, SECOND_TRIPS_COPY, ZONE_FARES)

RUNNING_ZONE_TOTALS = TableSpec(
    "running_zone_totals",
    {
        "pickup_zip": "bigint",
        "trips": "bigint",
        "total_fare": "double",
        "updated": "boolean",
        "delivery": "string",
    },
)
APPLIED_DELIVERIES = TableSpec("earlier_trip_deliveries", {"delivery": "string"})


def refresh_trips(
    target: Namespace, source: DataFrame, datasets: Collection[str] = DATASETS
) -> None:
    """Overwrite only the selected datasets. Zone fares are computed from the stored ``TRIPS_COPY``."""
    if unknown := set(datasets).difference(DATASETS):
        raise ValueError(f"Unknown datasets {sorted(unknown)}; choose from {DATASETS}")
    for dataset in (TRIPS_COPY, SECOND_TRIPS_COPY):
        if dataset in datasets:
            target.save(dataset, source)
    if ZONE_FARES in datasets:
        target.save(ZONE_FARES, zone_fares(target.saved(TRIPS_COPY)))


def add_delivery(target: Namespace, delivery_id: str, trips: DataFrame) -> bool:
    """Merge a delivery of trips into the running zone totals. Return False if it was already applied.

    The totals table stores the latest delivery ID, so the totals and the ID are committed in a single
    write. That ID is appended to ``APPLIED_DELIVERIES`` before the next delivery overwrites it.
    """
    totals = target.table(RUNNING_ZONE_TOTALS)
    applied_deliveries = target.table(APPLIED_DELIVERIES)
    with totals.exclusive():
        existing_totals = totals.read()
        last_delivery = existing_totals.select("delivery").distinct()
        if (
            not applied_deliveries.read()
            .union(last_delivery)
            .filter(F.col("delivery") == delivery_id)
            .isEmpty()
        ):
            return False
        applied_deliveries.append(last_delivery)
        merged = (
            compute_zone_totals(trips)
            .withColumn("updated", F.lit(True))
            .unionByName(
                existing_totals.drop("delivery").withColumn("updated", F.lit(False))
            )
            .groupBy("pickup_zip")
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("total_fare").alias("total_fare"),
                F.bool_or("updated").alias("updated"),
            )
        )
        totals.rewrite(merged.withColumn("delivery", F.lit(delivery_id)))
    return True
