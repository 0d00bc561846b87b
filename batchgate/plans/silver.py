"""The silver tables: daily sales, daily inventory and the current state of every order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import is_in_dates
from batchgate.operators.inventory import compute_inventory_levels
from batchgate.operators.keyed import get_latest_records
from batchgate.operators.sales import sales_lines
from batchgate.plans.builds import BuildSpec
from batchgate.schemas import ORDERS, TableSpec
from batchgate.sources.manifest import INVENTORY_JOB, SALES_JOB
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen
from batchgate.storage.table import StoredTable

SALES = TableSpec(
    "silver_sales",
    {
        "batch_date": "date",
        "order_id": "bigint",
        "line_no": "int",
        "sku_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "amount": "decimal(23,2)",
        "customer_id": "bigint",
        "ordered_at": "timestamp",
        "channel": "string",
        "segment": "string",
        "home_region": "string",
    },
    partition_by="batch_date",
)

INVENTORY = TableSpec(
    "silver_inventory",
    {
        "batch_date": "date",
        "warehouse_id": "bigint",
        "sku_id": "bigint",
        "warehouse_name": "string",
        "site_region": "string",
        "bins": "bigint",
        "on_hand": "bigint",
    },
    partition_by="batch_date",
)

CURRENT_ORDERS = TableSpec(
    "current_orders",
    {"order_id": "bigint", **ORDERS.columns},
    partition_by="batch_date",
)


def make_sales_build(
    order_lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> BuildSpec:
    return BuildSpec(
        SALES_JOB, SALES, partial(sales_lines, order_lines, orders, customers)
    )


def make_inventory_build(stock: DataFrame, warehouses: DataFrame) -> BuildSpec:
    def compute_for_dates(dates: Sequence[date]) -> DataFrame:
        return compute_inventory_levels(stock.filter(is_in_dates(dates)), warehouses)

    return BuildSpec(INVENTORY_JOB, INVENTORY, compute_for_dates)


def upsert_orders(target: Namespace, changes: DataFrame) -> None:
    """Upsert a batch of order changes, applying each only if it is newer than the existing order.

    Batches can therefore be replayed or arrive out of order. Each order is stored in the partition
    of its latest change, so new orders do not affect other dates, and only the partitions with
    added or removed rows are rewritten.
    """
    table = target.table(CURRENT_ORDERS)
    with table.exclusive():
        _apply_changes(table, changes.filter("order_id IS NOT NULL"))


def _apply_changes(table: StoredTable, changes: DataFrame) -> None:
    # The semi join lets Spark broadcast a small change batch instead of shuffling every stored order.
    existing = (
        table.read()
        .join(changes.select("order_id").distinct(), "order_id", "left_semi")
        .selectExpr("order_id", "change_id AS stored_id", "batch_date AS stored_on")
    )
    latest_changes = get_latest_records(changes, ["order_id"], ["change_id"]).join(
        existing, "order_id", "left"
    )
    with frozen(
        latest_changes.filter("stored_id IS NULL OR change_id > stored_id")
    ) as upserts:
        new_dates, old_dates = upserts.agg(
            F.collect_set("batch_date"), F.collect_set("stored_on")
        ).collect()[0]
        if old_dates:
            affected_dates = {*new_dates, *old_dates}
            unchanged = table.read(affected_dates).join(
                upserts, "order_id", "left_anti"
            )
            table.rewrite(
                unchanged.unionByName(upserts.select(*unchanged.columns)),
                affected_dates,
            )
        elif new_dates:
            table.append(upserts)
