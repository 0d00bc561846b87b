"""Inventory metrics computed from daily stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgate.operators.keyed import get_latest_records
from batchgate.operators.sales import HAS_LINE_KEY
from batchgate.operators.skew import skew_join

STOCK_KEY = ["batch_date", "warehouse_id", "sku_id"]
BIN_KEY = ["sku_id", "batch_date", "warehouse_id", "bin_code"]
SALES_WINDOW_DAYS = 7


def compute_inventory_levels(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute stock on hand per SKU, date and known warehouse from the latest count of each bin."""
    latest_bin_counts = get_latest_records(
        stock.filter("sku_id IS NOT NULL"), BIN_KEY, ["change_id"]
    )
    levels = latest_bin_counts.groupBy(*STOCK_KEY).agg(
        F.count("*").alias("bins"), F.sum("on_hand").alias("on_hand")
    )
    return skew_join(levels, warehouses, ["warehouse_id"], spread_by=STOCK_KEY).select(
        *STOCK_KEY, "warehouse_name", "site_region", "bins", "on_hand"
    )


def stock_cover(
    stock: DataFrame, warehouses: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute each SKU's days of supply at its sales rate over the trailing week.

    Stock and sales are aggregated per SKU and date first, so each window partition holds one row
    per date and best-selling SKUs do not cause skew.
    """
    inventory = compute_inventory_levels(stock, warehouses).select(
        "sku_id", "batch_date", "bins", "on_hand"
    )
    current_lines = get_latest_records(
        order_lines.filter(HAS_LINE_KEY).drop("unit_price"),
        ["order_id", "line_no"],
        ["change_id"],
    )
    sales = current_lines.filter("sku_id IS NOT NULL").select(
        "sku_id", "batch_date", "quantity"
    )
    trailing_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(1 - SALES_WINDOW_DAYS, 0)
    )
    return (
        inventory.unionByName(sales, allowMissingColumns=True)
        .groupBy("sku_id", "batch_date")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("bins", "on_hand", "quantity")
            ]
        )
        .withColumn("sold_7d", F.sum("quantity").over(trailing_window))
        .filter("bins > 0")
        .selectExpr(
            "batch_date",
            "sku_id",
            "on_hand",
            "sold_7d",
            f"CASE WHEN sold_7d > 0 THEN {SALES_WINDOW_DAYS} * on_hand / sold_7d END AS cover_days",
        )
    )
