"""Compute sales from the order, order line and customer change tables.

Sales are point-in-time: each date uses only data loaded by then, so later batches never change them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import is_in_dates
from batchgate.operators.keyed import join_as_of, get_latest_records
from batchgate.operators.sieve import split_by_bitmap_filter
from batchgate.operators.skew import is_broadcastable
from batchgate.storage.scratch import materialize

LINE_KEY = ["batch_date", "order_id", "line_no"]
HAS_LINE_KEY = "order_id IS NOT NULL AND line_no IS NOT NULL"

_CHANGE_COLUMNS = ["change_id", "batch_date"]
_AMOUNT_SQL = "CAST(quantity * unit_price AS decimal(23,2))"


def _get_latest_daily_lines(lines: DataFrame, *columns: str) -> DataFrame:
    valid_lines = lines.filter(HAS_LINE_KEY).select(*LINE_KEY, "change_id", *columns)
    return get_latest_records(
        valid_lines, ["order_id", "line_no", "batch_date"], ["change_id"]
    )


def _prefilter_inputs(
    dates: Collection[date], lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> Sequence[DataFrame]:
    """Filter lines to ``dates`` and prune orders and customers to a superset of those referenced."""
    cutoff_sql = f"batch_date <= DATE '{max(dates, default=date.min)}'"
    lines = lines.filter(is_in_dates(dates))
    orders = orders.filter(cutoff_sql)
    customers = customers.filter(cutoff_sql)
    if not is_broadcastable(orders):
        orders, _ = split_by_bitmap_filter(orders, lines, "order_id")
    if not is_broadcastable(customers):
        customers, _ = split_by_bitmap_filter(customers, orders, "customer_id")
    return lines, orders, customers


def _join_customers(
    order_lines: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """As-of join customers, materializing ``order_lines`` if hot key detection would recompute its join."""
    left_df = order_lines if is_broadcastable(customers) else materialize(order_lines)
    return join_as_of(left_df, customers, "customer_id", how, spread_by=LINE_KEY)


def sales_lines(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return each line's latest version per date in ``dates``, with its order and customer as of that date."""
    lines, orders, customers = _prefilter_inputs(dates, lines, orders, customers)
    orders = orders.select(
        *_CHANGE_COLUMNS, "order_id", "customer_id", "ordered_at", "channel"
    )
    customers = customers.select(
        *_CHANGE_COLUMNS, "customer_id", "segment", "home_region"
    )
    latest_lines = _get_latest_daily_lines(
        lines, "sku_id", "quantity", "unit_price"
    ).drop("change_id")
    order_lines = join_as_of(
        latest_lines, orders, "order_id", spread_by=LINE_KEY, sized_by=lines
    ).drop("known_from")
    return _join_customers(order_lines, customers).selectExpr(
        *LINE_KEY,
        "sku_id",
        "quantity",
        "unit_price",
        f"{_AMOUNT_SQL} AS amount",
        "customer_id",
        "ordered_at",
        "channel",
        "segment",
        "home_region",
    )


def compute_daily_totals(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Compute ``sales_lines`` totals by date and customer region.

    Lines are pre-aggregated per order before the joins. On a given date each order has one customer
    and each customer has one region, so plain counts at each aggregation level replace distinct
    counts, and each join key has at most one row per date.
    """
    lines, orders, customers = _prefilter_inputs(dates, lines, orders, customers)
    orders = orders.select(*_CHANGE_COLUMNS, "order_id", "customer_id")
    customers = customers.select(*_CHANGE_COLUMNS, "customer_id", "home_region")
    order_key = ["batch_date", "order_id"]
    order_totals = (
        _get_latest_daily_lines(lines, "quantity", "unit_price")
        .groupBy(*order_key)
        .agg(F.count("*").alias("line_count"), F.expr(f"sum({_AMOUNT_SQL}) AS revenue"))
    )
    customer_totals = (
        join_as_of(order_totals, orders, "order_id", spread_by=[])
        .groupBy("batch_date", "customer_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        join_as_of(customer_totals, customers, "customer_id", spread_by=[])
        .groupBy("batch_date", "home_region")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
            F.sum("revenue").cast("decimal(33,2)").alias("revenue"),
        )
    )


def find_orphan_lines(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find lines excluded from ``sales_lines``, with the reason and the missing record's ``arrives_on`` date."""
    orders = orders.select(*_CHANGE_COLUMNS, "order_id", "customer_id")
    customers = customers.select(*_CHANGE_COLUMNS, "customer_id")
    order_lines = join_as_of(
        _get_latest_daily_lines(lines),
        orders,
        "order_id",
        "left",
        spread_by=LINE_KEY,
        sized_by=lines,
    )
    order_lines = order_lines.withColumnRenamed("known_from", "order_from")
    unmatched_lines = (
        _join_customers(order_lines, customers, "left")
        .filter("known_from IS NULL OR known_from > batch_date")
        .selectExpr(
            "change_id",
            *LINE_KEY,
            "if(order_from <= batch_date, 'no_customer', 'no_order') AS reason",
            "if(order_from <= batch_date, known_from, order_from) AS arrives_on",
        )
    )
    null_key_lines = lines.filter(f"NOT ({HAS_LINE_KEY})").selectExpr(
        "change_id", *LINE_KEY, "'no_key' AS reason", "date(NULL) AS arrives_on"
    )
    return unmatched_lines.unionByName(null_key_lines.distinct())
