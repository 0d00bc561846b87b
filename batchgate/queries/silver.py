"""Silver sales and inventory tables, and reports derived from the same inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import inventory, sales
from batchgate.plans.builds import BuildSpec, get_complete_dates
from batchgate.plans.silver import make_inventory_build, make_sales_build
from batchgate.schemas import (
    COMPLETION_LEDGER,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    STOCK,
    WAREHOUSES,
)
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.sources.manifest import SALES_JOB
from batchgate.storage.namespace import Namespace


def _build_complete_dates(
    spark: SparkSession, tables: Tables, build: BuildSpec
) -> DataFrame:
    target = Namespace.scratch(spark)
    build.write(
        target,
        get_complete_dates(read_input(spark, tables, COMPLETION_LEDGER), build.job),
    )
    return target.table(build.output).read()


def silver_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build and return the sales table for every date on which all three upstream loads succeeded.

    Each order line is joined to its order and customer as of that date. Use ``batchgate build sales
    --batch-date ...`` to build or rebuild specific dates.
    """
    build = make_sales_build(
        *read_inputs(spark, tables, ORDER_LINES, ORDERS, CUSTOMERS)
    )
    return _build_complete_dates(spark, tables, build)


# ``ordered``: the latest order line per date and key, left-joined to its order as of that date.
_ORDERED_CTES = """
line AS (
    SELECT * FROM bronze_order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, order_id, line_no ORDER BY change_id DESC) = 1
),
ordered AS (
    SELECT l.*, o.change_id IS NOT NULL AS has_order, o.customer_id, o.ordered_at, o.channel
    FROM line l LEFT JOIN bronze_orders o ON o.order_id = l.order_id AND o.batch_date <= l.batch_date
    QUALIFY row_number() OVER (PARTITION BY l.change_id ORDER BY o.change_id DESC) = 1
)"""

SILVER_SALES_SQL = f"""
WITH {_ORDERED_CTES}
SELECT l.batch_date, order_id, line_no, sku_id, quantity, unit_price,
    (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount,
    l.customer_id, ordered_at, channel, segment, home_region
FROM ordered l JOIN bronze_customer c ON c.customer_id = l.customer_id AND c.batch_date <= l.batch_date
WHERE l.batch_date IN (
    SELECT batch_date FROM bronze_ingestion_control
    WHERE status = 'success' AND job_name IN ('bronze_orders', 'bronze_order_lines', 'bronze_customer')
    GROUP BY batch_date HAVING count(DISTINCT job_name) = 3)
QUALIFY row_number() OVER (PARTITION BY l.change_id ORDER BY c.change_id DESC) = 1
"""


def sales_daily_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate sales by business date and customer region, for dates with complete upstream loads."""
    dates = get_complete_dates(read_input(spark, tables, COMPLETION_LEDGER), SALES_JOB)
    return sales.compute_daily_totals(
        *read_inputs(spark, tables, ORDER_LINES, ORDERS, CUSTOMERS), dates
    )


SALES_DAILY_TOTALS_SQL = f"""
SELECT batch_date, home_region, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(33, 2) AS revenue
FROM ({SILVER_SALES_SQL}) GROUP BY ALL
"""


def silver_sales_orphans(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find order lines excluded from the sales build because of a missing key, order or customer."""
    return sales.find_orphan_lines(
        *read_inputs(spark, tables, ORDER_LINES, ORDERS, CUSTOMERS)
    )


SILVER_SALES_ORPHANS_SQL = f"""
WITH {_ORDERED_CTES}
SELECT DISTINCT change_id, batch_date, order_id, line_no, 'no_key' AS reason, NULL::DATE AS arrives_on
FROM bronze_order_lines WHERE order_id IS NULL OR line_no IS NULL
UNION ALL
SELECT change_id, batch_date, order_id, line_no, 'no_order',
    (SELECT min(batch_date) FROM bronze_orders WHERE order_id = l.order_id)
FROM ordered l WHERE NOT has_order
UNION ALL
SELECT change_id, batch_date, order_id, line_no, 'no_customer',
    (SELECT min(batch_date) FROM bronze_customer WHERE customer_id = l.customer_id)
FROM ordered l
WHERE has_order AND NOT EXISTS (
    SELECT 1 FROM bronze_customer WHERE customer_id = l.customer_id AND batch_date <= l.batch_date)
"""


def silver_inventory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build and return the inventory table for every date on which both upstream loads succeeded.

    Each row sums the latest bin quantities for one SKU in one warehouse. Use ``batchgate build
    inventory --batch-date ...`` to build or rebuild specific dates.
    """
    build = make_inventory_build(*read_inputs(spark, tables, STOCK, WAREHOUSES))
    return _build_complete_dates(spark, tables, build)


_BIN_CTE = """
bin AS (
    SELECT * FROM bronze_stock JOIN bronze_warehouse USING (warehouse_id) WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, warehouse_id, sku_id, bin_code ORDER BY change_id DESC) = 1
)"""

SILVER_INVENTORY_SQL = f"""
WITH {_BIN_CTE}
SELECT batch_date, warehouse_id, sku_id, warehouse_name, site_region,
    count(*) AS bins, sum(on_hand)::BIGINT AS on_hand
FROM bin
WHERE batch_date IN (
    SELECT batch_date FROM bronze_ingestion_control
    WHERE status = 'success' AND job_name IN ('bronze_stock', 'bronze_warehouse')
    GROUP BY batch_date HAVING count(DISTINCT job_name) = 2)
GROUP BY ALL
"""


def stock_cover(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute days of supply per SKU from its trailing seven-day sales rate."""
    return inventory.stock_cover(
        *read_inputs(spark, tables, STOCK, WAREHOUSES, ORDER_LINES)
    )


STOCK_COVER_SQL = f"""
WITH {_BIN_CTE},
held AS (
    SELECT batch_date, sku_id, coalesce(sum(on_hand), 0)::BIGINT AS on_hand FROM bin GROUP BY ALL
),
sale AS (
    SELECT * FROM bronze_order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY change_id DESC) = 1
),
covered AS (
    SELECT *, (SELECT coalesce(sum(quantity), 0)::BIGINT FROM sale s
               WHERE s.sku_id = h.sku_id AND s.batch_date BETWEEN h.batch_date - 6 AND h.batch_date
              ) AS sold_7d
    FROM held h
)
SELECT *, if(sold_7d > 0, 7 * on_hand / sold_7d, NULL) AS cover_days FROM covered
"""
