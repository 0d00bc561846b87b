"""Schema and key definitions for the ledgers and their source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, non-nullable columns and date partition column.

    Within a date partition, rows with the same ``bucket_by`` values are stored and rewritten together.
    If ``is_watched`` is set, writes leave a change marker so that other jobs can detect them.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    is_watched: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# Expected load statuses. Any other value is stored but never satisfies a dependency.
SUCCESS = "success"
FAILED = "failed"

# Completion ledger key. A load is one table of one bronze job on one business date.
LOAD_KEY = ["batch_date", "job_name", "table_name"]
# An upstream is a bronze job on a date. The gate considers it satisfied by any one successful load.
UPSTREAM_KEY = ["job_name", "batch_date"]
# Trigger ledger key. A batch is a silver job on a date.
BATCH_KEY = ["silver_job", "batch_date"]
# Table names are not unique across jobs, so the key includes the job name.
TABLE_KEY = ["job_name", "table_name"]
# The order in which completion reports ("calls") are applied.
CALL_ORDER = ["completed_at", "call_id"]

COMPLETION_LEDGER = TableSpec(
    "bronze_ingestion_control",
    {
        "batch_date": "date",
        "job_name": "string",
        "table_name": "string",
        "status": "string",
        "row_count": "bigint",
        "source_version": "bigint",
        "run_id": "string",
        "completed_at": "timestamp",
    },
    required=("batch_date", "job_name", "table_name", "status", "completed_at"),
    partition_by="batch_date",
    bucket_by=tuple(TABLE_KEY),
    is_watched=True,
)

TRIGGER_LEDGER = TableSpec(
    "silver_trigger_control",
    {
        "silver_job": "string",
        "batch_date": "date",
        "triggered_at": "timestamp",
        "trigger_run_id": "string",
    },
    required=("silver_job", "batch_date", "triggered_at"),
    partition_by="batch_date",
)

# Raw, unvalidated calls from the bronze jobs, with batch_date still a string. Rows with the
# same call_id are duplicates of one call.
COMPLETION_LOG = TableSpec(
    "completion_log",
    {"call_id": "bigint", **COMPLETION_LEDGER.columns, "batch_date": "string"},
    required=("call_id", "completed_at"),
)

# One row per delivery of a call, timestamped by the receiver.
COMPLETION_RECEIPTS = TableSpec(
    "completion_receipts", {"call_id": "bigint", "received_at": "timestamp"}
)

MANIFEST = TableSpec(
    "silver_dependencies",
    {
        "silver_job": "string",
        "bundle": "string",
        "entry_no": "int",
        "requires": "array<string>",
        "sla_hour_jst": "int",
        "sla_minute_jst": "int",
    },
)

JOB_ID_MAPS = TableSpec("job_id_maps", {"bundle": "string", "silver_job_ids": "string"})

LANDING_FILES = TableSpec(
    "landing_files",
    {
        "file_id": "bigint",
        "job_name": "string",
        "table_name": "string",
        "batch_date": "date",
        "file_name": "string",
        "body": "string",
        "landed_at": "timestamp",
    },
)

# Every change (CDC) table starts with the source sequence number and the ingestion batch date.
_CHANGE_COLUMNS = {"change_id": "bigint", "batch_date": "date"}

ORDERS = TableSpec(
    "bronze_orders",
    {
        **_CHANGE_COLUMNS,
        "order_id": "bigint",
        "customer_id": "bigint",
        "ordered_at": "timestamp",
        "channel": "string",
        "note": "string",
    },
)

ORDER_LINES = TableSpec(
    "bronze_order_lines",
    {
        **_CHANGE_COLUMNS,
        "order_id": "bigint",
        "line_no": "int",
        "sku_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
    },
)

CUSTOMERS = TableSpec(
    "bronze_customer",
    {
        **_CHANGE_COLUMNS,
        "customer_id": "bigint",
        "customer_name": "string",
        "segment": "string",
        "home_region": "string",
    },
)

STOCK = TableSpec(
    "bronze_stock",
    {
        **_CHANGE_COLUMNS,
        "warehouse_id": "bigint",
        "sku_id": "bigint",
        "bin_code": "string",
        "on_hand": "int",
    },
)

WAREHOUSES = TableSpec(
    "bronze_warehouse",
    {"warehouse_id": "bigint", "warehouse_name": "string", "site_region": "string"},
)

TRIPS = TableSpec(
    "taxi_trips",
    {
        "pickup_at": "timestamp",
        "dropoff_at": "timestamp",
        "trip_distance": "double",
        "fare_amount": "double",
        "pickup_zip": "bigint",
        "dropoff_zip": "bigint",
    },
)
