"""A dependency manifest and its job id map, defined as configuration instead of stored in a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.dates import DEFAULT_SLA_HOUR, DEFAULT_SLA_MINUTE
from batchgate.schemas import JOB_ID_MAPS, MANIFEST
from batchgate.sources.literals import create_literal_df


@dataclass(frozen=True)
class ManifestEntry:
    """A silver job, the upstream bronze jobs that must all succeed first, and their SLA deadline."""

    silver_job: str
    requires: Sequence[str]
    sla_hour_jst: int = DEFAULT_SLA_HOUR
    sla_minute_jst: int = DEFAULT_SLA_MINUTE

    def __post_init__(self) -> None:
        if isinstance(self.requires, str) or not self.requires:
            raise ValueError(
                f"{self.silver_job} must require a list of one or more bronze jobs"
            )
        if self.sla_hour_jst not in range(24) or self.sla_minute_jst not in range(60):
            raise ValueError(f"{self.silver_job} has an impossible SLA time")


# The two built-in silver jobs, with their dependencies and SLA hours.
CORE_BUNDLE = "core"
SALES_JOB = ManifestEntry(
    "silver_sales", ("bronze_orders", "bronze_order_lines", "bronze_customer")
)
INVENTORY_JOB = ManifestEntry(
    "silver_inventory", ("bronze_stock", "bronze_warehouse"), 8
)
CORE_JOBS = (SALES_JOB, INVENTORY_JOB)


def create_manifest_df(
    spark: SparkSession,
    entries: Sequence[ManifestEntry] = CORE_JOBS,
    bundle: str = CORE_BUNDLE,
) -> DataFrame:
    """Build the manifest DataFrame for one bundle."""
    if len({entry.silver_job for entry in entries}) < len(entries):
        raise ValueError("A manifest lists each silver job once")
    rows = [
        {"bundle": bundle, "entry_no": entry_no, **asdict(entry)}
        for entry_no, entry in enumerate(entries, start=1)
    ]
    return create_literal_df(spark, rows, MANIFEST.ddl)


def create_id_map_df(
    spark: SparkSession, silver_job_ids: str, bundle: str = CORE_BUNDLE
) -> DataFrame:
    """Build one bundle's id map DataFrame from a JSON object that maps job names to scheduler ids."""
    row = {"bundle": bundle, "silver_job_ids": silver_job_ids}
    return create_literal_df(spark, [row], JOB_ID_MAPS.ddl)
