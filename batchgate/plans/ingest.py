"""Ingest landed files into the raw layer and record each load's outcome in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.errors import FailedLoads, JobFailure, UnreadableFiles, raise_failures
from batchgate.functions.dates import format_iso_date
from batchgate.functions.messages import format_failed_load_message
from batchgate.operators.landing import (
    csv_orders,
    explode_file_records,
    json_orders,
    parse_files,
)
from batchgate.operators.manifest import join_dependents
from batchgate.operators.skew import skew_join
from batchgate.plans.findings import report_findings
from batchgate.plans.gatekeeper import LAUNCH, GateRun, Launcher, run_gate
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    FAILED,
    LOAD_KEY,
    SUCCESS,
    TABLE_KEY,
    UPSTREAM_KEY,
    TableSpec,
)
from batchgate.sources.files import read_folder
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen, materialize

logger = logging.getLogger(__name__)

RAW_RECORDS = TableSpec(
    "raw_records",
    {
        "batch_date": "date",
        "job_name": "string",
        "table_name": "string",
        "file_id": "bigint",
        "record": "variant",
    },
    partition_by="batch_date",
    bucket_by=tuple(TABLE_KEY),
)


@dataclass(frozen=True)
class IngestRun:
    """Result of an ingest: one row per load, with ``problem`` set on failed loads, and the error for them."""

    loads: DataFrame
    failure: JobFailure | None

    def failures(self) -> list[JobFailure]:
        return [self.failure] if self.failure else []

    def raise_on_failure(self) -> None:
        raise_failures(self.failures())


def read_order_files(ops: Namespace, folder: str, file_format: str) -> DataFrame:
    """Read orders from ``json`` or ``csv`` files, recording unreadable files as findings in ``ops``."""
    parse_orders = {"json": json_orders, "csv": csv_orders}[file_format]
    parsed = materialize(
        parse_files(read_folder(ops.spark, folder), spread=False).drop("body")
    )
    message_col = F.concat_ws(": ", "file_name", "problem")
    if failure := report_findings(
        ops, UnreadableFiles, parsed.filter("problem IS NOT NULL"), message_col
    ):
        logger.warning("%s", failure)
    return parse_orders(parsed)


def ingest_files(
    ops: Namespace,
    files: DataFrame,
    *,
    run_id: str | None = None,
    as_of: datetime | None = None,
    report: Callable[[DataFrame], object] | None = None,
) -> IngestRun:
    """Ingest the files of any number of loads, and record each load as a success or a failure.

    A load with an unreadable file writes no records and is reported as a finding without blocking others.
    A successful load replaces its previous records. Records are written before the ledger is updated,
    so the gate never launches on missing data. If given, ``report`` (e.g. ``Inbox.submit``) receives the
    outcomes as completion calls in place of the ledger write. Failed loads don't raise here: call
    ``raise_on_failure`` on the result.
    """
    is_valid = F.col("problem").isNull()
    with frozen(parse_files(files).drop("body")) as parsed:
        files_by_load = parsed.groupBy(*LOAD_KEY)
        loads = materialize(
            files_by_load.agg(
                F.min("problem").alias("problem"),
                F.sum("record_count").alias("records"),
            )
        )
        valid_files = skew_join(
            parsed,
            loads.filter(~is_valid),
            LOAD_KEY,
            "left_anti",
            spread_by=["file_id"],
        )
        ops.table(RAW_RECORDS).upsert(
            explode_file_records(valid_files, *LOAD_KEY),
            LOAD_KEY,
            loads.filter(is_valid),
        )

    outcomes = loads.withColumns(
        {
            "call_id": F.xxhash64(F.lit(uuid4().hex), *LOAD_KEY),
            "status": F.when(is_valid, SUCCESS).otherwise(FAILED),
            "row_count": F.when(is_valid, F.col("records")),
            "source_version": F.lit(None).cast("bigint"),
            "run_id": F.lit(run_id or uuid4().hex),
            "completed_at": F.lit(as_of or datetime.now(UTC)),
        }
    )
    if report is None:
        ops.table(COMPLETION_LEDGER).upsert(outcomes, LOAD_KEY)
    else:
        report(
            outcomes.withColumn(
                "batch_date", format_iso_date(F.col("batch_date"))
            ).select(*COMPLETION_LOG.columns)
        )
    return IngestRun(
        loads,
        report_findings(
            ops, FailedLoads, loads.filter(~is_valid), format_failed_load_message()
        ),
    )


def ingest_and_gate(
    ops: Namespace,
    files: DataFrame,
    manifest: DataFrame,
    clock: GateClock,
    *,
    id_maps: DataFrame | None = None,
    launch: Launcher | None = None,
) -> tuple[IngestRun, GateRun]:
    """Ingest landed files, then run the gate even if some loads failed."""
    ingest_run = ingest_files(ops, files, as_of=clock.as_of)
    ledger = ops.table(COMPLETION_LEDGER).read()
    return ingest_run, run_gate(
        ops, ledger, manifest, clock, id_maps=id_maps, launch=launch
    )


def get_launches_with_fresh_inputs(
    ingest_run: IngestRun, gate_run: GateRun, manifest: DataFrame
) -> DataFrame:
    """Return a gate run's launches, each with the number of its inputs loaded by this ingest run."""
    loaded_inputs = (
        ingest_run.loads.filter("problem IS NULL").select(*UPSTREAM_KEY).distinct()
    )
    fresh_input_counts = (
        join_dependents(loaded_inputs, manifest).groupBy(*BATCH_KEY).count()
    )
    return (
        gate_run.actions(LAUNCH)
        .join(fresh_input_counts, BATCH_KEY, "left")
        .selectExpr(*BATCH_KEY, "coalesce(count, 0) AS fresh_inputs")
    )
