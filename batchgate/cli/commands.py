"""CLI command handlers. The first line of each handler's docstring is the command's help text."""

from __future__ import annotations

import inspect
import logging
from argparse import Namespace as Arguments
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock, parse_batch_date
from batchgate.errors import raise_failures
from batchgate.functions.dates import is_in_dates
from batchgate.plans import (
    backlog,
    builds,
    gatekeeper,
    ingest,
    ledgers,
    maintenance,
    silver,
    trips,
)
from batchgate.plans.findings import FINDINGS
from batchgate.queries.registry import QUERIES
from batchgate.schemas import (
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    CUSTOMERS,
    JOB_ID_MAPS,
    LANDING_FILES,
    MANIFEST,
    ORDER_LINES,
    ORDERS,
    STOCK,
    TRIGGER_LEDGER,
    TRIPS,
    WAREHOUSES,
    TableSpec,
)
from batchgate.sources.catalog import preview_table
from batchgate.sources.exports import LiveTables, read_input, stream_files
from batchgate.sources.files import read_data_file, read_load_folder
from batchgate.sources.manifest import create_id_map_df, create_manifest_df
from batchgate.storage.namespace import Namespace
from batchgate.streaming import activity, alerts, files, gate, ledger, zones
from batchgate.streaming.runner import AVAILABLE_NOW, TriggerInterval

logger = logging.getLogger(__name__)

APPENDED_TABLES = {
    spec.name: spec
    for spec in (
        COMPLETION_LEDGER,
        TRIGGER_LEDGER,
        gatekeeper.GATE_LOG,
        gatekeeper.LAUNCH_REQUESTS,
        ingest.RAW_RECORDS,
        ledger.MERGED_CALLS,
        files.FILE_LOG,
        files.QUARANTINED_FILES,
        ledgers.REJECTED_CALLS,
        alerts.FIRST_REPORTS,
        activity.get_seen_calls_spec(activity.HOURLY_OUTCOMES),
        activity.get_seen_calls_spec(activity.UPDATE_BURSTS),
        FINDINGS,
    )
}


@dataclass
class Context:
    """A command's Spark session, parsed arguments and the inputs resolved from them."""

    spark: SparkSession
    args: Arguments

    @cached_property
    def ops(self) -> Namespace:
        name = f"{self.args.catalog}.{self.args.schema}"
        return Namespace(self.spark, name, self.args.location, self.args.buckets)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table from ``--data-dir`` if set, otherwise by name from the namespace."""
        return read_input(self.spark, LiveTables(self.ops, self.args.data_dir), spec)

    def read_clock(self) -> GateClock:
        return GateClock(self.args.as_of or datetime.now(UTC), self.args.lookback_days)

    @cached_property
    def manifest(self) -> DataFrame:
        use_builtin = self.args.build or self.args.silver_job_ids is not None
        return create_manifest_df(self.spark) if use_builtin else self.read(MANIFEST)

    @cached_property
    def id_maps(self) -> DataFrame:
        raw_job_ids = self.args.silver_job_ids
        return (
            self.read(JOB_ID_MAPS)
            if raw_job_ids is None
            else create_id_map_df(self.spark, raw_job_ids)
        )

    def launching(self) -> dict[str, object]:
        """Return the gate's launch options: scheduler ID maps, or an in-process launcher with ``--build``."""
        if not self.args.build:
            return {"id_maps": self.id_maps}
        # Re-read the inputs on each launch so that a running gate picks up newly added files.
        return {
            "launch": lambda batches: builds.make_build_launcher(
                self.ops, self.silver_builds()
            )(batches)
        }

    def silver_builds(self) -> list[builds.BuildSpec]:
        return [self.silver_build("sales"), self.silver_build("inventory")]

    def silver_build(self, table: str) -> builds.BuildSpec:
        if table == "sales":
            return silver.make_sales_build(
                *map(self.read, (ORDER_LINES, ORDERS, CUSTOMERS))
            )
        return silver.make_inventory_build(self.read(STOCK), self.read(WAREHOUSES))

    @property
    def inbox(self) -> ledger.Inbox:
        return (
            ledger.Inbox(self.args.inbox)
            if self.args.inbox
            else ledger.Inbox.of(self.ops)
        )

    @property
    def report(self) -> Callable[[DataFrame], None] | None:
        """Callback that submits load outcomes to ``--inbox``, or None to write directly to the ledger."""
        return None if self.args.inbox is None else self.inbox.submit

    def calls(self) -> DataFrame:
        return self.inbox.stream(self.spark)

    @property
    def interval(self) -> TriggerInterval:
        return AVAILABLE_NOW if self.args.until_drained else self.args.interval_seconds


def create_ledgers(run: Context) -> None:
    """Create the completion and trigger ledgers if they do not exist."""
    ledgers.create_ledgers(run.ops)


def import_ledgers(run: Context) -> None:
    """Import the ledgers from an export, skipping any ledger that already has rows."""
    for table in ledgers.create_ledgers(run.ops):
        if table.read().isEmpty():
            table.rewrite(read_input(run.spark, run.args.export_dir, table.spec))
        else:
            logger.warning("%s already has rows and was not imported", table.name)


def record(run: Context) -> None:
    """Record a load's outcome in the ledger, or submit it to a running gate with --inbox."""
    fields = (
        "job_name",
        "table_name",
        "batch_date",
        "status",
        "row_count",
        "source_version",
        "run_id",
    )
    call_df = ledgers.completion_call(
        run.spark, **{name: getattr(run.args, name) for name in fields}
    )
    if run.report:
        run.report(call_df)
    else:
        ledgers.record_completions(run.ops, call_df)


def merge_log(run: Context) -> None:
    """Upsert the completion log into the ledger, quarantining invalid calls."""
    ledgers.record_completions(run.ops, run.read(COMPLETION_LOG))


def repair_ledger(run: Context) -> None:
    """Deduplicate the completion ledger to one row per load."""
    ledgers.deduplicate_ledger(run.ops)


def compact(run: Context) -> None:
    """Compact the small files created by appends to a table."""
    compacted_dates = maintenance.compact_table(
        run.ops.table(APPENDED_TABLES[run.args.table])
    )
    logger.info("Compacted %d dates of %s", len(compacted_dates), run.args.table)


def ingest_landed(run: Context) -> None:
    """Ingest the landing table's files and record each load; fail if any load failed."""
    ingest.ingest_files(
        run.ops, run.read(LANDING_FILES), report=run.report
    ).raise_on_failure()


def ingest_folder(run: Context) -> None:
    """Ingest a folder of files as a single load and record it; fail if the load failed."""
    load_key = {
        name: getattr(run.args, name)
        for name in ("job_name", "table_name", "batch_date")
    }
    landing_df = read_load_folder(run.spark, run.args.folder, **load_key)
    ingest.ingest_files(
        run.ops, landing_df, run_id=run.args.run_id, report=run.report
    ).raise_on_failure()


def ingest_and_gate(run: Context) -> None:
    """Ingest the landing table's files, then run the gate; fail at the end on any finding."""
    ingest_result, gate_result = ingest.ingest_and_gate(
        run.ops,
        run.read(LANDING_FILES),
        run.manifest,
        run.read_clock(),
        **run.launching(),
    )
    raise_failures([*ingest_result.failures(), *gate_result.failures()])


def run_gate(run: Context) -> None:
    """Launch and record the ready batches; then fail on unmapped jobs or SLA breaches."""
    completions_df = run.ops.read(COMPLETION_LEDGER)
    result = gatekeeper.run_gate(
        run.ops, completions_df, run.manifest, run.read_clock(), **run.launching()
    )
    result.raise_on_failure()
    logger.info("The gate ran and nothing is overdue")


def check_ids(run: Context) -> None:
    """Fail if any manifest job has no scheduler ID, listing the unmapped jobs."""
    gatekeeper.report_invalid_id_maps(run.ops, run.id_maps)
    gatekeeper.require_job_ids(run.ops, run.manifest, run.id_maps)


def check_sla(run: Context) -> None:
    """Fail if any batch is overdue, without launching anything."""
    gatekeeper.require_sla(
        run.ops, run.ops.read(COMPLETION_LEDGER), run.manifest, run.read_clock()
    )


def backfill(run: Context) -> None:
    """Launch all complete batches not yet launched, regardless of date; then fail on unmapped jobs."""
    completions_df = run.ops.read(COMPLETION_LEDGER)
    result = backlog.backfill(
        run.ops, completions_df, run.manifest, run.read_clock(), **run.launching()
    )
    result.raise_on_failure()


def catch_up(run: Context) -> None:
    """Merge the completion log and run the gate for each day from --as-of; then fail on unmapped jobs."""
    log_df = run.read(COMPLETION_LOG)
    clock = run.read_clock()
    if result := backlog.catch_up(
        run.ops, log_df, run.manifest, clock, run.args.runs, **run.launching()
    ):
        result.raise_on_failure()


def build(run: Context) -> None:
    """Build or rebuild the sales or inventory table for the given batch dates."""
    completions_df = run.ops.read(COMPLETION_LEDGER)
    builds.build_dates(
        run.ops, run.silver_build(run.args.table), completions_df, run.args.batch_date
    )


def build_ready(run: Context) -> None:
    """Build and record the ready batches of the sales and inventory tables."""
    completions_df = run.ops.read(COMPLETION_LEDGER)
    builds.run_gated_builds(
        run.ops, run.ops, completions_df, run.silver_builds(), run.read_clock()
    )


def upsert_orders(run: Context) -> None:
    """Upsert the order changes for the given batch dates into the current orders table."""
    batch_dates = [parse_batch_date(date_str) for date_str in run.args.batch_date]
    silver.upsert_orders(run.ops, run.read(ORDERS).filter(is_in_dates(batch_dates)))


def refresh_trips(run: Context) -> None:
    """Overwrite both trip table copies and the zone fares, or only the selected datasets."""
    source_df = (
        run.spark.read.table(run.args.table) if run.args.table else run.read(TRIPS)
    )
    trips.refresh_trips(run.ops, source_df, run.args.dataset)


def add_trips(run: Context) -> None:
    """Add a named delivery of trips to the running zone totals, skipping it if already applied."""
    if not trips.add_delivery(run.ops, run.args.delivery, run.read(TRIPS)):
        logger.info("Delivery %s was added before", run.args.delivery)


def preview(run: Context) -> None:
    """Select a catalog and schema, and show five rows of a table."""
    preview_table(
        run.spark, run.args.table, catalog=run.args.catalog, schema=run.args.schema
    ).show()


def import_file(run: Context) -> None:
    """Import a trusted JSON or CSV file, such as a manifest or a warehouse list, as a named table."""
    run.ops.save(
        run.args.table, read_data_file(run.spark, run.args.file, run.args.columns)
    )


def watch(run: Context) -> None:
    """Stream completions from an inbox into the ledger and run the gate as they arrive."""
    gate_context = gate.GateContext(
        run.ops, run.manifest, read_clock=run.read_clock, **run.launching()
    )
    if run.args.debounce:
        debouncer = gate.Debouncer(
            quiet=timedelta(seconds=run.args.quiet_seconds),
            min_interval=timedelta(seconds=run.args.interval_seconds),
        )
        gate.start_debounced_gate(
            gate_context, run.calls(), debounce=debouncer
        ).awaitTermination()
    else:
        gate.stream_gate(
            gate_context, run.calls(), interval_seconds=run.interval
        ).awaitTermination()


def stream_calls(run: Context) -> None:
    """Stream completion calls from an inbox into the ledger, update bursts or hourly outcomes table."""
    start_query = {
        "ledger": ledger.stream_ledger,
        "bursts": activity.stream_update_bursts,
        "outcomes": activity.stream_hourly_outcomes,
    }[run.args.into]
    start_query(run.ops, run.calls(), interval_seconds=run.interval).awaitTermination()


def stream_alerts(run: Context) -> None:
    """Stream completion calls from an inbox and maintain one alert per batch that missed its SLA."""
    first_date = parse_batch_date(run.args.first_date)
    alerts.stream_sla_alerts(
        run.ops, run.calls(), run.manifest, first_date, interval_seconds=run.interval
    ).awaitTermination()


def stream_landed(run: Context) -> None:
    """Ingest each file once as rows are appended to the landing table."""
    landing_df = stream_files(run.spark, run.args.source, LANDING_FILES)
    files.stream_file_ingest(
        run.ops, landing_df, interval_seconds=run.interval
    ).awaitTermination()


def stream_trips(run: Context) -> None:
    """Incrementally update the fare totals per pickup zone as new trips arrive."""
    trips_df = stream_files(run.spark, run.args.source, TRIPS)
    zones.stream_zone_totals(
        run.ops, trips_df, interval_seconds=run.interval
    ).awaitTermination()


def query(run: Context) -> None:
    """Run a report or dry-run a job against a schema's stored ledgers or a folder of exports."""
    query_fn, options = QUERIES[run.args.name], {}
    if "clock" in inspect.signature(query_fn).parameters:
        options["clock"] = run.read_clock()
    tables = (
        LiveTables(run.ops, run.args.data_dir) if run.args.schema else run.args.data_dir
    )
    result_df = query_fn(run.spark, tables, **options)
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show(truncate=False)
