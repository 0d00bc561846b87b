"""Run the gate: evaluate batches, launch jobs, write the log, record triggers, then report failures.

Triggers are written last, which gives at-least-once launches: an interrupted launch is retried, and the
retry replaces its log entry. Each run locks the trigger ledger, so runs never overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.errors import (
    LaunchFailedError,
    JobFailure,
    SlaBreach,
    UnmappedJobs,
    UnusableIdMaps,
    raise_failures,
)
from batchgate.functions.messages import (
    format_breach_message,
    format_failed_launch_message,
    format_triggered_message,
    format_unmapped_message,
)
from batchgate.operators import gate
from batchgate.operators.job_ids import (
    filter_launchable_jobs,
    resolve_job_ids,
    unmapped_jobs,
    find_invalid_id_maps,
)
from batchgate.plans.findings import report_findings
from batchgate.schemas import BATCH_KEY, TRIGGER_LEDGER, TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen, frozen_and_measured

logger = logging.getLogger(__name__)

# Receives the batches to launch: ``silver_job``, ``batch_date``, ``job_id`` and ``trigger_run_id``. The input
# is valid only during the call, and batches are recorded as launched only if the call returns normally. A
# launcher may return a DataFrame of batches with its own ``trigger_run_id`` values to override the generated
# ones. Batches returned with an ``error`` are logged as failed and not recorded in the trigger ledger.
Launcher = Callable[[DataFrame], DataFrame | None]

LAUNCH = "launch"
FAILED = "failed"
BREACH = "breach"
UNMAPPED = "unmapped"

_FAILURE_TYPES = {FAILED: LaunchFailedError, UNMAPPED: UnmappedJobs, BREACH: SlaBreach}

# Maximum number of launch messages sent to the logger per run. The gate log table stores all of them.
MAX_LOGGED_LINES = 1_000
MANIFEST_ORDER = ["bundle", "entry_no", *BATCH_KEY]

LAUNCH_REQUESTS = TableSpec(
    "launch_requests",
    {
        "silver_job": "string",
        "batch_date": "date",
        "job_id": "bigint",
        "batch_date_parameter": "string",
        "trigger_run_id": "string",
    },
    partition_by="batch_date",
)

# Launches are partitioned by batch date so that a retry upserts the same row; other entries by run date.
GATE_LOG = TableSpec(
    "gate_log",
    {
        "gate_run_id": "string",
        "run_at": "timestamp",
        "filed_on": "date",
        "action": "string",
        "bundle": "string",
        "entry_no": "int",
        "silver_job": "string",
        "batch_date": "date",
        "job_id": "bigint",
        "missing": "array<string>",
        "message": "string",
    },
    partition_by="filed_on",
)


@dataclass(frozen=True)
class GateRun:
    """Result of a gate run: its gate log rows, the row count per action and where the rows are stored."""

    log: DataFrame
    totals: dict[str, int]
    stored_in: str

    def actions(self, *action_types: str) -> DataFrame:
        return self.log.filter(F.col("action").isin(*action_types))

    def failures(self) -> list[JobFailure]:
        """Return the run's errors in order: failed launches, unmapped jobs, then SLA breaches."""
        return [
            error_cls.of(self._lines(action), self.totals[action], self.stored_in)
            for action, error_cls in _FAILURE_TYPES.items()
            if self.totals[action]
        ]

    def raise_on_failure(self) -> None:
        raise_failures(self.failures())

    def log_failures(self) -> None:
        """Log failures without raising, so that a long-running gate can continue."""
        if logger.isEnabledFor(logging.ERROR):
            for failure in self.failures():
                logger.error("%s", failure)

    def log_launches(self) -> None:
        if self.totals[LAUNCH] and logger.isEnabledFor(logging.INFO):
            for row in self._lines(LAUNCH).take(MAX_LOGGED_LINES):
                logger.info("%s", row.message)
            if self.totals[LAUNCH] > MAX_LOGGED_LINES:
                logger.info(
                    "The lines of all %d launches are in %s",
                    self.totals[LAUNCH],
                    self.stored_in,
                )

    def _lines(self, action: str) -> DataFrame:
        return self.actions(action).orderBy(*MANIFEST_ORDER).select("message")


def make_request_launcher(ops: Namespace) -> Launcher:
    """Create a launcher that idempotently appends batches to the launch requests table for a scheduler."""

    def write_requests(launches: DataFrame) -> None:
        ops.table(LAUNCH_REQUESTS).append_new(gate.launch_requests(launches), BATCH_KEY)

    return write_requests


def run_gate(
    ops: Namespace,
    ledger: DataFrame,
    manifest: DataFrame,
    clock: GateClock,
    *,
    id_maps: DataFrame | None = None,
    launch: Launcher | None = None,
) -> GateRun:
    """Launch and record every ready batch, and log SLA breaches. ``ledger`` is not modified.

    With ``id_maps``, an entire bundle is rejected if any of its jobs has no mapped ID; other
    bundles are unaffected. ``launch`` defaults to ``make_request_launcher(ops)``. Findings are not
    raised here: call ``raise_on_failure`` on the result.
    """
    triggers = ops.table(TRIGGER_LEDGER)
    with triggers.exclusive():
        decision = F.col("decision")
        due_batches = gate.evaluate_batches(
            ledger, triggers.read(), manifest, clock
        ).filter(decision.isin(gate.READY, gate.SLA_BREACH))
        action = (
            F.when(decision == gate.READY, LAUNCH).otherwise(BREACH).alias("action")
        )
        actions = due_batches.select(
            *MANIFEST_ORDER, "missing", action, F.lit(clock.as_of).alias("run_at")
        )
        return execute_actions(ops, actions, manifest, clock, id_maps, launch)


def execute_actions(
    ops: Namespace,
    actions: DataFrame,
    manifest: DataFrame,
    clock: GateClock,
    id_maps: DataFrame | None,
    launch: Launcher | None,
) -> GateRun:
    """Launch, log and record batches. Each input row needs ``action``, ``missing`` and ``run_at``."""
    launch = launch or make_request_launcher(ops)
    gate_log = ops.table(GATE_LOG)
    run_id = uuid4().hex
    is_launch = F.col("action") == LAUNCH
    count_exprs = {
        action: F.count_if(F.col("action") == action)
        for action in (LAUNCH, *_FAILURE_TYPES)
    }
    launch_partitions = F.collect_set(
        F.when(is_launch, gate_log.partitioning.number_of_key())
    )
    partition_date = F.when(is_launch, F.col("batch_date")).otherwise(clock.today)
    with ExitStack() as stack:

        def materialize_actions(df: DataFrame) -> tuple[DataFrame, dict]:
            tagged_df = df.withColumns(
                {"gate_run_id": F.lit(run_id), "filed_on": partition_date}
            )
            return stack.enter_context(
                frozen_and_measured(
                    tagged_df, partitions=launch_partitions, **count_exprs
                )
            )

        if id_maps is None:
            actions = actions.withColumns(
                {"job_id": F.lit(None).cast("bigint"), "reason": F.lit("")}
            )
        else:
            job_ids = stack.enter_context(frozen(resolve_job_ids(manifest, id_maps)))
            actions = _with_job_ids(actions, job_ids, clock.as_of)
        snapshot, metrics = materialize_actions(
            gate.with_run_id(actions).withColumn("error", F.lit(None).cast("string"))
        )
        if metrics[LAUNCH] and isinstance(
            launch_results := launch(snapshot.filter(is_launch)), DataFrame
        ):
            snapshot, metrics = materialize_actions(
                _with_launch_outcomes(snapshot, launch_results)
            )
        partitions = metrics["partitions"] or ()
        log_rows = snapshot.withColumn("message", _format_log_line())
        gate_log.upsert(
            log_rows,
            ["filed_on", "action", "silver_job"],
            log_rows.filter(is_launch),
            partitions,
        )
        if metrics[LAUNCH]:
            triggers = snapshot.filter(is_launch).withColumnRenamed(
                "run_at", "triggered_at"
            )
            ops.table(TRIGGER_LEDGER).append(triggers)
    log = gate_log.read({clock.today, *gate_log.partitioning.dates(partitions)})
    run = GateRun(
        log.filter(F.col("gate_run_id") == run_id),
        {action: metrics[action] or 0 for action in count_exprs},
        f"{gate_log.name} WHERE gate_run_id = '{run_id}'",
    )
    run.log_launches()
    return run


def _format_log_line() -> Column:
    return (
        F.when(F.col("action") == LAUNCH, format_triggered_message())
        .when(F.col("action") == FAILED, format_failed_launch_message())
        .when(F.col("action") == BREACH, format_breach_message())
        .otherwise(format_unmapped_message())
    )


def _with_job_ids(actions: DataFrame, job_ids: DataFrame, as_of: datetime) -> DataFrame:
    """Join job IDs onto actions, replacing a rejected bundle's actions with rows for its unmapped jobs."""
    unmapped = job_ids.filter("job_id IS NULL").withColumns(
        {"action": F.lit(UNMAPPED), "run_at": F.lit(as_of)}
    )
    return actions.join(filter_launchable_jobs(job_ids), "silver_job").unionByName(
        unmapped, allowMissingColumns=True
    )


def _with_launch_outcomes(actions: DataFrame, launch_results: DataFrame) -> DataFrame:
    """Apply the launcher's run IDs and mark launches that returned an error as failed."""
    error = F.col("error") if "error" in launch_results.columns else F.lit(None)
    outcomes = launch_results.groupBy(*BATCH_KEY).agg(
        F.max(F.col("trigger_run_id").cast("string")).alias("own_id"),
        F.max(error.cast("string")).alias("error"),
    )
    return (
        actions.drop("error")
        .join(outcomes, BATCH_KEY, "left")
        .withColumn("trigger_run_id", F.coalesce("own_id", "trigger_run_id"))
        .withColumn(
            "action", F.when(F.col("error").isNull(), F.col("action")).otherwise(FAILED)
        )
    )


def report_invalid_id_maps(ops: Namespace, id_maps: DataFrame) -> None:
    """Store and log the bundles with an invalid ID map."""
    if failure := report_findings(
        ops, UnusableIdMaps, find_invalid_id_maps(id_maps), F.col("bundle")
    ):
        logger.warning("%s", failure)


def require_job_ids(ops: Namespace, manifest: DataFrame, id_maps: DataFrame) -> None:
    """Store the manifest jobs that have no scheduler ID, and raise ``UnmappedJobs`` if there are any."""
    if failure := report_findings(
        ops, UnmappedJobs, unmapped_jobs(manifest, id_maps), format_unmapped_message()
    ):
        raise failure


def require_sla(
    ops: Namespace, ledger: DataFrame, manifest: DataFrame, clock: GateClock
) -> None:
    """Store the overdue batches, and raise ``SlaBreach`` if there are any. Nothing is launched."""
    breaches = gate.find_sla_breaches(ledger, ops.read(TRIGGER_LEDGER), manifest, clock)
    if failure := report_findings(ops, SlaBreach, breaches, format_breach_message()):
        raise failure
