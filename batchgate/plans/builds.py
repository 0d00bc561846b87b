"""Build silver tables by batch date once their upstream dependencies are met."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock, parse_batch_date
from batchgate.functions.dates import is_in_dates
from batchgate.operators.gate import get_ready_batches, trigger_rows
from batchgate.operators.keyed import collect_distinct_dates
from batchgate.operators.readiness import is_success
from batchgate.plans.gatekeeper import Launcher
from batchgate.schemas import BATCH_KEY, TRIGGER_LEDGER, TableSpec
from batchgate.sources.literals import create_literal_df
from batchgate.sources.manifest import ManifestEntry, create_manifest_df
from batchgate.storage.namespace import Namespace

logger = logging.getLogger(__name__)

BUILD_RUNS = TableSpec(
    "build_runs",
    {"silver_job": "string", "batch_date": "date", "build_run_id": "string"},
    partition_by="batch_date",
)


@dataclass(frozen=True)
class BuildSpec:
    """A silver job's dependencies, output table and function that computes the given batch dates."""

    job: ManifestEntry
    output: TableSpec
    compute: Callable[[Sequence[date]], DataFrame]

    def write(self, target: Namespace, dates: Sequence[date]) -> None:
        """Overwrite only the given dates of the output table, in a single Spark job."""
        table = target.table(self.output)
        if dates:
            table.overwrite(self.compute(dates), dates)


def get_complete_dates(ledger: DataFrame, job: ManifestEntry) -> list[date]:
    """Return the dates on which all of the job's required loads succeeded."""
    successful_loads = ledger.filter(
        is_success() & F.col("job_name").isin(*job.requires)
    )
    job_counts = successful_loads.groupBy("batch_date").agg(
        F.size(F.collect_set("job_name")).alias("met_jobs")
    )
    return collect_distinct_dates(
        job_counts.filter(F.col("met_jobs") == len(set(job.requires)))
    )


def build_dates(
    target: Namespace, build: BuildSpec, ledger: DataFrame, batch_dates: Sequence[str]
) -> list[date]:
    """Build or rebuild the given dates, skipping any with incomplete inputs, and return those built."""
    requested_dates = {parse_batch_date(date_str) for date_str in batch_dates}
    if not requested_dates:
        raise ValueError("At least one batch date is needed")
    dates = get_complete_dates(ledger.filter(is_in_dates(requested_dates)), build.job)
    for day in sorted(requested_dates.difference(dates)):
        logger.warning(
            "%s batch=%s lacks inputs and was not built", build.job.silver_job, day
        )
    build.write(target, dates)
    return dates


def _collect_dates_by_job(
    batches: DataFrame, builds: Sequence[BuildSpec]
) -> dict[str, list[date]]:
    """Return each job's sorted, distinct batch dates, collecting at most one small row per build."""
    job_names = [build.job.silver_job for build in builds]
    dates_by_job = (
        batches.filter(F.col("silver_job").isin(*job_names))
        .groupBy("silver_job")
        .agg(F.sort_array(F.collect_set("batch_date")))
    )
    return {name: [] for name in job_names} | dict(dates_by_job.collect())


def get_ready_dates(
    ops: Namespace, ledger: DataFrame, builds: Sequence[BuildSpec], clock: GateClock
) -> dict[str, list[date]]:
    """Return each job's dates in the lookback window that have complete inputs and no trigger yet."""
    jobs = [build.job for build in builds]
    ledger = ledger.filter(
        F.col("job_name").isin({name for job in jobs for name in job.requires})
    )
    triggers = ops.table(TRIGGER_LEDGER).read()
    triggers = triggers.filter(
        F.col("silver_job").isin([job.silver_job for job in jobs])
    )
    ready_batches = get_ready_batches(
        ledger, triggers, create_manifest_df(ops.spark, jobs), clock.since
    )
    return _collect_dates_by_job(ready_batches, builds)


def run_gated_builds(
    ops: Namespace,
    target: Namespace,
    ledger: DataFrame,
    builds: Sequence[BuildSpec],
    clock: GateClock,
) -> dict[str, list[date]]:
    """Build each job's ready dates into ``target``, record them in ``ops`` and return them.

    A trigger is recorded only after its output is written, and writes are idempotent per date,
    so the next run recovers from an interruption at any point. A failed build does not block the
    others; all errors are raised together at the end.
    """
    with ops.table(TRIGGER_LEDGER).exclusive():
        ready_dates = get_ready_dates(ops, ledger, builds, clock)
        errors = []
        for build in builds:
            job_name = build.job.silver_job
            if not ready_dates[job_name]:
                continue
            try:
                build.write(target, ready_dates[job_name])
            except Exception as error:
                error.add_note(f"while building {job_name}")
                errors.append(error)
                continue
            batch_rows = [
                {"silver_job": job_name, "batch_date": day}
                for day in ready_dates[job_name]
            ]
            batches = create_literal_df(
                ops.spark, batch_rows, "silver_job string, batch_date date"
            )
            ops.table(TRIGGER_LEDGER).append(trigger_rows(batches, clock.as_of))
    if errors:
        raise ExceptionGroup("Some builds failed", errors)
    return ready_dates


def _try_build(
    target: Namespace, build: BuildSpec, dates: Sequence[date]
) -> list[dict]:
    """Run a build and return one row per date with either a new ``build_run_id`` or the ``error``."""
    batches = [{"silver_job": build.job.silver_job, "batch_date": day} for day in dates]
    try:
        build.write(target, dates)
    except Exception as error:
        logger.exception("%s could not be built", build.job.silver_job)
        error_summary = f"{type(error).__name__}: {error}".splitlines()[0]
        return [batch | {"error": error_summary} for batch in batches]
    return [batch | {"build_run_id": uuid4().hex} for batch in batches]


def make_build_launcher(target: Namespace, builds: Sequence[BuildSpec]) -> Launcher:
    """Create a launcher that runs builds in this Spark application instead of through a scheduler.

    Each built batch gets a new run ID, which is stored in ``build_runs`` and returned to the gate.
    A failed build does not block the others: the gate reports its batches and retries them on the next run.
    """

    def run_builds(launches: DataFrame) -> DataFrame:
        job_dates = _collect_dates_by_job(launches, builds)
        if unmatched_launch := launches.filter(
            ~F.col("silver_job").isin(*job_dates)
        ).first():
            raise KeyError(f"There is no build for {unmatched_launch.silver_job}")
        results = [
            row
            for build in builds
            for row in _try_build(target, build, job_dates[build.job.silver_job])
        ]
        runs = create_literal_df(
            target.spark, results, f"{BUILD_RUNS.ddl}, error string"
        )
        target.table(BUILD_RUNS).upsert(
            runs.filter("error IS NULL").drop("error"), BATCH_KEY
        )
        return runs.withColumnRenamed("build_run_id", "trigger_run_id")

    return run_builds
