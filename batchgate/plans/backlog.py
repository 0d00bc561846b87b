"""Backfill and catch-up jobs that launch batches missed by the regular gate runs.

Both jobs handle ``id_maps`` and ``launch`` like ``run_gate``: a rejected bundle does not block the others.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.dates import SECONDS_PER_DAY, seconds_between
from batchgate.operators.first_ready import find_first_ready_runs
from batchgate.operators.gate import exclude_triggered, get_ready_batches
from batchgate.plans.gatekeeper import (
    LAUNCH,
    MANIFEST_ORDER,
    GateRun,
    Launcher,
    execute_actions,
)
from batchgate.plans.ledgers import create_ledgers, record_completions
from batchgate.schemas import BATCH_KEY, TRIGGER_LEDGER, TableSpec
from batchgate.sources.literals import create_literal_df
from batchgate.storage.namespace import Namespace

CATCH_UP_PROGRESS = TableSpec("catch_up_progress", {"done_through": "timestamp"})


def _build_launch_actions(ready_batches: DataFrame, manifest: DataFrame) -> DataFrame:
    joined = ready_batches.select(*BATCH_KEY, "ready_at").join(manifest, "silver_job")
    return joined.selectExpr(
        *MANIFEST_ORDER,
        "CAST(array() AS array<string>) AS missing",
        f"'{LAUNCH}' AS action",
        "ready_at AS run_at",
    )


def backfill(
    ops: Namespace,
    ledger: DataFrame,
    manifest: DataFrame,
    clock: GateClock,
    *,
    id_maps: DataFrame | None = None,
    launch: Launcher | None = None,
) -> GateRun:
    """Launch and record every complete batch that has not been launched yet, regardless of date."""
    triggers = ops.table(TRIGGER_LEDGER)
    with triggers.exclusive():
        ready_batches = get_ready_batches(ledger, triggers.read(), manifest).withColumn(
            "ready_at", F.lit(clock.as_of)
        )
        return execute_actions(
            ops,
            _build_launch_actions(ready_batches, manifest),
            manifest,
            clock,
            id_maps,
            launch,
        )


def catch_up(
    ops: Namespace,
    completion_log: DataFrame,
    manifest: DataFrame,
    first_run: GateClock,
    runs: int,
    *,
    id_maps: DataFrame | None = None,
    launch: Launcher | None = None,
) -> GateRun | None:
    """Update both ledgers as if the completion log had been merged and the gate run daily for ``runs`` days.

    The ledgers are written once, not once per day. Progress is checkpointed before the log is merged,
    so a retry never re-evaluates earlier runs against a ledger that already contains later completions.
    Returns None if no runs remain, so a rejected bundle must be retried with ``backfill``.
    """
    if runs < 1:
        raise ValueError(f"A catch-up needs at least one run, not {runs}")
    completions, triggers = create_ledgers(ops)
    progress = ops.table(CATCH_UP_PROGRESS)
    last_run = first_run.later(timedelta(days=runs - 1))
    result = None
    with triggers.exclusive():
        elapsed_expr = seconds_between(F.lit(first_run.as_of), F.max("done_through"))
        elapsed_seconds = progress.read().agg(elapsed_expr).collect()[0][0]
        runs_done = (
            0
            if elapsed_seconds is None
            else max(elapsed_seconds // SECONDS_PER_DAY + 1, 0)
        )
        if runs_done < runs:
            next_run = first_run.later(timedelta(days=runs_done))
            ready_batches = find_first_ready_runs(
                completions.read(), completion_log, manifest, next_run, runs - runs_done
            )
            launches = _build_launch_actions(
                exclude_triggered(ready_batches, triggers.read()), manifest
            )
            result = execute_actions(ops, launches, manifest, last_run, id_maps, launch)
            progress.append(
                create_literal_df(
                    ops.spark, [{"done_through": last_run.as_of}], progress.spec.ddl
                )
            )
    record_completions(
        ops, completion_log.filter(F.col("completed_at") <= last_run.as_of)
    )
    return result
