"""Long-running gates triggered by completion events.

They consume the call log and write only to other tables, so they never trigger themselves. Each
is a single streaming query, so its gate runs are sequential and never overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchgate.clock import GateClock
from batchgate.operators.bursts import MIN_INTERVAL_SECONDS, QUIET_SECONDS
from batchgate.plans.gatekeeper import GateRun, Launcher, run_gate
from batchgate.schemas import COMPLETION_LEDGER
from batchgate.storage.namespace import Namespace
from batchgate.streaming.ledger import upsert_calls, stream_ledger
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

POLL_SECONDS = 10


@dataclass(frozen=True)
class GateContext:
    """Inputs and callbacks for each gate run. ``report`` is called after the run's launches."""

    ops: Namespace
    manifest: DataFrame
    id_maps: DataFrame | None = None
    launch: Launcher | None = None
    read_clock: Callable[[], GateClock] = GateClock.now
    report: Callable[[GateRun], object] = GateRun.log_failures

    def run(self, ledger: DataFrame, clock: GateClock) -> None:
        self.report(
            run_gate(
                self.ops,
                ledger,
                self.manifest,
                clock,
                id_maps=self.id_maps,
                launch=self.launch,
            )
        )


def stream_gate(
    gate: GateContext,
    log: DataFrame,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert calls into the ledger and run the gate after every micro-batch."""
    return stream_ledger(
        gate.ops,
        log,
        after_batch=lambda ledger: gate.run(ledger, gate.read_clock()),
        interval_seconds=interval_seconds,
    )


@dataclass
class Debouncer:
    """Delays a run until ``quiet`` after the last change and ``min_interval`` after the last run."""

    quiet: timedelta = timedelta(seconds=QUIET_SECONDS)
    min_interval: timedelta = timedelta(seconds=MIN_INTERVAL_SECONDS)
    changed_at: datetime | None = None
    ran_at: datetime | None = None

    def is_due(self, now: datetime) -> bool:
        if self.changed_at is None or now - self.changed_at < self.quiet:
            return False
        return self.ran_at is None or now - self.ran_at >= self.min_interval

    def ran(self, now: datetime) -> None:
        self.changed_at, self.ran_at = None, now


def start_debounced_gate(
    gate: GateContext,
    log: DataFrame,
    *,
    debounce: Debouncer | None = None,
    poll_seconds: float = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert calls into the ledger as they arrive and run the gate after a quiet period.

    Direct writes to the ledger by other jobs also count as changes.
    A quiet period must expire even when no calls arrive, so an empty heartbeat source triggers a
    micro-batch on every poll. Startup counts as a change, so calls upserted just before a shutdown
    still get a gate run. Debouncing always uses wall-clock time, regardless of the gate's clock.
    """
    debounce = debounce or Debouncer()
    debounce.changed_at = datetime.now(UTC)
    ledger = gate.ops.table(COMPLETION_LEDGER)
    last_write = ledger.last_write()

    def process_batch(calls: DataFrame, _: int) -> None:
        nonlocal last_write
        has_upserted = not calls.isEmpty() and upsert_calls(gate.ops, calls)
        if has_upserted or ledger.last_write() != last_write:
            last_write, debounce.changed_at = ledger.last_write(), datetime.now(UTC)
        if debounce.is_due(now := datetime.now(UTC)):
            gate.run(ledger.read(), gate.read_clock())
            debounce.ran(now)

    rate_reader = gate.ops.spark.readStream.format("rate-micro-batch")
    heartbeat = (
        rate_reader.load(rowsPerBatch=1, numPartitions=1).filter("value < 0").select()
    )
    log_with_heartbeat = log.unionByName(heartbeat, allowMissingColumns=True)
    return start_stream(
        log_with_heartbeat,
        process_batch,
        gate.ops.checkpoint("debounced_gate"),
        poll_seconds,
    )
