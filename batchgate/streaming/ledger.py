"""Maintain the completion ledger from calls submitted by concurrent jobs.

Writes to a Parquet table must be serialized. Bronze jobs therefore append their calls to a
non-blocking inbox, and a single stream upserts them into the ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batchgate.operators.calls import get_latest_calls
from batchgate.operators.keyed import split_by_key_filter
from batchgate.operators.skew import is_broadcastable
from batchgate.plans.ledgers import accepted_calls
from batchgate.schemas import COMPLETION_LEDGER, COMPLETION_LOG, LOAD_KEY, TableSpec
from batchgate.sources.exports import stream_files
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

# Calls already merged into the ledger, which does not store the call ids needed to break ties.
MERGED_CALLS = TableSpec(
    "folded_calls",
    {"call_id": "bigint", **COMPLETION_LEDGER.columns},
    partition_by="batch_date",
)


@dataclass(frozen=True)
class Inbox:
    """An append-only log of calls that supports concurrent writers."""

    path: str

    @classmethod
    def of(cls, ops: Namespace) -> Inbox:
        """Return the inbox stored alongside the namespace's tables."""
        return cls(f"{ops.location}/inbox")

    def submit(self, calls: DataFrame) -> None:
        """Write calls to a unique directory so that concurrent writers never share a commit."""
        calls.to(StructType.fromDDL(COMPLETION_LOG.ddl)).write.parquet(
            f"{self.path}/{uuid4().hex}"
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        return stream_files(spark, f"{self.path}/*", COMPLETION_LOG, files_per_batch)


def _get_latest_calls(
    calls: DataFrame, existing_calls: DataFrame, stack: ExitStack
) -> DataFrame:
    """Return the latest call across both inputs for each load in ``calls``, which has one row per load."""
    if is_broadcastable(calls):
        conflicts = existing_calls.join(calls, LOAD_KEY, "left_semi")
        return stack.enter_context(
            frozen(get_latest_calls(conflicts.unionByName(calls)))
        )
    candidates, _ = split_by_key_filter(existing_calls, calls, LOAD_KEY)
    conflicts = stack.enter_context(
        frozen(candidates.join(calls, LOAD_KEY, "left_semi"))
    )
    if conflicts.isEmpty():
        return calls
    possible_updates, inserts = split_by_key_filter(calls, conflicts, LOAD_KEY)
    return stack.enter_context(
        frozen(
            get_latest_calls(conflicts.unionByName(possible_updates)).unionByName(
                inserts
            )
        )
    )


def upsert_calls(ops: Namespace, log: DataFrame) -> bool:
    """Upsert valid calls into the ledger and quarantine the rest. Return False if none were valid.

    Each call is compared with the existing calls for its load, so a late or duplicate call never
    overwrites a newer one. Only the affected date partitions are read and written.
    """
    ledger = ops.table(COMPLETION_LEDGER)
    merged_calls = ops.table(MERGED_CALLS)
    with accepted_calls(ops, log) as (
        latest_calls,
        partitions,
    ), ledger.exclusive(), ExitStack() as stack:
        if not partitions:
            return False
        if dates := merged_calls.dates() & ledger.partitioning.dates(partitions):
            latest_calls = _get_latest_calls(
                latest_calls, merged_calls.read(dates), stack
            )
        merged_calls.append(latest_calls)
        ledger.upsert(latest_calls, LOAD_KEY, partitions=partitions)
    return True


def stream_ledger(
    ops: Namespace,
    log: DataFrame,
    *,
    after_batch: Callable[[DataFrame], object] | None = None,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert a stream of calls into the ledger.

    ``after_batch`` receives the ledger between writes, so it never sees a partial write.
    """

    def process_batch(calls: DataFrame, _: int) -> None:
        upsert_calls(ops, calls)
        if after_batch is not None:
            after_batch(ops.table(COMPLETION_LEDGER).read())

    return start_stream(log, process_batch, ops.checkpoint("ledger"), interval_seconds)
