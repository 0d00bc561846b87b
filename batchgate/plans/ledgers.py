"""Create the ledger tables and record load completions."""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.clock import parse_batch_date
from batchgate.functions.dates import is_in_dates, utc_date
from batchgate.operators.calls import get_latest_and_rejected_calls
from batchgate.operators.keyed import (
    collect_distinct_dates,
    get_latest_records,
    split_possible_duplicates,
)
from batchgate.schemas import (
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    FAILED,
    LOAD_KEY,
    SUCCESS,
    TRIGGER_LEDGER,
    TableSpec,
)
from batchgate.sources.literals import create_literal_df
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen_and_measured
from batchgate.storage.table import StoredTable

logger = logging.getLogger(__name__)

REJECTED_CALLS = TableSpec(
    "rejected_calls",
    {**COMPLETION_LOG.columns, "reasons": "string", "completed_on": "date"},
    partition_by="completed_on",
)

# Deduplication keeps the row that sorts highest by these columns for each load.
_REPAIR_ORDER = ["completed_at", "status", "row_count", "source_version", "run_id"]


class Ledgers(NamedTuple):
    """The two ledger tables, kept separate so that recording a launch never looks like an input change."""

    completions: StoredTable
    triggers: StoredTable


def create_ledgers(ops: Namespace) -> Ledgers:
    """Create both ledgers if they do not exist. This is idempotent."""
    return Ledgers(ops.table(COMPLETION_LEDGER), ops.table(TRIGGER_LEDGER))


def quarantine_calls(ops: Namespace, rejected: DataFrame) -> None:
    """Store invalid calls with their rejection ``reasons``, deduplicated by ``call_id``."""
    ops.table(REJECTED_CALLS).append_new(
        rejected.withColumn("completed_on", utc_date("completed_at")), ["call_id"]
    )


@contextmanager
def accepted_calls(
    ops: Namespace, log: DataFrame
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Read the log once, quarantine invalid calls, and yield each load's latest call and their partitions."""
    is_accepted = F.col("reasons") == ""
    validated = get_latest_and_rejected_calls(log).withColumns(
        {
            "date_text": F.col("batch_date"),
            "batch_date": F.when(is_accepted, F.col("batch_date").try_cast("date")),
        }
    )
    partitions = F.collect_set(
        ops.table(COMPLETION_LEDGER).partitioning.number_of_key()
    )
    with frozen_and_measured(
        validated, invalid=F.count_if(~is_accepted), partitions=partitions
    ) as (calls, metrics):
        if metrics["invalid"]:
            quarantine_calls(
                ops,
                calls.filter(~is_accepted).withColumn("batch_date", F.col("date_text")),
            )
            logger.warning(
                "%d invalid calls were set aside in %s",
                metrics["invalid"],
                ops.qualified(REJECTED_CALLS.name),
            )
        yield calls.filter(is_accepted).drop("reasons", "date_text"), metrics[
            "partitions"
        ] or []


def record_completions(ops: Namespace, log: DataFrame) -> None:
    """Upsert a log of calls into the completion ledger, quarantining invalid ones.

    Each load's latest call replaces all of its existing rows, even newer or successful ones, and its
    nulls overwrite existing values. Only buckets containing a replaced row are rewritten. Concurrent
    writers are serialized, so prefer reporting to an ``Inbox`` when there are many.
    """
    with accepted_calls(ops, log) as (latest_calls, partitions):
        ops.table(COMPLETION_LEDGER).upsert(
            latest_calls, LOAD_KEY, partitions=partitions
        )


def deduplicate_ledger(ops: Namespace) -> None:
    """Keep the latest row per load, rewriting only the dates that have duplicates."""
    ledger = ops.table(COMPLETION_LEDGER)
    with ledger.exclusive():
        unique_rows, possible_duplicates = split_possible_duplicates(
            ledger.read(), LOAD_KEY
        )
        if dates := collect_distinct_dates(possible_duplicates):
            deduplicated = unique_rows.unionByName(
                get_latest_records(possible_duplicates, LOAD_KEY, _REPAIR_ORDER)
            )
            ledger.rewrite(deduplicated.filter(is_in_dates(dates)), dates)


def completion_call(
    spark: SparkSession,
    *,
    job_name: str,
    table_name: str,
    batch_date: str,
    status: str,
    row_count: int | None = None,
    source_version: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build a one-row completion call with the current timestamp, for ``record_completions`` or an inbox."""
    call = {
        # Epoch seconds followed by random bits: IDs increase over time without coordination between jobs.
        "call_id": int(time.time()) << 30 | secrets.randbits(30),
        "batch_date": parse_batch_date(batch_date),
        "job_name": job_name,
        "table_name": table_name,
        "status": status,
        "row_count": row_count,
        "source_version": source_version,
        "run_id": run_id,
        "completed_at": datetime.now(UTC),
    }
    return create_literal_df(spark, [call], COMPLETION_LOG.ddl)


def run_audited_load(
    spark: SparkSession,
    load_fn: Callable[[], int],
    report: Callable[[DataFrame], object],
    *,
    job_name: str,
    table_name: str,
    batch_date: str,
    run_id: str | None = None,
) -> int:
    """Run a load that returns its row count, and pass the outcome to ``report`` as a completion call.

    If the load raises, the failure is reported without a row count and the exception is re-raised.
    """
    parse_batch_date(batch_date)
    build_call = partial(
        completion_call,
        spark,
        job_name=job_name,
        table_name=table_name,
        batch_date=batch_date,
        run_id=run_id,
    )
    try:
        row_count = load_fn()
    except Exception:
        report(build_call(status=FAILED))
        raise
    report(build_call(status=SUCCESS, row_count=row_count))
    return row_count
