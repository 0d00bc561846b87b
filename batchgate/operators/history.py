"""Load history from the completion log: earlier versions and their order, which the ledger does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import seconds_between
from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.calls import (
    deduplicate_calls,
    get_valid_calls,
    get_latest_calls,
)
from batchgate.operators.day_sets import has_date_sql, pack_dates, unpack_dates
from batchgate.operators.gate import with_launched_dates
from batchgate.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    with_window_measures,
)
from batchgate.operators.readiness import intersect_upstream_dates, is_success
from batchgate.schemas import BATCH_KEY, CALL_ORDER, FAILED, LOAD_KEY, SUCCESS


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each valid call is a numbered version of its load."""
    calls = deduplicate_calls(log, "status", "row_count").withColumn("one", F.lit(1))
    versions = with_window_measures(
        calls,
        LOAD_KEY,
        CALL_ORDER,
        sized_by=log,
        version_no=RunningSum("one"),
        valid_to=NextValue("completed_at"),
    )
    return versions.selectExpr(
        "call_id",
        *LOAD_KEY,
        "version_no",
        "status",
        "row_count",
        "completed_at AS valid_from",
        "valid_to",
    )


def _aggregate_stored_loads(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*LOAD_KEY).agg(
        F.bool_or(is_success()).alias("stored_success"),
        F.max("completed_at").alias("stored_at"),
    )


def build_change_feed(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return the insert or update that a merge into the ledger would apply for each load in the log."""
    incoming = (
        deduplicate_calls(log, "status")
        .groupBy(*prepend_hash_key(*LOAD_KEY))
        .agg(
            F.count("*").alias("calls"),
            F.max(F.struct(*CALL_ORDER, "status")).alias("winner"),
        )
        .select(*LOAD_KEY, "calls", "winner.*")
    )
    return incoming.join(_aggregate_stored_loads(ledger), LOAD_KEY, "left").select(
        *LOAD_KEY,
        F.expr("if(stored_at IS NULL, 'insert', 'update') AS change_type"),
        "calls",
        "call_id",
        F.col("status").alias("new_status"),
        (F.expr("stored_success IS TRUE") & ~is_success()).alias("loses_success"),
        F.expr("(stored_at > completed_at) IS TRUE AS overwrites_newer"),
    )


def find_readiness_changes(
    ledger: DataFrame, log: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Find the batches that merging the log would make complete (``gained``) or incomplete (``lost``)."""
    incoming = get_latest_calls(
        get_valid_calls(log).select(*LOAD_KEY, *CALL_ORDER, "status")
    )
    loads = (
        ledger.select(*LOAD_KEY, is_success().alias("stored"))
        .unionByName(
            incoming.select(*LOAD_KEY, is_success().alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*LOAD_KEY)
        .agg(F.bool_or("stored").alias("stored"), F.bool_or("new").alias("new"))
    )
    upstreams = pack_dates(
        loads, ["job_name"], before=F.col("stored"), after=F.coalesce("new", "stored")
    )
    periods = with_launched_dates(
        intersect_upstream_dates(upstreams, manifest, "before", "after"), triggers
    )
    return unpack_dates(periods, "before ^ after").selectExpr(
        *BATCH_KEY,
        f"if({has_date_sql('after')}, 'gained', 'lost') AS change_type",
        f"{has_date_sql('launched')} AS was_triggered",
    )


def retry_recovery(log: DataFrame) -> DataFrame:
    """Summarize incidents (consecutive failures of one load) and time to recovery per job."""
    attempts = (
        deduplicate_calls(log, "status")
        .filter(F.col("status").isin(SUCCESS, FAILED))
        .withColumn("success_at", F.when(is_success(), F.col("completed_at")))
    )
    starts_incident = ~F.col("status_before").eqNullSafe(FAILED)
    failures = (
        with_window_measures(
            attempts,
            LOAD_KEY,
            CALL_ORDER,
            sized_by=log,
            status_before=PreviousValue("status"),
            recovered_at=NextValue("success_at"),
        )
        .filter(~is_success())
        .select(
            "job_name",
            starts_incident.alias("starts_incident"),
            F.when(
                starts_incident, seconds_between("completed_at", "recovered_at")
            ).alias("took"),
        )
    )
    return failures.groupBy("job_name").agg(
        F.count_if("starts_incident").alias("incidents"),
        F.count("took").alias("recovered"),
        F.count("*").alias("failed_calls"),
        F.avg("took").alias("mean_recovery_seconds"),
        F.max("took").alias("max_recovery_seconds"),
    )
