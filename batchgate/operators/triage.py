"""Diagnose missing upstream loads and prioritize reruns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.dates import is_in_dates
from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.arrivals import get_upstream_arrivals
from batchgate.operators.gate import get_blocked_batches
from batchgate.operators.manifest import get_required_upstreams
from batchgate.operators.readiness import filter_lookback
from batchgate.operators.skew import skew_join
from batchgate.schemas import SUCCESS, UPSTREAM_KEY
from batchgate.sources.literals import create_literal_df
from batchgate.storage.scratch import frozen

DEFAULT_RERUNS = 10
_PLAN_COLUMNS = (
    "round_no int, job_name string, batch_date date, released bigint, needed_by bigint"
)


def find_blocking_upstreams(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame, since: date
) -> DataFrame:
    """Find missing loads that block pending batches, with the cause, batch counts and earliest deadline."""
    blockers = (
        get_blocked_batches(ledger, triggers, manifest, since)
        .withColumn("is_sole", F.size("missing") == 1)
        .withColumn("job_name", F.explode("missing"))
        .groupBy(*UPSTREAM_KEY)
        .agg(
            F.count("*").alias("blocked_jobs"),
            F.count_if("is_sole").alias("sole_blocker_of"),
            F.min("deadline").alias("earliest_deadline"),
        )
    )
    reported_loads = (
        filter_lookback(ledger, since)
        .selectExpr(*UPSTREAM_KEY, "true AS reported")
        .distinct()
    )
    return blockers.join(reported_loads, UPSTREAM_KEY, "left").selectExpr(
        *UPSTREAM_KEY,
        "if(reported, 'unsuccessful', 'absent') AS cause",
        "blocked_jobs",
        "sole_blocker_of",
        "earliest_deadline",
    )


def find_near_matches(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find requirements that are unmet only because of case or surrounding spaces in a job name or status.

    These loads need no rerun. Each row includes one sample report, and ``to_correct`` says whether to fix
    the ``report``, the ``manifest`` or ``both``. The trimmed, lowercase name is treated as canonical.
    """
    normalized_name = F.lower(F.trim("job_name")).alias("spelling")
    reports = (
        ledger.filter(F.lower(F.trim("status")) == SUCCESS)
        .select("*", normalized_name)
        .groupBy(*prepend_hash_key("spelling", "batch_date"))
        .agg(F.min(F.struct("job_name", "status")).alias("report"))
        .select("spelling", "batch_date", "report")
    )
    required_upstreams = get_required_upstreams(manifest).select("*", normalized_name)
    manifest_error_sql = "report.job_name = spelling AND job_name <> spelling"
    return (
        skew_join(required_upstreams, reports, ["spelling"], spread_by=["job_name"])
        .filter(f"report.job_name <> job_name OR report.status <> '{SUCCESS}'")
        .join(get_upstream_arrivals(ledger), UPSTREAM_KEY, "left_anti")
        .selectExpr(
            *UPSTREAM_KEY,
            "report.job_name AS reported_name",
            "report.status AS reported_status",
            "dependents",
            f"CASE WHEN NOT ({manifest_error_sql}) THEN 'report'"
            f" WHEN report.status = '{SUCCESS}' THEN 'manifest' ELSE 'both' END AS to_correct",
        )
    )


def plan_reruns(
    ledger: DataFrame,
    triggers: DataFrame,
    manifest: DataFrame,
    clock: GateClock,
    max_reruns: int = DEFAULT_RERUNS,
) -> DataFrame:
    """Greedily select the reruns that unblock the most pending batches dated up to today.

    Each round selects the load that is the sole remaining blocker of the most batches (``released``).
    Ties are broken by highest ``needed_by``, then earliest date, then job name. Batches with the same
    missing loads are materialized once with a count. Each round runs one aggregation over those
    groups and collects one row.
    """
    ledger = ledger.filter(F.col("batch_date") <= clock.today)
    blocked = get_blocked_batches(ledger, triggers, manifest, clock.since)
    plan_rows: list[dict[str, object]] = []
    with frozen(
        blocked.groupBy("batch_date", "missing").agg(F.count("*").alias("batches"))
    ) as blocked_groups:
        selected_job_exprs = []
        while len(plan_rows) < max_reruns:
            remaining = blocked_groups.withColumn(
                "missing", F.array_except("missing", F.array(*selected_job_exprs))
            )
            best = _get_rerun_candidates(remaining).first()
            if best is None:
                break
            plan_rows.append({"round_no": len(plan_rows) + 1, **best.asDict()})
            selected_job_exprs.append(
                F.when(is_in_dates([best.batch_date]), best.job_name)
            )
    return create_literal_df(ledger.sparkSession, plan_rows, _PLAN_COLUMNS)


def _get_rerun_candidates(blocked_groups: DataFrame) -> DataFrame:
    return (
        blocked_groups.selectExpr("*", "if(size(missing) = 1, batches, 0) AS released")
        .selectExpr("explode(missing) AS job_name", "batch_date", "batches", "released")
        .groupBy(*UPSTREAM_KEY)
        .agg(F.expr("sum(released) AS released"), F.expr("sum(batches) AS needed_by"))
        .orderBy(F.desc("released"), F.desc("needed_by"), "batch_date", "job_name")
    )
