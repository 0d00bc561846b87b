"""Determine which batches have all their required upstream loads.

A requirement is met on a date if any ledger row for that bronze job and date has the status
``success``, even if the job's other tables failed. The ledger is aggregated to each job's successful
dates before joining the manifest, so jobs with many tables do not skew the join. Per-batch rows are
only generated after the last shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import batch_deadline
from batchgate.operators.day_sets import has_date_sql, pack_dates, unpack_dates
from batchgate.operators.manifest import (
    join_dependents,
    get_gated_jobs,
    explode_requirements,
)
from batchgate.operators.skew import skew_join, ensure_parallelism
from batchgate.schemas import BATCH_KEY, SUCCESS


def is_success() -> Column:
    """Return a predicate matching rows whose status is exactly ``success``."""
    return F.expr(f"status = '{SUCCESS}'")


def filter_lookback(df: DataFrame, since: date) -> DataFrame:
    """Filter to batch dates on or after ``since``. On a stored ledger this prunes partitions."""
    return df.filter(f"batch_date >= DATE '{since}'")


def get_candidate_dates(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct batch dates. Dates with no reports are never evaluated."""
    return ledger.select("batch_date").distinct()


def build_batch_grid(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one row per gated job and ledger date, with its ``deadline``.

    The dates are collected into one array, bounded by the number of calendar days, and exploded
    locally for each job.
    """
    batch_dates = ledger.agg(F.collect_set("batch_date")).scalar()
    return (
        ensure_parallelism(get_gated_jobs(manifest), "silver_job")
        .withColumn("batch_date", F.explode(batch_dates))
        .withColumn("deadline", batch_deadline())
    )


def _pack_success_dates(ledger: DataFrame) -> DataFrame:
    return pack_dates(ledger.filter(is_success()), ["job_name"], met=True)


def intersect_upstream_dates(
    upstreams: DataFrame, manifest: DataFrame, *bitmask_cols: str
) -> DataFrame:
    """Intersect the date bitmasks of all bronze jobs required by each silver job.

    The other columns of ``upstreams``, such as ``period``, are kept as grouping keys.
    """
    keys = ["silver_job", *upstreams.drop("job_name", *bitmask_cols).columns]
    return (
        join_dependents(upstreams, manifest)
        .groupBy(*keys, "required_jobs")
        .agg(
            F.count("*").alias("jobs"),
            *[F.bit_and(name).alias(name) for name in bitmask_cols],
        )
        .filter("jobs = required_jobs")
        .select(*keys, *bitmask_cols)
    )


def get_complete_periods(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the bitmask of ``complete`` dates for each silver job and period."""
    return intersect_upstream_dates(
        _pack_success_dates(ledger), manifest, "met"
    ).withColumnRenamed("met", "complete")


def get_complete_batches(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the batches whose requirements are all met."""
    return unpack_dates(get_complete_periods(ledger, manifest), "complete").select(
        *BATCH_KEY
    )


def build_job_periods(
    ledger: DataFrame, manifest: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Build one row per gated job and period with a batch date in ``dates`` (default: the ledger).

    ``known`` is the bitmask of those dates, and ``complete`` marks dates with all requirements met.
    ``inputs`` lists the job's requirements by name, each with a bitmask of the dates on which it is
    ``met``, so its size is bounded by the job's manifest entry.
    """
    periods = pack_dates(ledger if dates is None else dates, [], known=True)
    period_array = periods.selectExpr("collect_list(struct(period, known))").scalar()
    requirements = ensure_parallelism(
        explode_requirements(manifest), "silver_job"
    ).select("*", F.inline(period_array))
    return (
        skew_join(
            requirements,
            _pack_success_dates(ledger),
            ["job_name", "period"],
            "left",
            spread_by=["silver_job"],
        )
        .fillna({"met": 0})
        .groupBy("silver_job", "bundle", "entry_no", "sla_seconds", "period", "known")
        .agg(
            F.expr("bit_and(met) AS complete"),
            F.expr("sort_array(collect_list(struct(job_name, met))) AS inputs"),
        )
    )


def filter_input_names(met: bool) -> Column:
    """Return the sorted job names in ``inputs`` that are met (or unmet) on the row's batch date."""
    return F.expr(
        f"filter(inputs, input -> {has_date_sql('input.met')} = {met}).job_name"
    )


def explode_batches(periods: DataFrame, bitmask_sql: str) -> DataFrame:
    """Explode ``build_job_periods`` rows to one batch per bitmask date, with ``missing`` and ``deadline``."""
    batch_cols = {
        "missing": filter_input_names(met=False),
        "deadline": batch_deadline(),
    }
    return unpack_dates(periods, bitmask_sql).withColumns(batch_cols)


def compute_readiness(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each batch's readiness, requirement counts, and lists of met and missing requirements."""
    return (
        explode_batches(build_job_periods(ledger, manifest), "known")
        .withColumn("met", filter_input_names(met=True))
        .selectExpr(
            *BATCH_KEY,
            "bigint(size(inputs)) AS required_jobs",
            "bigint(size(met)) AS met_jobs",
            f"{has_date_sql('complete')} AS is_ready",
            "met",
            "missing",
        )
    )
