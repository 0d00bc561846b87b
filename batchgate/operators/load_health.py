"""Health metrics for bronze jobs, computed from the completion ledger.

Rows are aggregated to one per table and date before any window function runs, so window size is
bounded by the number of calendar days regardless of duplicate keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchgate.functions.tuning import prepend_hash_key, prevent_inlining
from batchgate.operators.day_sets import (
    first_date,
    drop_earlier_dates_sql,
    pack_dates,
    unpack_dates,
)
from batchgate.operators.manifest import get_required_upstreams
from batchgate.operators.readiness import is_success
from batchgate.schemas import FAILED, LOAD_KEY, TABLE_KEY

BASELINE_DAYS = 14
BASELINE_MIN_COUNTS = 7
ANOMALY_FACTOR = 3
MIN_STREAK_DATES = 2
# Sketches with 2 ** 14 buckets have a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14


def _table_history_window() -> WindowSpec:
    return Window.partitionBy(*prepend_hash_key(*TABLE_KEY)).orderBy(
        F.unix_date("batch_date")
    )


def aggregate_daily_successes(ledger: DataFrame, measure: str) -> DataFrame:
    """Return the maximum non-null ``measure`` among successful rows for each table and date."""
    successes = ledger.filter(is_success() & F.col(measure).isNotNull())
    return successes.groupBy(*LOAD_KEY).agg(F.max(measure).alias(measure))


def table_freshness(ledger: DataFrame, today: date) -> DataFrame:
    """Return each table's latest successful date as of today and the number of dates reported since."""
    success = F.when(is_success(), F.struct("batch_date", "completed_at"))
    return (
        ledger.filter(F.col("batch_date") <= today)
        .groupBy(*prepend_hash_key(*TABLE_KEY))
        .agg(F.collect_set("batch_date").alias("dates"), F.max(success).alias("last"))
        .withColumn(
            "days_behind", F.datediff(F.lit(today), "last.batch_date").cast("bigint")
        )
        .selectExpr(
            *TABLE_KEY,
            "array_max(dates) AS last_reported_date",
            "last.batch_date AS last_success_date",
            "last.completed_at AS last_success_at",
            "days_behind",
            "bigint(size(filter(dates, day -> last IS NULL OR day > last.batch_date)))"
            " AS unsuccessful_dates",
        )
    )


def failure_streaks(ledger: DataFrame, min_dates: int = MIN_STREAK_DATES) -> DataFrame:
    """Find each table's streaks of reported dates with no success. Unreported dates don't end a streak."""
    later_periods_window = (
        Window.partitionBy(*TABLE_KEY)
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = pack_dates(ledger, TABLE_KEY, reported=True, good=is_success())
    periods = periods.withColumn(
        "good_later", F.min(F.expr(first_date("good"))).over(later_periods_window)
    )
    next_success_date = F.coalesce(
        F.expr(first_date(drop_earlier_dates_sql("good"))), "good_later"
    )
    return (
        unpack_dates(periods, "reported & ~good")
        .withColumn("recovered_on", next_success_date)
        .groupBy(*TABLE_KEY, "recovered_on")
        .agg(
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
            F.count("*").alias("bad_dates"),
        )
        .filter(F.col("bad_dates") >= min_dates)
        .select(*TABLE_KEY, "first_date", "last_date", "bad_dates", "recovered_on")
    )


def find_reporting_gaps(
    ledger: DataFrame, manifest: DataFrame, today: date
) -> DataFrame:
    """Find date ranges with no report from a required job, from the ledger's first date through today.

    Gaps are derived from each job's adjacent reported dates, without generating a date spine.
    """
    ledger = ledger.filter(F.col("batch_date") <= today)
    reported_dates = ledger.groupBy(*prepend_hash_key("job_name")).agg(
        F.collect_set("batch_date").alias("dates")
    )
    lower_bound = F.date_sub(ledger.agg(F.min("batch_date")).scalar(), 1)
    upper_bound = F.lit(today + timedelta(days=1))
    dates = F.sort_array(F.coalesce("dates", F.array()))
    date_pairs = F.arrays_zip(
        F.array_prepend(dates, lower_bound), F.array_append(dates, upper_bound)
    )
    return (
        get_required_upstreams(manifest)
        .join(reported_dates, "job_name", "left")
        .select("job_name", F.inline(date_pairs).alias("heard", "heard_again"))
        .selectExpr(
            "job_name",
            "date_add(heard, 1) AS gap_start",
            "date_sub(heard_again, 1) AS gap_end",
            "bigint(datediff(heard_again, heard) - 1) AS gap_days",
        )
        .filter("gap_days > 0")
    )


def find_row_count_anomalies(
    ledger: DataFrame, factor: int = ANOMALY_FACTOR
) -> DataFrame:
    """Find successful loads more than ``factor`` times smaller or larger than the table's rolling median."""
    baseline_window = _table_history_window().rangeBetween(-BASELINE_DAYS, -1)
    # Decimals keep the median and the comparisons exact for counts beyond a double's precision.
    median_sql = """(
        CAST(get(counts, int((size(counts) - 1) / 2)) AS decimal(20)) + get(counts, int(size(counts) / 2))
    ) * 0.5"""
    direction_sql = f"""CASE
        WHEN CAST(row_count AS decimal(20)) * {factor} < median THEN 'low'
        WHEN row_count > median * {factor} THEN 'high'
    END"""
    return (
        aggregate_daily_successes(ledger, "row_count")
        .withColumn("counts", F.collect_list("row_count").over(baseline_window))
        .filter(F.size("counts") >= BASELINE_MIN_COUNTS)
        .withColumn("counts", prevent_inlining(F.sort_array("counts")))
        .withColumn("median", F.expr(median_sql))
        .withColumn("direction", F.expr(direction_sql))
        .filter("median > 0 AND direction IS NOT NULL")
        .selectExpr(
            *TABLE_KEY,
            "batch_date",
            "row_count",
            "double(median) AS baseline",
            "direction",
        )
    )


def find_version_regressions(ledger: DataFrame) -> DataFrame:
    """Find successful loads whose source version is no newer than one loaded for an earlier date."""
    preceding_window = _table_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Negate the day number to break version ties in favor of the earliest date.
    version_struct = F.struct(
        "source_version", -F.unix_date("batch_date"), "batch_date"
    )
    return (
        aggregate_daily_successes(ledger, "source_version")
        .withColumn("highest", F.max(version_struct).over(preceding_window))
        .filter("source_version <= highest.source_version")
        .selectExpr(
            *TABLE_KEY,
            "batch_date",
            "source_version",
            "highest.source_version AS highest_before",
            "highest.batch_date AS highest_date",
            "if(source_version < highest.source_version, 'went_back', 'unchanged') AS finding",
        )
    )


def summarize_loads(ledger: DataFrame) -> DataFrame:
    """Aggregate load outcomes and row counts at three grains: ``date``, ``job`` and ``all``."""
    loads = ledger.groupBy(*LOAD_KEY).agg(
        F.bool_or(is_success()).alias("has_success"),
        F.bool_or(F.col("status") == FAILED).alias("has_failure"),
        F.max(F.when(is_success(), F.col("row_count"))).alias("volume"),
    )
    measures = [
        F.expr("count(*) AS loads"),
        F.expr("count_if(has_success) AS succeeded"),
        F.expr("count_if(has_failure AND NOT has_success) AS failed"),
        F.expr("count_if(NOT has_failure AND NOT has_success) AS unclear"),
        F.expr("coalesce(sum(volume), 0) AS rows_loaded"),
    ]
    subtotals = loads.groupingSets(
        [["batch_date"], ["job_name"]], "batch_date", "job_name"
    ).agg(F.expr("if(grouping(job_name) = 1, 'date', 'job') AS grain"), *measures)
    # A global aggregate returns a row even for an empty ledger; an empty grouping set would not.
    grand_total = loads.agg(F.lit("all").alias("grain"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain",
        "batch_date",
        "job_name",
        "loads",
        "succeeded",
        "failed",
        "unclear",
        "rows_loaded",
    )


def estimate_active_tables(ledger: DataFrame) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative counts of distinct tables loaded.

    The ledger is aggregated to one HyperLogLog sketch per date, so the windows only process sketches.
    """
    table_hash = F.xxhash64(*TABLE_KEY)
    daily_sketches = (
        ledger.filter(is_success())
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("success_rows"),
            F.hll_sketch_agg(table_hash, HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("day_no", F.unix_date("batch_date"))
    )
    frame_starts = {
        "tables_day": 0,
        "tables_7d": -6,
        "tables_to_date": Window.unboundedPreceding,
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                Window.orderBy("day_no").rangeBetween(start, 0)
            )
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return daily_sketches.select("batch_date", "success_rows", *estimates)
