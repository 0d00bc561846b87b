"""One-week forecasts, trained on the dates before the forecast start.

Each result includes actuals where the ledger has them, so a forecast with a past start date doubles
as a backtest. The models are per-key aggregates over at most one value per date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.functions.dates import (
    utc_midnight_plus_seconds,
    batch_deadline,
    floor_div,
    seconds_between,
)
from batchgate.operators.arrivals import get_upstream_arrivals
from batchgate.operators.load_health import aggregate_daily_successes
from batchgate.operators.manifest import explode_requirements
from batchgate.operators.skew import skew_join, ensure_parallelism
from batchgate.schemas import BATCH_KEY, TABLE_KEY
from batchgate.storage.scratch import materialize

HORIZON_DAYS = 7
MIN_TRAINING_DATES = 14

# Row counts above or below a table's median by this factor are outliers, excluded from training.
OUTLIER_FACTOR = 3
# Ridge penalty on a table's daily growth, in squared days, so its effect fades with more history.
GROWTH_SHRINKAGE = 300

ARRIVAL_COVERAGE = 0.9
MAX_SPREAD_MULTIPLIER = 1_000

# Prior miss rate for an input without history, and the prior's weight as a number of dates.
PRIOR_MISS_RATE = 0.05
PRIOR_DATES = 4.0
# Weight, as a number of dates, of an input's overall miss rate when estimating a weekday's rate.
WEEKDAY_PRIOR_DATES = 6.0


def _forecast_dates(start: date) -> Column:
    return F.sequence(F.lit(start), F.lit(start + timedelta(days=HORIZON_DAYS - 1)))


def _filter_through_horizon(ledger: DataFrame, start: date) -> DataFrame:
    return ledger.filter(F.col("batch_date") < start + timedelta(days=HORIZON_DAYS))


def forecast_volume(ledger: DataFrame, start: date) -> DataFrame:
    """Forecast each table's daily row count from ``start``.

    The log row count is fitted per table by least squares, with one intercept per weekday plus a
    linear trend. A weekday without any usable count falls back to the table's median.
    """
    day_offset = F.datediff("batch_date", F.lit(start))
    observations = (
        aggregate_daily_successes(_filter_through_horizon(ledger, start), "row_count")
        .withColumn("x", day_offset)
        .withColumn("size", F.expr("if(x < 0, log1p(greatest(row_count, 0)), NULL)"))
        .withColumn(
            "usual", F.percentile("size", 0.5).over(Window.partitionBy(*TABLE_KEY))
        )
        .withColumn(
            "y", F.expr(f"if(abs(size - usual) < ln({OUTLIER_FACTOR}), size, NULL)")
        )
    )
    weekday_stats = observations.groupBy(
        *TABLE_KEY, F.weekday("batch_date").alias("weekday")
    ).agg(
        F.count("size").alias("dates"),
        F.max("usual").alias("usual"),
        *[
            F.expr(f"regr_{name}(y, x) AS {name}")
            for name in ("avgx", "avgy", "sxx", "sxy")
        ],
        F.expr("max(if(x >= 0, row_count, NULL)) AS actual"),
    )
    return (
        weekday_stats.groupBy(*TABLE_KEY)
        .agg(
            F.sum("dates").alias("dates"),
            F.max("usual").alias("usual"),
            F.expr(f"sum(sxy) / (sum(sxx) + {GROWTH_SHRINKAGE}) AS growth"),
            F.expr(
                "map_from_entries(collect_list((weekday, struct(avgx, avgy, actual)))) AS week"
            ),
        )
        .filter(F.col("dates") >= MIN_TRAINING_DATES)
        .withColumn("batch_date", F.explode(_forecast_dates(start)))
        .withColumns({"x": day_offset, "day": F.expr("week[weekday(batch_date)]")})
        .selectExpr(
            *TABLE_KEY,
            "batch_date",
            "day.actual AS actual_rows",
            "greatest(expm1(coalesce(day.avgy + growth * (x - day.avgx), usual)), 0D) AS forecast_rows",
        )
    )


def _median_sql(sorted_array: str) -> str:
    return f"(get({sorted_array}, (size({sorted_array}) - 1) >> 1) + get({sorted_array}, size({sorted_array}) >> 1)) / 2"


def forecast_arrivals(ledger: DataFrame, start: date) -> DataFrame:
    """Forecast each job's arrival, in minutes after 00:00 UTC of the business date, with an upper bound.

    The estimate is the median of the job's arrivals on that weekday together with its overall median,
    which dampens a single late day. The upper bound adds a multiple of the job's own spread. All jobs
    share the multiplier: the smallest that reaches ``ARRIVAL_COVERAGE`` on leave-one-out residuals.
    """
    arrival_minutes = floor_div(
        seconds_between(utc_midnight_plus_seconds("batch_date"), "arrived_at"), 60
    )
    job_window = Window.partitionBy("job_name")
    weekday_stats = materialize(
        get_upstream_arrivals(_filter_through_horizon(ledger, start))
        .withColumn("minutes", arrival_minutes)
        .withColumn(
            "past", F.when(F.col("batch_date") < start, F.col("minutes").cast("double"))
        )
        .withColumn("usual", F.percentile("past", 0.5).over(job_window))
        .withColumn(
            "spread", F.expr("percentile(abs(past - usual), 0.5)").over(job_window) + 1
        )
        .groupBy(
            "job_name", "usual", "spread", F.weekday("batch_date").alias("weekday")
        )
        .agg(
            F.collect_list("past").alias("pasts"),
            F.expr("max(if(past IS NULL, minutes, NULL)) AS actual"),
        )
    )
    residuals = (
        weekday_stats.selectExpr("*", "posexplode(pasts) AS (place, past)")
        .withColumn("votes", F.expr("filter(pasts, (_, other) -> other <> place)"))
        .withColumn("votes", F.expr("sort_array(array_append(votes, usual))"))
        .selectExpr(f"(past - {_median_sql('votes')}) / spread AS error")
    )
    # Rounding up to hundredths keeps cardinality low, so an exact, deterministic percentile is cheap.
    rounded_residual = F.expr(
        f"ceil(least(greatest(error, 0), {MAX_SPREAD_MULTIPLIER}) * 100) / 100"
    )
    spread_multiplier = residuals.agg(
        F.percentile(rounded_residual, ARRIVAL_COVERAGE)
    ).scalar()
    return (
        weekday_stats.groupBy("job_name", "usual", "spread")
        .agg(
            F.expr("sum(size(pasts)) AS dates"),
            F.expr(
                "map_from_entries(collect_list((weekday, struct(pasts, actual)))) AS week"
            ),
        )
        .filter(F.col("dates") >= MIN_TRAINING_DATES)
        .withColumn("batch_date", F.explode(_forecast_dates(start)))
        .withColumns(
            {"day": F.expr("week[weekday(batch_date)]"), "width": spread_multiplier}
        )
        .withColumn(
            "votes",
            F.expr("sort_array(array_append(coalesce(day.pasts, array()), usual))"),
        )
        .selectExpr(
            "job_name",
            "batch_date",
            "day.actual AS actual_minutes",
            f"{_median_sql('votes')} AS expected_minutes",
            f"{_median_sql('votes')} + width * spread AS upper_minutes",
        )
    )


def sla_miss_risk(ledger: DataFrame, manifest: DataFrame, start: date) -> DataFrame:
    """Estimate the probability that each job misses its deadline on the ledger's dates from ``start``.

    Each input's probability of missing the job's deadline is its historical miss rate on that weekday,
    shrunk towards its overall rate. The job meets its deadline only if every input does.
    """
    batch_date = F.col("batch_date")
    ledger = _filter_through_horizon(ledger, start)
    ledger_dates = ledger.agg(F.collect_set("batch_date")).scalar()
    requirements = ensure_parallelism(
        explode_requirements(manifest).filter("sla_seconds IS NOT NULL"), "silver_job"
    )
    outcomes = skew_join(
        requirements.withColumn("batch_date", F.explode(ledger_dates)),
        get_upstream_arrivals(ledger),
        ["job_name", "batch_date"],
        "left",
        spread_by=["silver_job"],
    ).select(
        *BATCH_KEY,
        "job_name",
        F.weekday(batch_date).alias("weekday"),
        (~(F.col("arrived_at") <= batch_deadline()).eqNullSafe(True)).alias("is_late"),
    )

    was_late = F.when(batch_date < start, F.col("is_late").cast("int"))

    def estimate_miss_rate(prior: Column, prior_weight: float, *keys: str) -> Column:
        window = Window.partitionBy("silver_job", "job_name", *keys)
        misses = F.coalesce(F.sum(was_late).over(window), F.lit(0))
        return (misses + prior * prior_weight) / (
            F.count(was_late).over(window) + prior_weight
        )

    overall_rate = estimate_miss_rate(F.lit(PRIOR_MISS_RATE), PRIOR_DATES)
    return (
        outcomes.withColumn(
            "rate", estimate_miss_rate(overall_rate, WEEKDAY_PRIOR_DATES, "weekday")
        )
        .filter(batch_date >= start)
        .groupBy(*BATCH_KEY)
        .agg(
            F.bool_or("is_late").alias("missed"),
            F.expr("-expm1(sum(log1p(-rate))) AS risk"),
        )
    )
