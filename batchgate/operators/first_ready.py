"""Find when each batch first became ready, given that later calls overwrite earlier ones.

A batch is ready only when all its inputs are successful at the same time, so this cannot be derived
from the final ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.dates import MICROS_PER_DAY, floor_div
from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.calls import deduplicate_calls, get_valid_calls
from batchgate.operators.day_sets import pack_dates, unpack_dates
from batchgate.operators.manifest import join_dependents
from batchgate.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    with_window_measures,
)
from batchgate.operators.readiness import (
    intersect_upstream_dates,
    is_success,
    filter_lookback,
)
from batchgate.operators.skew import skew_join
from batchgate.schemas import BATCH_KEY, CALL_ORDER, LOAD_KEY, UPSTREAM_KEY
from batchgate.storage.scratch import materialize


def _call_order_key() -> Column:
    """Return the call ordering columns as a single sortable struct."""
    return F.struct(*CALL_ORDER)


def _get_upstream_transitions(log: DataFrame) -> DataFrame:
    """Return the calls at which an upstream job and date becomes satisfied (``step`` 1) or unsatisfied (-1)."""
    calls = deduplicate_calls(log, "status").withColumn(
        "good", is_success().cast("int")
    )
    load_transitions = (
        with_window_measures(
            calls, LOAD_KEY, CALL_ORDER, sized_by=log, was_good=PreviousValue("good")
        )
        .selectExpr(*UPSTREAM_KEY, *CALL_ORDER, "good - coalesce(was_good, 0) AS step")
        .filter("step <> 0")
    )
    return (
        with_window_measures(
            load_transitions,
            UPSTREAM_KEY,
            CALL_ORDER,
            sized_by=log,
            good_tables=RunningSum("step"),
        )
        .filter("(good_tables > 0) <> (good_tables - step > 0)")
        .drop("good_tables")
    )


def _find_candidate_batches(transitions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find the batches whose ``inputs`` were each satisfied at some point.

    ``busiest`` is the input with the most transitions, and ``first`` is the order key of its first one.
    """
    upstreams = (
        transitions.groupBy(*prepend_hash_key(*UPSTREAM_KEY))
        .agg(
            F.count("*").alias("steps"),
            F.sum("step").alias("is_met"),
            F.min(_call_order_key()).alias("first"),
        )
        .select(*UPSTREAM_KEY, "steps", "is_met", "first")
    )
    return (
        join_dependents(upstreams, manifest)
        .groupBy(*prepend_hash_key(*BATCH_KEY), "required_jobs")
        .agg(
            F.collect_list("job_name").alias("inputs"),
            F.max(F.struct("steps", "job_name", "first")).alias("top"),
            F.expr("sum(is_met) = required_jobs AS still_ready"),
        )
        .filter("size(inputs) = required_jobs")
        .selectExpr(
            *BATCH_KEY,
            "required_jobs",
            "still_ready",
            "inputs",
            "top.job_name busiest",
            "top.first",
        )
    )


def _find_candidate_intervals(batches: DataFrame, transitions: DataFrame) -> DataFrame:
    """Find the call intervals during which each batch would be ready if its busiest input were satisfied.

    An interval starts at the row's own call and ends at ``until``, or is open-ended if that is null.
    The busiest input, returned as ``job_name``, contributes only its first transition.
    """
    batch_columns = [*BATCH_KEY, "required_jobs", "still_ready", "busiest"]
    other_inputs = batches.selectExpr(
        *batch_columns, "explode(array_remove(inputs, busiest)) AS job_name"
    )
    batch_transitions = (
        skew_join(other_inputs, transitions, UPSTREAM_KEY, spread_by=["silver_job"])
        .drop("job_name")
        .unionByName(batches.selectExpr(*batch_columns, "first.*", "1 AS step"))
        .withColumn("position", _call_order_key())
    )
    return (
        with_window_measures(
            batch_transitions,
            BATCH_KEY,
            CALL_ORDER,
            met_jobs=RunningSum("step"),
            until=NextValue("position"),
        )
        .filter("met_jobs = required_jobs")
        .selectExpr(
            *BATCH_KEY, *CALL_ORDER, "until", "still_ready", "busiest AS job_name"
        )
    )


def find_first_ready_calls(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find the call that first completed each batch, assuming the log is applied to an empty ledger.

    Running totals replace a call-by-call replay: successful tables per job, then satisfied jobs per
    batch, with each level emitting only state transitions. To limit fan-out, a flapping job's
    transitions are not joined to every dependent; the dependents' few candidate intervals are
    unioned into its timeline instead.
    """
    transitions = materialize(_get_upstream_transitions(log))
    batches = materialize(_find_candidate_batches(transitions, manifest))
    intervals = _find_candidate_intervals(batches, transitions).withColumn(
        "step", F.lit(0)
    )
    timelines = with_window_measures(
        intervals.unionByName(
            transitions.withColumn("position", _call_order_key()),
            allowMissingColumns=True,
        ),
        UPSTREAM_KEY,
        # A transition has a null silver_job, so it sorts before an interval starting at the same call.
        [*CALL_ORDER, "silver_job"],
        sized_by=transitions.select(*UPSTREAM_KEY).union(
            batches.select("busiest", "batch_date")
        ),
        is_met=RunningSum("step"),
        next_step=NextValue("position"),
    )
    return (
        timelines.withColumn(
            "ready",
            F.when(F.col("is_met") == 1, _call_order_key()).otherwise(
                F.col("next_step")
            ),
        )
        .filter("step = 0 AND ready IS NOT NULL AND (until IS NULL OR ready < until)")
        .groupBy(*prepend_hash_key(*BATCH_KEY), "still_ready")
        .agg(F.min("ready").alias("first"))
        .selectExpr(
            *BATCH_KEY, "first.call_id", "first.completed_at AS ready_at", "still_ready"
        )
    )


def find_first_ready_runs(
    ledger: DataFrame,
    log: DataFrame,
    manifest: DataFrame,
    first_run: GateClock,
    num_runs: int,
) -> DataFrame:
    """Return the timestamp of the first daily gate run that finds each batch complete.

    Each run reads the ledger merged with the calls up to its as-of time, within its own lookback
    window. All runs are computed in one query plan: a load has at most one state per run, and each
    state is valid until the next.
    """
    start_micros = F.unix_micros(F.lit(first_run.as_of))
    first_visible_run = F.greatest(
        -floor_div(start_micros - F.unix_micros("completed_at"), MICROS_PER_DAY),
        F.lit(0),
    )
    # Within a run, calls take precedence over stored rows. Among stored rows, any success counts.
    ledger_states = filter_lookback(ledger, first_run.since).select(
        *LOAD_KEY, is_success().alias("good"), F.lit(0).alias("run_no")
    )
    call_states = filter_lookback(get_valid_calls(log), first_run.since).select(
        *LOAD_KEY,
        *CALL_ORDER,
        is_success().alias("good"),
        first_visible_run.alias("run_no"),
    )
    states = (
        call_states.unionByName(ledger_states, allowMissingColumns=True)
        .groupBy(*prepend_hash_key(*LOAD_KEY, "run_no"))
        .agg(F.max(F.struct(*CALL_ORDER, "good"))["good"].alias("good"))
    )
    load_window = Window.partitionBy(*prepend_hash_key(*LOAD_KEY)).orderBy("run_no")
    next_state_run = F.lead("run_no").over(load_window)
    last_run_in_lookback = F.datediff("batch_date", F.lit(first_run.since))
    successful_loads = (
        states.withColumn(
            "last_run",
            F.least(next_state_run - 1, last_run_in_lookback, F.lit(num_runs - 1)),
        )
        .filter("good AND run_no <= last_run")
        .selectExpr(*UPSTREAM_KEY, "explode(sequence(run_no, last_run)) AS run_no")
    )
    satisfied_dates = pack_dates(successful_loads, ["job_name", "run_no"], met=True)
    return (
        unpack_dates(intersect_upstream_dates(satisfied_dates, manifest, "met"), "met")
        .groupBy(*BATCH_KEY)
        .agg(
            F.timestamp_micros(start_micros + F.min("run_no") * MICROS_PER_DAY).alias(
                "ready_at"
            )
        )
    )
