"""Data quality checks for unenforced ledger constraints, and reconciliation against the loaded data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.operators.day_sets import PERIOD_SQL
from batchgate.operators.keyed import split_possible_duplicates
from batchgate.operators.readiness import (
    filter_input_names,
    build_job_periods,
    is_success,
)
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    FAILED,
    LOAD_KEY,
    SUCCESS,
    TRIGGER_LEDGER,
    UPSTREAM_KEY,
    TableSpec,
)


def _find_rule_violations(
    df: DataFrame, spec: TableSpec, keys: Sequence[str], **row_rules: Column
) -> DataFrame:
    """Count violations per key and rule. Groups identical rows, then checks all rules in one pass."""
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in spec.required))
    rules = {"duplicate_key": F.lit(True), "null_required": has_null, **row_rules}
    _, candidates = split_possible_duplicates(
        df, keys, flagged=reduce(or_, row_rules.values(), has_null)
    )
    violation_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.sum(F.when(is_violation, F.col("copies"))).alias("offending_rows"),
            F.count_if(is_violation).alias("distinct_rows"),
        )
        for rule, is_violation in rules.items()
    ]
    return (
        candidates.groupBy(*spec.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.array(*violation_counts).alias("tallies"))
        .select(F.lit(spec.name).alias("ledger"), *keys, F.inline_outer("tallies"))
        .filter("offending_rows > if(rule = 'duplicate_key', 1, 0)")
    )


def find_constraint_violations(ledger: DataFrame, triggers: DataFrame) -> DataFrame:
    """Return keys in either ledger with duplicates, a null in a required column or an unknown status."""
    unknown_status = ~F.col("status").isin(SUCCESS, FAILED)
    ledger_violations = _find_rule_violations(
        ledger, COMPLETION_LEDGER, LOAD_KEY, unknown_status=unknown_status
    )
    trigger_violations = (
        _find_rule_violations(triggers, TRIGGER_LEDGER, BATCH_KEY)
        .withColumnRenamed("silver_job", "job_name")
        .withColumn("table_name", F.lit(""))
    )
    return ledger_violations.unionByName(trigger_violations).select(
        "ledger", "rule", *LOAD_KEY, "offending_rows", "distinct_rows"
    )


def profile_columns(ledger_name: str, df: DataFrame) -> DataFrame:
    """Return the data type, row count and null count for each column of a stored ledger."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS stored_rows"),
            F.expr(f"count_if({name} IS NULL) AS null_rows"),
        )
        for name, data_type in df.dtypes
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(ledger_name).alias("ledger"), F.inline_outer("columns"))


def find_invalid_triggers(
    ledger: DataFrame, triggers: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return batches launched more than once, for a job not in the manifest, or with ``unmet`` inputs."""
    launches = (
        triggers.distinct()
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("launches"),
            F.min("triggered_at").alias("first_triggered_at"),
        )
    )
    inputs = build_job_periods(ledger, manifest, triggers).select(
        "silver_job", "period", "inputs"
    )
    return (
        launches.join(
            manifest.selectExpr("silver_job", "true AS is_listed"), "silver_job", "left"
        )
        .withColumn("period", F.expr(PERIOD_SQL))
        .join(inputs, ["silver_job", "period"], "left")
        .select(
            *BATCH_KEY,
            "launches",
            "first_triggered_at",
            F.col("is_listed").isNotNull().alias("in_manifest"),
            F.coalesce(filter_input_names(met=False), F.array()).alias("unmet"),
        )
        .filter("launches > 1 OR NOT in_manifest OR size(unmet) > 0")
    )


def reconcile_row_counts(
    ledger: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare reported row counts with the actual counts in the target tables, per job and date.

    ``raw_tables`` maps a job name to the table that the job loads.
    """
    keyed_tables = [
        df.select(F.lit(job).alias("job_name"), "batch_date")
        for job, df in raw_tables.items()
    ]
    actual_counts = (
        reduce(DataFrame.unionByName, keyed_tables).groupBy(*UPSTREAM_KEY).count()
    )
    recorded_counts = (
        ledger.filter(F.col("job_name").isin(*raw_tables))
        .groupBy(*LOAD_KEY)
        .agg(
            F.bool_or(is_success()).alias("has_success"),
            F.max(F.when(is_success(), F.col("row_count"))).alias("row_count"),
        )
        .groupBy(*UPSTREAM_KEY)
        .agg(
            F.bool_or("has_success").alias("has_success"),
            F.sum("row_count").alias("recorded_rows"),
        )
    )
    outcome = (
        F.when(F.expr("has_success IS NOT TRUE"), "no_success")
        .when(F.col("recorded_rows").isNull(), "no_count")
        .when(F.col("recorded_rows") == F.col("actual_rows"), "match")
        .otherwise("mismatch")
    )
    return (
        recorded_counts.join(actual_counts, UPSTREAM_KEY, "full")
        .withColumn("actual_rows", F.coalesce("count", F.lit(0)))
        .select(*UPSTREAM_KEY, "recorded_rows", "actual_rows", outcome.alias("outcome"))
    )
