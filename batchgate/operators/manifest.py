"""Extract job requirements from the dependency manifest and validate its entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import sla_seconds
from batchgate.operators.components import connected_components
from batchgate.operators.ordered import RunningSum, with_window_measures
from batchgate.operators.skew import skew_join

_REQUIRED_NAMES_SQL = "sort_array(array_distinct(array_compact(requires)))"


def get_gated_jobs(manifest: DataFrame) -> DataFrame:
    """Return the jobs that the gate evaluates: those with at least one requirement.

    ``requires`` is sorted and deduplicated, with nulls removed. The SLA time is converted to
    ``sla_seconds``, the deadline's offset from 00:00 UTC on the business date.
    """
    return manifest.select(
        "silver_job",
        "bundle",
        "entry_no",
        F.expr(_REQUIRED_NAMES_SQL).alias("requires"),
        sla_seconds().alias("sla_seconds"),
    ).filter("size(requires) > 0")


def explode_requirements(manifest: DataFrame) -> DataFrame:
    """Explode each gated job to one row per required ``job_name``, with the count in ``required_jobs``."""
    return (
        get_gated_jobs(manifest)
        .withColumn("required_jobs", F.size("requires"))
        .selectExpr("* EXCEPT (requires)", "explode(requires) AS job_name")
    )


def join_dependents(upstreams: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join each bronze job's rows to every silver job that requires it."""
    return skew_join(
        explode_requirements(manifest),
        upstreams,
        ["job_name"],
        spread_by=["silver_job"],
    )


def get_required_upstreams(manifest: DataFrame) -> DataFrame:
    """Return each required bronze job with its number of ``dependents``."""
    return (
        explode_requirements(manifest)
        .groupBy("job_name")
        .agg(F.count("*").alias("dependents"))
    )


def rank_upstreams(manifest: DataFrame) -> DataFrame:
    """Return the required upstreams with each name's 1-based ``sort_position`` in code-point order."""
    upstreams = get_required_upstreams(manifest).withColumn("one", F.lit(1))
    ranked = with_window_measures(
        upstreams, [], ["job_name"], sort_position=RunningSum("one")
    )
    return ranked.select("job_name", "sort_position", "dependents")


def find_manifest_problems(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find manifest entries that fail validation or reference a job missing from the ledger."""
    entry_problems = manifest.select(
        "silver_job",
        F.lit("").alias("detail"),
        F.array(
            F.when(F.size(F.array_compact("requires")) == 0, "empty_requires"),
            F.when(sla_seconds().isNull(), "impossible_sla"),
        ).alias("problems"),
    )
    requirement_counts = (
        manifest.selectExpr("silver_job", "explode(array_compact(requires)) AS detail")
        .groupBy("silver_job", "detail")
        .count()
    )
    ledger_names = (
        ledger.selectExpr(
            "stack(2, job_name, true, table_name, false) AS (detail, is_job)"
        )
        .groupBy("detail")
        .agg(F.bool_or("is_job").alias("is_job"))
    )
    name_problems = skew_join(
        requirement_counts, ledger_names, ["detail"], "left", spread_by=["silver_job"]
    ).select(
        "silver_job",
        "detail",
        F.array(
            F.when(F.col("count") > 1, "repeated_requirement"),
            F.when(~F.col("is_job"), "table_not_job"),
            F.when(F.col("is_job").isNull(), "unknown_job"),
        ).alias("problems"),
    )
    return entry_problems.unionByName(name_problems).selectExpr(
        "silver_job", "explode(array_compact(problems)) AS problem", "detail"
    )


def find_dependency_groups(manifest: DataFrame) -> DataFrame:
    """Group the silver jobs that are connected through shared bronze jobs.

    The graph's nodes are bronze jobs. Each job in a ``requires`` list is linked to the first one, so
    the edge count scales with the manifest rather than with the pairs of jobs sharing an upstream.
    A group is identified by its minimum bronze job name, or by its only silver job if that job has
    no requirements.
    """
    jobs = manifest.selectExpr("silver_job", f"{_REQUIRED_NAMES_SQL} AS requires")
    jobs = jobs.withColumn("node", F.get("requires", 0))
    components = connected_components(
        jobs.selectExpr("node", "explode(requires) AS neighbor")
    )
    members = skew_join(
        jobs.drop("requires"), components, ["node"], "left", spread_by=["silver_job"]
    )

    component_sizes = (
        members.filter("component IS NOT NULL")
        .selectExpr("component", "1L AS jobs", "0L AS upstreams")
        .unionByName(
            components.selectExpr("component", "0L AS jobs", "1L AS upstreams")
        )
        .groupBy("component")
        .agg(F.sum("jobs").alias("jobs"), F.sum("upstreams").alias("upstreams"))
    )
    return skew_join(
        members, component_sizes, ["component"], "left", spread_by=["silver_job"]
    ).selectExpr(
        "silver_job",
        "coalesce('bronze:' || component, 'silver:' || silver_job) AS group_id",
        "coalesce(jobs, 1) AS group_jobs",
        "coalesce(upstreams, 0) AS group_upstreams",
    )
