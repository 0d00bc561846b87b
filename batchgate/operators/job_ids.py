"""Resolve silver job names to scheduler job ids using each bundle's id map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.json_text import (
    json_integer,
    parse_json_object,
    json_string,
    allow_duplicate_json_keys,
)
from batchgate.operators.keyed import anti_join
from batchgate.operators.skew import skew_join


def _parse_job_id(_: Column, value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer, returning null for anything else."""
    digits = F.regexp_substr(json_string(value), F.lit(r"\A-?[0-9]+\z"))
    return F.coalesce(json_integer(value), digits.try_cast("bigint"))


def parse_id_maps(id_maps: DataFrame) -> DataFrame:
    """Return each ``bundle`` with its parsed ``ids`` map, which is null if the JSON or any value is invalid."""
    allow_duplicate_json_keys(id_maps.sparkSession)
    ids = F.transform_values(parse_json_object(F.col("silver_job_ids")), _parse_job_id)
    return id_maps.select("bundle", "silver_job_ids", ids.alias("ids")).withColumn(
        "ids",
        F.expr("CASE WHEN forall(map_values(ids), id -> id IS NOT NULL) THEN ids END"),
    )


def explode_job_ids(id_maps: DataFrame) -> DataFrame:
    """Explode the valid id maps into rows of ``bundle``, ``silver_job`` and ``job_id``."""
    entries = parse_id_maps(id_maps).selectExpr(
        "bundle", "explode_outer(ids) AS (silver_job, job_id)"
    )
    return entries.filter("silver_job IS NOT NULL")


def find_invalid_id_maps(id_maps: DataFrame) -> DataFrame:
    """Return the bundles whose id map is not a single JSON object of integers, with the raw text."""
    return parse_id_maps(id_maps).filter("ids IS NULL").drop("ids")


def resolve_job_ids(manifest: DataFrame, id_maps: DataFrame) -> DataFrame:
    """Look up each manifest job's ``job_id`` in its bundle's map, setting ``reason`` if the lookup fails."""
    map_validity = parse_id_maps(id_maps).selectExpr(
        "bundle", "ids IS NOT NULL AS is_usable"
    )
    jobs = manifest.select("silver_job", "bundle", "entry_no")
    reason = (
        F.when(F.col("is_usable").isNull(), "no_map")
        .when(~F.col("is_usable"), "bad_map")
        .when(F.col("job_id").isNull(), "no_id")
    )
    return (
        skew_join(jobs, map_validity, ["bundle"], "left", spread_by=["silver_job"])
        .join(explode_job_ids(id_maps), ["bundle", "silver_job"], "left")
        .select("silver_job", "bundle", "entry_no", "job_id", reason.alias("reason"))
    )


def filter_launchable_jobs(resolved_jobs: DataFrame) -> DataFrame:
    """Filter the output of ``resolve_job_ids`` to jobs in bundles where every job has an id."""
    launchable_jobs = anti_join(
        resolved_jobs, resolved_jobs.filter("job_id IS NULL"), ["bundle"]
    )
    return launchable_jobs.select("silver_job", "job_id")


def unmapped_jobs(manifest: DataFrame, id_maps: DataFrame) -> DataFrame:
    """Return the manifest jobs that cannot be launched because they have no job id."""
    unmapped_jobs = resolve_job_ids(manifest, id_maps).filter("job_id IS NULL")
    return unmapped_jobs.select("silver_job", "bundle", "reason")
