"""Reports on the dependency manifest and the job ID maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import job_ids, manifest
from batchgate.plans.gatekeeper import report_invalid_id_maps
from batchgate.queries.common import REQUIREMENT_CTE
from batchgate.schemas import COMPLETION_LEDGER, JOB_ID_MAPS, MANIFEST
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.storage.namespace import Namespace

# DuckDB also accepts NaN, Infinity and trailing commas, which standard JSON does not.
STRICT_JSON_SQL = r"""(
    json_valid({text}) AND NOT regexp_matches(
        regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
)"""

# ``job_id``: entries from valid ID maps. ``launchable``: jobs in fully mapped bundles.
JOB_ID_CTES = f"""
id_object AS MATERIALIZED (
    SELECT * FROM job_id_maps
    WHERE {STRICT_JSON_SQL.format(text="silver_job_ids")} AND try(json_type(silver_job_ids)) = 'OBJECT'
),
id_entry AS (
    SELECT bundle, entry.key AS silver_job,
        CASE WHEN regexp_full_match(entry.value ->> '$', '-?[0-9]+')
             THEN try_cast(entry.value ->> '$' AS BIGINT) END AS job_id
    FROM id_object, json_each(silver_job_ids) entry
    QUALIFY row_number() OVER (PARTITION BY bundle, entry.key ORDER BY entry.id DESC) = 1
),
usable_map AS (
    SELECT bundle FROM id_object WHERE bundle NOT IN (SELECT bundle FROM id_entry WHERE job_id IS NULL)
),
job_id AS (SELECT * FROM id_entry SEMI JOIN usable_map USING (bundle)),
launchable AS (
    SELECT silver_job, job_id FROM silver_dependencies LEFT JOIN job_id USING (bundle, silver_job)
    QUALIFY bool_and(job_id IS NOT NULL) OVER (PARTITION BY bundle)
)"""


def job_id_map(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each bundle's job ID map into rows and warn about invalid maps.

    A valid map is a single JSON object whose values are all 64-bit integers, quoted or unquoted.
    ``batchgate check-ids`` writes the full list of invalid maps to a namespace.
    """
    id_maps = read_input(spark, tables, JOB_ID_MAPS)
    report_invalid_id_maps(Namespace.scratch(spark), id_maps)
    return job_ids.explode_job_ids(id_maps)


JOB_ID_MAP_SQL = f"WITH {JOB_ID_CTES} SELECT * FROM job_id"


def unmapped_jobs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find manifest jobs that have no scheduler job ID in their bundle.

    The ``reason`` is ``no_map``, ``bad_map`` or ``no_id``. If any jobs are unmapped,
    ``batchgate check-ids`` fails and lists them.
    """
    return job_ids.unmapped_jobs(*read_inputs(spark, tables, MANIFEST, JOB_ID_MAPS))


UNMAPPED_JOBS_SQL = f"""
WITH {JOB_ID_CTES}
SELECT silver_job, bundle,
    CASE WHEN bundle NOT IN (SELECT bundle FROM job_id_maps) THEN 'no_map'
         WHEN bundle NOT IN (SELECT bundle FROM usable_map) THEN 'bad_map' ELSE 'no_id' END AS reason
FROM silver_dependencies ANTI JOIN job_id USING (bundle, silver_job)
"""


def all_upstreams(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the distinct required bronze jobs, ranked by name."""
    return manifest.rank_upstreams(read_input(spark, tables, MANIFEST))


ALL_UPSTREAMS_SQL = f"""
WITH {REQUIREMENT_CTE}
SELECT job_name, row_number() OVER (ORDER BY job_name) AS sort_position, count(*) AS dependents
FROM requirement GROUP BY job_name
"""


def manifest_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate the manifest's dependencies and SLAs, and check upstream names against the ledger."""
    return manifest.find_manifest_problems(
        *read_inputs(spark, tables, MANIFEST, COMPLETION_LEDGER)
    )


MANIFEST_AUDIT_SQL = f"""
WITH {REQUIREMENT_CTE}
SELECT silver_job, 'empty_requires' AS problem, '' AS detail
FROM silver_dependencies ANTI JOIN requirement USING (silver_job)
UNION ALL
SELECT silver_job, 'impossible_sla', '' FROM silver_dependencies
WHERE sla_hour_jst NOT BETWEEN 0 AND 23 OR sla_minute_jst NOT BETWEEN 0 AND 59
UNION ALL
SELECT silver_job, 'repeated_requirement', job_name
FROM (SELECT silver_job, unnest(requires) AS job_name FROM silver_dependencies)
GROUP BY ALL HAVING count(job_name) > 1
UNION ALL
SELECT silver_job,
    if(job_name IN (SELECT table_name FROM bronze_ingestion_control), 'table_not_job', 'unknown_job'),
    job_name
FROM requirement ANTI JOIN bronze_ingestion_control USING (job_name)
"""


def dependency_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group silver jobs by connected component of the dependency graph.

    Groups share no bronze jobs, so each could have its own gate and ledger.
    """
    return manifest.find_dependency_groups(read_input(spark, tables, MANIFEST))


DEPENDENCY_GROUPS_SQL = f"""
WITH RECURSIVE {REQUIREMENT_CTE},
link AS (
    SELECT DISTINCT a.job_name AS here, b.job_name AS there
    FROM requirement a JOIN requirement b USING (silver_job)
),
reach(silver_job, job_name) AS (
    SELECT * FROM requirement
    UNION
    SELECT silver_job, there FROM reach JOIN link ON job_name = here
),
member AS (
    SELECT silver_job, coalesce('bronze:' || min(job_name), 'silver:' || silver_job) AS group_id,
        count(job_name) AS group_upstreams
    FROM silver_dependencies LEFT JOIN reach USING (silver_job) GROUP BY silver_job
)
SELECT silver_job, group_id, count(*) OVER (PARTITION BY group_id) AS group_jobs, group_upstreams
FROM member
"""
