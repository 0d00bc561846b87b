"""Ingestion, schema inference and duplicate detection for landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.clock import GateClock
from batchgate.operators import landing
from batchgate.plans import ingest
from batchgate.queries.common import (
    EXPORT_CLOCK,
    NOW_SQL,
    REQUIREMENT_CTE,
    SINCE_SQL,
    build_complete_batches_sql,
    copy_to_scratch_namespace,
)
from batchgate.queries.manifest import STRICT_JSON_SQL
from batchgate.schemas import COMPLETION_LEDGER, LANDING_FILES, MANIFEST, TRIGGER_LEDGER
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.storage.namespace import Namespace

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*(?:"|\z))?[^,\n]*'

# ``landed``: one row per file with its CSV ``lines`` or JSON ``objects`` and its ``records`` count,
# which is null if the file is unreadable. ``load``: the ledger entry for each load.
LANDING_CTES = rf"""
split AS (
    SELECT *, lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS file_format,
        CASE WHEN file_format = 'csv' THEN list_filter(
            regexp_extract_all(
                replace(body, e'\r\n', e'\n'), '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'),
            lambda line: line <> '') END AS lines,
        CASE WHEN file_format = 'json' AND {STRICT_JSON_SQL.format(text="body")}
            AND try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS objects
    FROM landing_files
),
landed AS (
    SELECT *,
        CASE WHEN len(list_filter(objects, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
             THEN len(objects) ELSE len(lines[2:]) END AS records
    FROM split
),
load AS (
    SELECT batch_date, job_name, table_name,
        if(count(records) = count(*), 'success', 'failed') AS status,
        if(count(records) = count(*), sum(records)::BIGINT, NULL) AS row_count
    FROM landed GROUP BY ALL
)"""


def audited_ingest(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Ingest the landing files and return the entries written to an initially empty ledger.

    A load succeeds and records its row count only if all its files are readable. ``batchgate
    ingest-landed`` runs the same job, and fails after writing the ledger if any load failed.
    """
    ops = Namespace.scratch(spark)
    files = read_input(spark, tables, LANDING_FILES)
    ingest.ingest_files(ops, files, run_id=f"ingest@{clock.today}", as_of=clock.as_of)
    return ops.table(COMPLETION_LEDGER).read().drop("source_version")


AUDITED_INGEST_SQL = f"""
WITH {LANDING_CTES}
SELECT *, 'ingest@{EXPORT_CLOCK.today}' AS run_id, {NOW_SQL} AS completed_at FROM load
"""


def ingest_and_gate(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Ingest the landing files, record the results, run the gate and list its launches.

    ``fresh_inputs`` counts a launch's dependencies that were loaded in this run. Failed loads don't stop
    the gate. The CLI equivalent is ``batchgate ingest-and-gate``.
    """
    ops = copy_to_scratch_namespace(spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER)
    files, manifest = read_inputs(spark, tables, LANDING_FILES, MANIFEST)
    load_results, run = ingest.ingest_and_gate(ops, files, manifest, clock)
    return ingest.get_launches_with_fresh_inputs(load_results, run, manifest)


INGEST_AND_GATE_SQL = f"""
WITH {REQUIREMENT_CTE}, {LANDING_CTES},
merged AS (
    SELECT batch_date, job_name, status FROM load
    UNION ALL
    SELECT batch_date, job_name, status
    FROM bronze_ingestion_control ANTI JOIN load USING (batch_date, job_name, table_name)
)
SELECT silver_job, batch_date,
    (SELECT count(DISTINCT job_name) FROM requirement r JOIN load USING (job_name)
     WHERE r.silver_job = c.silver_job AND load.batch_date = c.batch_date AND status = 'success'
    ) AS fresh_inputs
FROM ({build_complete_batches_sql("merged")}) c
ANTI JOIN silver_trigger_control USING (silver_job, batch_date)
WHERE batch_date >= {SINCE_SQL}
"""


def landing_schema(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer the field names and types in each table's files, with their first and last seen dates."""
    return landing.profile_field_types(read_input(spark, tables, LANDING_FILES))


LANDING_SCHEMA_SQL = rf"""
WITH {LANDING_CTES},
header AS (
    SELECT file_id, unnest(regexp_extract_all(',' || lines[1], ',({_CSV_FIELD_PATTERN})', 1)) AS name
    FROM landed
),
item AS (
    SELECT file_id, unnest(objects) AS object, generate_subscripts(objects, 1) AS place
    FROM landed WHERE records IS NOT NULL
),
shown AS (
    SELECT file_id, 'string' AS kind,
        if(name LIKE '"%', replace(regexp_replace(name[2:], '"$', ''), '""', '"'), name) AS field
    FROM header
    UNION ALL
    SELECT file_id,
        CASE WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer'
             WHEN member.type = 'DOUBLE' THEN 'float' WHEN member.type = 'VARCHAR' THEN 'string'
             ELSE lower(member.type) END,
        member.key
    FROM item, json_each(object) member
    QUALIFY row_number() OVER (PARTITION BY file_id, place, member.key ORDER BY member.id DESC) = 1
)
SELECT job_name, table_name, file_format, field, kind, count(DISTINCT file_id) AS files,
    min(batch_date) AS first_date, max(batch_date) AS last_date
FROM shown JOIN landed USING (file_id) WHERE kind <> 'null' GROUP BY ALL
"""


def resent_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find landing files that duplicate an earlier file's content and would load its records again."""
    return landing.resent_files(read_input(spark, tables, LANDING_FILES))


RESENT_FILES_SQL = f"""
WITH {LANDING_CTES}
SELECT file_id, job_name, table_name, batch_date, first_value(file_id) OVER copies AS first_file_id,
    first_value(batch_date) OVER copies AS first_batch_date
FROM landed WHERE records > 0
WINDOW copies AS (PARTITION BY job_name, table_name, body ORDER BY landed_at, file_id)
QUALIFY row_number() OVER copies > 1
"""
