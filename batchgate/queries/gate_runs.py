"""Gate runs that launch and record batches against scratch copies of the ledgers."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.functions.dates import is_in_dates
from batchgate.functions.messages import format_name_list
from batchgate.plans import backlog, builds, silver
from batchgate.plans.gatekeeper import BREACH, FAILED, LAUNCH, run_gate
from batchgate.queries.common import (
    BATCH_CTES,
    CALL_CTES,
    EXPORT_CLOCK,
    NOW_SQL,
    REQUIREMENT_CTE,
    SINCE_SQL,
    UNMET_TEXT_SQL,
    build_complete_batches_sql,
    get_new_triggers,
    copy_to_scratch_namespace,
)
from batchgate.queries.manifest import JOB_ID_CTES
from batchgate.queries.silver import SILVER_INVENTORY_SQL, SILVER_SALES_SQL
from batchgate.schemas import (
    BATCH_KEY,
    COMPLETION_LEDGER,
    COMPLETION_LOG,
    CUSTOMERS,
    JOB_ID_MAPS,
    MANIFEST,
    ORDER_LINES,
    ORDERS,
    STOCK,
    TRIGGER_LEDGER,
    WAREHOUSES,
    TableSpec,
)
from batchgate.sources.exports import Tables, read_input, read_inputs
from batchgate.sources.manifest import (
    INVENTORY_JOB,
    SALES_JOB,
    ManifestEntry,
    create_manifest_df,
)

CATCH_UP_RUNS = 11


def gatekeeper_run(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Run the gate for every bundle with a complete job ID map, and list its launches and SLA breaches.

    Each launch produces a request, a trigger and a log line. Rejected bundles and breaches are only logged
    here; ``batchgate run-gate`` runs the same job on a real namespace and fails on them at the end.
    """
    ledger, manifest, id_maps = read_inputs(
        spark, tables, COMPLETION_LEDGER, MANIFEST, JOB_ID_MAPS
    )
    ops = copy_to_scratch_namespace(spark, tables, TRIGGER_LEDGER)
    run = run_gate(ops, ledger, manifest, clock, id_maps=id_maps)
    run.log_failures()
    return run.actions(LAUNCH, BREACH).select(
        *BATCH_KEY, "action", "job_id", format_name_list("missing")
    )


GATEKEEPER_RUN_SQL = f"""
WITH {BATCH_CTES}, {JOB_ID_CTES}
SELECT silver_job, batch_date, if(complete, 'launch', 'breach') AS action, job_id,
    {UNMET_TEXT_SQL} AS missing
FROM batch JOIN launchable USING (silver_job)
WHERE batch_date >= {SINCE_SQL} AND NOT triggered AND (complete OR deadline < {NOW_SQL})
"""


def gate_backfill(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Backfill a trigger for every complete batch that has none, and return the trigger ledger.

    This includes batches that aged out of the lookback window during a gate outage. Existing triggers
    are unchanged. The CLI equivalent is ``batchgate backfill``.
    """
    ops = copy_to_scratch_namespace(spark, tables, TRIGGER_LEDGER)
    backlog.backfill(
        ops, *read_inputs(spark, tables, COMPLETION_LEDGER, MANIFEST), clock
    )
    return ops.table(TRIGGER_LEDGER).read()


GATE_BACKFILL_SQL = f"""
WITH {BATCH_CTES}
SELECT * FROM silver_trigger_control
UNION ALL
SELECT silver_job, batch_date, {NOW_SQL}, silver_job || '@' || batch_date
FROM batch WHERE complete AND NOT triggered
"""


def gate_catch_up(
    spark: SparkSession,
    tables: Tables,
    clock: GateClock = EXPORT_CLOCK,
    runs: int = CATCH_UP_RUNS,
) -> DataFrame:
    """Replay the completion log with one gate run per day starting at ``clock``, and list the launches.

    Each run sees only the calls up to its as-of time, and the lookback window advances with it, so the
    launches are those missed during the outage. The CLI equivalent is ``batchgate catch-up``.
    """
    ops = copy_to_scratch_namespace(spark, tables, COMPLETION_LEDGER, TRIGGER_LEDGER)
    backlog.catch_up(
        ops, *read_inputs(spark, tables, COMPLETION_LOG, MANIFEST), clock, runs
    )
    return get_new_triggers(ops, tables).select(*BATCH_KEY, "triggered_at")


GATE_CATCH_UP_SQL = f"""
WITH {REQUIREMENT_CTE}, {CALL_CTES},
run AS (
    SELECT {NOW_SQL} + to_hours(24 * n) AS clock, {SINCE_SQL} + n::INT AS since
    FROM range({CATCH_UP_RUNS}) t(n)
),
applied AS (
    SELECT clock, since, batch_date, job_name, table_name, status
    FROM run JOIN valid_call ON completed_at <= clock
    QUALIFY row_number() OVER (
        PARTITION BY clock, batch_date, job_name, table_name
        ORDER BY completed_at DESC, call_id DESC) = 1
),
seen AS (
    SELECT * FROM applied
    UNION ALL
    SELECT clock, since, batch_date, job_name, table_name, status
    FROM (SELECT * FROM run, bronze_ingestion_control)
    ANTI JOIN applied USING (clock, batch_date, job_name, table_name)
),
ready AS (
    SELECT clock, r.silver_job, batch_date FROM seen JOIN requirement r USING (job_name)
    WHERE status = 'success' AND batch_date >= since
    GROUP BY clock, r.silver_job, batch_date
    HAVING count(DISTINCT job_name)
        = (SELECT count(*) FROM requirement WHERE silver_job = r.silver_job)
)
SELECT silver_job, batch_date, min(clock) AS triggered_at
FROM ready ANTI JOIN silver_trigger_control USING (silver_job, batch_date) GROUP BY ALL
"""


def gated_build(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Simulate crash recovery: write the ready dates without recording triggers, then rerun twice.

    The builds write each date's deduplicated order lines or stock counts. Returns the stored row
    count and trigger count for each batch that was ready at the start.
    """

    def make_dedup_build(job: ManifestEntry, source: TableSpec) -> builds.BuildSpec:
        df = read_input(spark, tables, source)
        output = replace(source, name=job.silver_job, partition_by="batch_date")
        return builds.BuildSpec(
            job, output, lambda dates: df.filter(is_in_dates(dates)).distinct()
        )

    ops = copy_to_scratch_namespace(spark, tables, TRIGGER_LEDGER)
    ledger = read_input(spark, tables, COMPLETION_LEDGER)
    build_specs = [
        make_dedup_build(SALES_JOB, ORDER_LINES),
        make_dedup_build(INVENTORY_JOB, STOCK),
    ]

    ready_dates = builds.get_ready_dates(ops, ledger, build_specs, clock)
    for build in build_specs:
        build.write(ops, ready_dates[build.job.silver_job])
    for _ in range(2):
        builds.run_gated_builds(ops, ops, ledger, build_specs, clock)

    outputs = [
        ops.table(build.output).read().select(F.lit(build.job.silver_job), "batch_date")
        for build in build_specs
    ]
    row_counts = (
        reduce(DataFrame.union, outputs).toDF(*BATCH_KEY).groupBy(*BATCH_KEY).count()
    )
    return (
        get_new_triggers(ops, tables)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("trigger_rows"))
        .join(row_counts, BATCH_KEY, "left")
        .selectExpr(*BATCH_KEY, "coalesce(count, 0) AS stored_rows", "trigger_rows")
    )


GATED_BUILD_SQL = f"""
WITH requirement AS (
    SELECT 'silver_sales' AS silver_job,
        unnest(['bronze_orders', 'bronze_order_lines', 'bronze_customer']) AS job_name
    UNION ALL
    SELECT 'silver_inventory', unnest(['bronze_stock', 'bronze_warehouse'])
),
built AS (
    SELECT 'silver_sales' AS silver_job, batch_date FROM (SELECT DISTINCT * FROM bronze_order_lines)
    UNION ALL
    SELECT 'silver_inventory', batch_date FROM (SELECT DISTINCT * FROM bronze_stock)
)
SELECT silver_job, batch_date,
    (SELECT count(*) FROM built b WHERE b.silver_job = c.silver_job AND b.batch_date = c.batch_date
    ) AS stored_rows,
    1::BIGINT AS trigger_rows
FROM ({build_complete_batches_sql("bronze_ingestion_control")}) c
ANTI JOIN silver_trigger_control USING (silver_job, batch_date)
WHERE batch_date >= {SINCE_SQL}
"""


def gate_and_build(
    spark: SparkSession, tables: Tables, clock: GateClock = EXPORT_CLOCK
) -> DataFrame:
    """Launch the sales and inventory builds through the gate, and list each batch's totals and run ID.

    The trigger ledger records the build's own run ID. SLA breaches are only logged here;
    ``batchgate run-gate --build`` runs the same job on a real namespace and fails on them at the end.
    """
    ops = copy_to_scratch_namespace(spark, tables, TRIGGER_LEDGER)
    builds_by_units_col = {
        "quantity": silver.make_sales_build(
            *read_inputs(spark, tables, ORDER_LINES, ORDERS, CUSTOMERS)
        ),
        "on_hand": silver.make_inventory_build(
            *read_inputs(spark, tables, STOCK, WAREHOUSES)
        ),
    }
    launcher = builds.make_build_launcher(ops, list(builds_by_units_col.values()))
    ledger = read_input(spark, tables, COMPLETION_LEDGER)
    run = run_gate(ops, ledger, create_manifest_df(spark), clock, launch=launcher)
    if run.totals[FAILED]:
        run.raise_on_failure()
    run.log_failures()

    outputs = [
        ops.read(build.output).select(
            F.lit(build.job.silver_job), "batch_date", units_col
        )
        for units_col, build in builds_by_units_col.items()
    ]
    grouped = (
        reduce(DataFrame.union, outputs).toDF(*BATCH_KEY, "units").groupBy(*BATCH_KEY)
    )
    return (
        ops.read(builds.BUILD_RUNS)
        .join(ops.read(TRIGGER_LEDGER), BATCH_KEY)
        .join(
            grouped.agg(
                F.count("*").alias("stored_rows"), F.sum("units").alias("units")
            ),
            BATCH_KEY,
            "left",
        )
        .fillna({"stored_rows": 0, "units": 0})
        .select(*BATCH_KEY, "stored_rows", "units", "build_run_id", "trigger_run_id")
    )


# Output totals for each launched build. Run IDs are omitted because they change on every run.
BUILT_BATCHES_SQL = f"""
SELECT silver_job, batch_date, count(is_row) AS stored_rows, coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT silver_job, batch_date FROM ({GATED_BUILD_SQL})) LEFT JOIN (
    SELECT 'silver_sales' AS silver_job, batch_date, true AS is_row, quantity AS units
    FROM ({SILVER_SALES_SQL})
    UNION ALL
    SELECT 'silver_inventory', batch_date, true, on_hand FROM ({SILVER_INVENTORY_SQL})
) USING (silver_job, batch_date) GROUP BY ALL
"""
