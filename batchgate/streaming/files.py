"""Incremental, per-file ingestion of landed files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.functions.json_text import allow_duplicate_json_keys
from batchgate.operators.landing import explode_file_records, parse_files
from batchgate.plans.ingest import RAW_RECORDS
from batchgate.schemas import LANDING_FILES, LOAD_KEY, TABLE_KEY, TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen
from batchgate.streaming.runner import DEFAULT_INTERVAL, TriggerInterval, start_stream

FILE_LOG = TableSpec(
    "file_log",
    {
        "file_id": "bigint",
        "job_name": "string",
        "table_name": "string",
        "batch_date": "date",
        "problem": "string",
    },
    partition_by="batch_date",
)

QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    {**LANDING_FILES.columns, "problem": "string"},
    partition_by="batch_date",
)

_FILE_KEY = [*LOAD_KEY, "file_id"]


def load_files(ops: Namespace, files: DataFrame) -> None:
    """Load the records of valid files and quarantine the rest, handling each file independently.

    Every write is an upsert keyed by file, so a redelivered file is not loaded twice.
    """
    is_rejected = F.col("problem").isNotNull()
    with frozen(
        parse_files(files).withColumn("body", F.when(is_rejected, F.col("body")))
    ) as parsed:
        ops.table(RAW_RECORDS).upsert(
            explode_file_records(parsed, *LOAD_KEY), _FILE_KEY, replacing=parsed
        )
        ops.table(FILE_LOG).upsert(parsed, _FILE_KEY)
        ops.table(QUARANTINED_FILES).upsert(
            parsed.filter(is_rejected), _FILE_KEY, replacing=parsed
        )


def stream_file_ingest(
    ops: Namespace,
    files: DataFrame,
    *,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run ``load_files`` on a stream with one row per landed file."""
    allow_duplicate_json_keys(ops.spark)
    return start_stream(
        files,
        lambda batch_df, _: load_files(ops, batch_df),
        ops.checkpoint("files"),
        interval_seconds,
    )


def get_ingest_progress(ops: Namespace) -> DataFrame:
    """Return the current counts of loaded files, rejected files and stored records for each load."""
    record_counts = ops.table(RAW_RECORDS).read().groupBy(*LOAD_KEY).count()
    return (
        ops.table(FILE_LOG)
        .read()
        .groupBy(*LOAD_KEY)
        .agg(
            F.expr("count_if(problem IS NULL) AS loaded_files"),
            F.count("problem").alias("rejected_files"),
        )
        .join(record_counts, LOAD_KEY, "left")
        .selectExpr(
            *TABLE_KEY,
            "batch_date",
            "loaded_files",
            "rejected_files",
            "coalesce(count, 0) AS stored_rows",
        )
    )
