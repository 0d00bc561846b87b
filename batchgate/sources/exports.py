"""Readers for a query's input tables, from a folder of exports or a live namespace.

An export is ``<table>.parquet`` in the folder, either a single file or a directory of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgate.schemas import COMPLETION_LEDGER, TRIGGER_LEDGER, TableSpec
from batchgate.storage.namespace import Namespace


@dataclass(frozen=True)
class LiveTables:
    """Ledgers stored in a namespace. Other inputs come from ``data_dir`` if set, else from the namespace."""

    ops: Namespace
    data_dir: str | None = None


Tables = str | LiveTables


def export_path(tables: Tables, spec: TableSpec) -> str:
    data_dir = tables.data_dir if isinstance(tables, LiveTables) else tables
    if data_dir is None:
        raise ValueError(f"This needs {spec.name} as files in a folder of exports")
    return f"{data_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, tables: Tables, spec: TableSpec) -> DataFrame:
    """Read one input table. Exports use the declared schema to avoid inferring it from Parquet footers."""
    if isinstance(tables, LiveTables):
        if spec in (COMPLETION_LEDGER, TRIGGER_LEDGER):
            return tables.ops.read(spec)
        if tables.data_dir is None:
            return tables.ops.saved(spec.name)
    return spark.read.schema(spec.ddl).parquet(export_path(tables, spec))


def read_inputs(
    spark: SparkSession, tables: Tables, *specs: TableSpec
) -> list[DataFrame]:
    return [read_input(spark, tables, spec) for spec in specs]


def stream_files(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or match a glob pattern."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_export(spark: SparkSession, tables: Tables, spec: TableSpec) -> DataFrame:
    """Read one exported table as a stream."""
    # Spark rejects a single file path as a streaming source, but accepts a glob that matches it.
    folder, _, name = export_path(tables, spec).rpartition("/")
    return stream_files(spark, f"{folder}/{{{name}}}", spec)
