"""Intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from batchgate.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchgate-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = get_shared_folder(spark).new_child("batchgate")
    folder.remove_at_exit()
    return folder.path


def write_temp_parquet(
    rows: DataFrame, path: str, **measures: Column
) -> dict[str, Any]:
    """Write Parquet without dictionary encoding, which would roughly double the cost of the write.

    ``measures`` are aggregates observed during the write and returned by name. Their values are None
    when Spark knows that the input is empty.
    """
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return dict.fromkeys(measures) | observation.get if measures else {}


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning.
    """
    folder = create_scratch_folder(rows.sparkSession)
    write_temp_parquet(rows, f"{folder}/rows")
    return _read_back(rows, folder)


@contextmanager
def frozen_and_measured(
    rows: DataFrame, **measures: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``frozen``, but also yield aggregate metrics collected without an extra pass."""
    folder = get_shared_folder(rows.sparkSession).new_child("batchgate")
    try:
        metrics = write_temp_parquet(rows, f"{folder.path}/rows", **measures)
        yield _read_back(rows, folder.path), metrics
    finally:
        folder.remove()


@contextmanager
def frozen(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary snapshot of a DataFrame, so that the caller can safely modify its source tables.

    Caching is not enough: Spark recomputes cached data when those tables change or an executor is lost.
    """
    with frozen_and_measured(rows) as (snapshot_df, _):
        yield snapshot_df
