"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchgate.storage.folder import Folder
from batchgate.storage.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    # If imported from an archive, the library came with --py-files and is already on the executors.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark))
        folder.write_file(f"{folder.name}.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{folder.name}.zip")
    _contexts_with_library.add(sc)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 sequences with U+FFFD."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(text) AS text"
    )


def _release_freed_memory() -> None:
    """Return unused memory to the OS so that Spark's idle Python workers do not stay at peak usage.

    Arrow allocates from its default pool, while NumPy uses the allocator behind the system pool.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        _release_freed_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure group sizes are bounded."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group).cast(arrow_schema), schema
    )


def map_rows(df: DataFrame, func: Callable[..., dict | None], schema: str) -> DataFrame:
    """Call ``func`` with the Arrow scalars of each row. Intended for rows that each hold a block of data."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_rows(batches: Batches) -> Batches:
        for batch in batches:
            results = (func(*row) for row in zip(*batch.columns))
            yield pa.RecordBatch.from_pylist(
                [result for result in results if result], arrow_schema
            )

    return map_batches(df, apply_to_rows, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices holding roughly ``slice_bytes`` of ``text``, without splitting rows."""
    return map_batches(
        df, lambda batches: map(func, iter_text_slices(batches, slice_bytes)), schema
    )


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]), slice_bytes)


def slice_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose total size may exceed ``limit`` by less than one row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
