"""Hot key detection and salted joins for skewed data.

PySpark has no public API for plan size estimates, so reading them from the JVM is confined to this module.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 5_000
# Salt buckets are assigned to tasks by hash, so several small ones per task balance better than one large one.
PIECES_PER_TASK = 8
TINY_BYTES = 128 * 2**10


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without reading any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def _is_exploded(df: DataFrame) -> bool:
    """Return whether the plan for ``df`` contains an ``explode``, which the size estimate ignores."""
    return "Generate " in df._jdf.queryExecution().optimizedPlan().treeString()


def fits_single_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that processing it in one task is faster than shuffling it."""
    return (
        is_broadcastable(df)
        and estimate_size_bytes(df) <= TINY_BYTES
        and not _is_exploded(df)
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before an operation that multiplies its rows.

    An input large enough to give every core a file split is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(df) >= num_cores * spark._jconf.filesMaxPartitionBytes():
        return df
    return df.repartition(num_cores, *keys)


def get_row_identity_columns(df: DataFrame) -> list[str]:
    """Return columns for distributing possibly duplicate rows, stable across task attempts.

    Rows read directly from Parquet are distinguished by their row index; others only by their values.
    Map and VARIANT columns cannot be hashed and are excluded.
    """
    metadata_cols = df._jdf.queryExecution().analyzed().metadataOutput()
    has_row_index = (
        metadata_cols.size() == 1
        and "row_index" in metadata_cols.head().dataType().simpleString()
    )
    hashable_cols = [
        name
        for name, data_type in df.dtypes
        if not re.search(r"\b(variant|map<)", data_type)
    ]
    return [*hashable_cols, "_metadata.row_index"] if has_row_index else hashable_cols


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, a power of two.

    A key is hot if it fills more than half of an average shuffle partition, so there are fewer than
    two hot keys per partition regardless of data size. Counts are pre-aggregated on the map side.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    partitions_filled = (
        F.col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    candidates = key_counts.filter(F.col("count") >= MIN_HOT_ROWS).select(
        "key_hash", partitions_filled.alias("fills")
    )
    return {
        row.key_hash: 2 ** math.ceil(math.log2(row.fills * PIECES_PER_TASK))
        for row in candidates.filter("fills > 0.5").collect()
    }


def _salt_bucket_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    """Return each row's salt bucket count, using one set lookup per distinct count rather than per hot key."""
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, num_buckets in hot.items():
        hashes_by_bucket_count[num_buckets].append(f"{key_hash}L")
    cases = [
        f"WHEN xxhash64({', '.join(keys)}) IN ({', '.join(hashes)}) THEN {num_buckets}"
        for num_buckets, hashes in hashes_by_bucket_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has few rows per key.

    If either side is small, Spark broadcasts it and no salting is needed. Otherwise ``df`` is checked
    for hot keys first. Each hot key's rows are salted by their ``spread_by`` columns and its ``table``
    rows are replicated once per salt; all other keys join as usual. The salt is deterministic, so a
    recomputed task sends its rows to the same partitions. ``how`` must be ``inner`` or a left join type.
    Pass ``sized_by`` to count keys on a cheaper upstream source of ``df``. An empty ``spread_by``
    declares that there are no hot keys and skips detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    needs_skew_check = (
        spread_by
        and not is_broadcastable(table)
        and (_is_exploded(df) or not is_broadcastable(df))
    )
    hot_keys = (
        detect_hot_keys(df if sized_by is None else sized_by, keys)
        if needs_skew_check
        else {}
    )
    if not hot_keys:
        return df.join(table, list(keys), how)

    num_buckets = _salt_bucket_count(keys, hot_keys)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_buckets))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
