"""Skew-tolerant running aggregates and lag/lead values that can split a key across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.skew import (
    detect_hot_keys,
    is_broadcastable,
    get_shuffle_partitions,
)
from batchgate.storage.scratch import materialize


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum through the current row. The column must not contain nulls."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, carry_col: str) -> Column:
        return local_value + F.coalesce(carry_col, F.lit(0))


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum of a column through the current row, ignoring nulls."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.max(self.column)

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.max(summary_col).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, carry_col: str) -> Column:
        return F.greatest(local_value, carry_col)


@dataclass(frozen=True)
class PreviousValue:
    """Last non-null value of a column before the current row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(self.column, ignorenulls=True).over(preceding_window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.max_by(self.column, F.when(F.col(self.column).isNotNull(), sort_key))

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return PreviousValue(summary_col).over(summary_window)

    def combine(self, local_value: Column, carry_col: str) -> Column:
        return F.coalesce(local_value, carry_col)


@dataclass(frozen=True)
class NextValue:
    """First non-null value of a column after the current row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        # An unbounded following frame would be recomputed for every row.
        return F.expr(f"lead({self.column}) IGNORE NULLS").over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.min_by(self.column, F.when(F.col(self.column).isNotNull(), sort_key))

    def carried(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return NextValue(summary_col).over(summary_window)

    def combine(self, local_value: Column, carry_col: str) -> Column:
        return F.coalesce(local_value, carry_col)


WindowMeasure = RunningSum | RunningMax | PreviousValue | NextValue


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per window measure, partitioned by ``keys`` (if any) and ordered by ``order_by``.

    Keys must not be null, and ``order_by`` must be unique within a key. Uses a regular window unless
    a key is hot or there are no keys. Pass ``sized_by`` to detect hot keys on a cheaper upstream
    source of ``df``.
    """
    if keys and not detect_hot_keys(df if sized_by is None else sized_by, keys):
        window = Window.partitionBy(*prepend_hash_key(*keys)).orderBy(*order_by)
        return df.withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )
    return _with_range_partitioned_measures(df, keys, order_by, measures)


def _with_range_partitioned_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute measures within balanced range partitions, then carry values across partition boundaries."""
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(df)
        else get_shuffle_partitions(spark)
    )
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    # Range boundaries vary between evaluations, so materialize the partition assignments once.
    materialized = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    carry_cols = {name: f"_carried_{name}" for name in measures}

    summaries = materialized.groupBy("_slice", *keys).agg(
        *[
            measure.of_slice(F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        ]
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_values = summaries.select(
        "_slice",
        *keys,
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *[
            measure.carried(name, summary_window).alias(carry_cols[name])
            for name, measure in measures.items()
        ],
    )
    # Only a partition's first and last keys can span partitions, so at most two rows per partition are broadcast.
    boundary_values = F.broadcast(carry_values.filter("_slices > 1").drop("_slices"))

    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    return (
        materialized.repartitionById(num_partitions, "_slice")
        .join(boundary_values, ["_slice", *keys], "left")
        .select(
            *df.columns,
            *[
                measure.combine(measure.over(local_window), carry_cols[name]).alias(
                    name
                )
                for name, measure in measures.items()
            ],
        )
    )
