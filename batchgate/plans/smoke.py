"""Smoke test that source tables exist and are populated."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.schemas import TableSpec
from batchgate.sources.literals import create_literal_df

logger = logging.getLogger(__name__)

ROW_THRESHOLD = 5


def check_row_counts(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    read_table: Callable[[TableSpec], DataFrame],
    threshold: int = ROW_THRESHOLD,
) -> DataFrame:
    """Return each table's ``row_count`` and a ``passed`` flag that is true if it exceeds ``threshold``.

    Unreadable tables fail the check with a null count.
    """

    def count_rows(table: TableSpec) -> DataFrame:
        try:
            df = read_table(table)
            df.first()
        except (PySparkException, Py4JJavaError) as error:
            logger.error("%s cannot be read: %s", table.name, error)
            fallback_rows = [{"table_name": table.name}]
            return create_literal_df(
                spark, fallback_rows, "table_name string, row_count bigint"
            )
        return df.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )

    counts = reduce(DataFrame.unionByName, map(count_rows, tables))
    return counts.withColumn(
        "passed", (F.col("row_count") > threshold).eqNullSafe(True)
    )
