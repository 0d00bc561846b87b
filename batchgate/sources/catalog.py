"""Helpers for reading catalog tables by name."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PREVIEW_ROWS = 5


@contextmanager
def selected_namespace(
    spark: SparkSession, catalog: str, schema: str
) -> Iterator[None]:
    """Set the session's current catalog and schema, restoring the previous values on exit."""
    previous_catalog = spark.catalog.currentCatalog()
    previous_schema = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentCatalog(catalog)
        spark.catalog.setCurrentDatabase(schema)
        yield
    finally:
        spark.catalog.setCurrentCatalog(previous_catalog)
        spark.catalog.setCurrentDatabase(previous_schema)


def scan_table(
    spark: SparkSession, table: str, *, catalog: str, schema: str
) -> DataFrame:
    """Read a full table, resolving an unqualified name against the given catalog and schema."""
    with selected_namespace(spark, catalog, schema):
        return spark.read.table(table)


def preview_table(
    spark: SparkSession,
    table: str,
    *,
    catalog: str,
    schema: str,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from a table."""
    return scan_table(spark, table, catalog=catalog, schema=schema).limit(num_rows)
