"""Small-file compaction for the tables that streams and gate runs append to."""

from __future__ import annotations

from datetime import date

from batchgate.operators.keyed import collect_distinct_dates
from batchgate.storage.table import StoredTable

SMALL_FILE_BYTES = 8 * 2**20


def compact_table(table: StoredTable, tolerated: int = 1) -> list[date]:
    """Compact and return the dates on which a partition has more than ``tolerated`` small files."""
    with table.exclusive():
        small_files = (
            table.read()
            .filter(f"_metadata.file_size < {SMALL_FILE_BYTES}")
            .select(
                table.spec.partition_by,
                table.partitioning.number_of_key().alias("number"),
                "_metadata.file_path",
            )
            .distinct()
        )
        to_compact = (
            small_files.groupBy(table.spec.partition_by, "number")
            .count()
            .filter(f"count > {tolerated}")
        )
        if dates := collect_distinct_dates(to_compact, table.spec.partition_by):
            table.rewrite(table.read(dates), dates)
    return dates
