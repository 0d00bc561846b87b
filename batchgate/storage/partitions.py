"""Partitioning of stored tables by date, then by a hash bucket of the key."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgate.functions.dates import is_in_dates
from batchgate.schemas import TableSpec

BUCKET_COLUMN = "key_bucket"

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Partitioning:
    """A table's partition layout. Each partition has an integer id that encodes its date and bucket.

    With a single bucket there is no bucket column, and the table is partitioned by date only.
    """

    spec: TableSpec
    buckets: int

    @property
    def columns(self) -> list[str]:
        if not self.spec.partition_by:
            return []
        return (
            [self.spec.partition_by, BUCKET_COLUMN]
            if self.buckets > 1
            else [self.spec.partition_by]
        )

    @property
    def ddl(self) -> str:
        return (
            f"{self.spec.ddl}, {BUCKET_COLUMN} int"
            if self.buckets > 1
            else self.spec.ddl
        )

    def bucket_of_key(self) -> Column:
        return (
            F.pmod(F.hash(*self.spec.bucket_by), self.buckets)
            if self.buckets > 1
            else F.lit(0)
        )

    def number_of_key(self) -> Column:
        """Compute a row's partition id from its date and key."""
        return self._number(self.bucket_of_key())

    def is_stored_in(self, ids: Collection[int]) -> Column:
        """Build a filter for these partition ids that uses only partition columns, to allow pruning."""
        partition_id = self._number(
            F.col(BUCKET_COLUMN) if self.buckets > 1 else F.lit(0)
        )
        return is_in_dates(self.dates(ids), self.spec.partition_by) & is_in(
            partition_id, ids
        )

    def dates(self, ids: Collection[int]) -> set[date]:
        return set(map(self.date_of, ids))

    def date_of(self, partition_id: int) -> date:
        return _EPOCH + timedelta(days=partition_id // self.buckets)

    def parse(self, path: str) -> int:
        """Parse a partition path from ``SHOW PARTITIONS`` into a partition id."""
        day, *bucket = (part.partition("=")[2] for part in path.split("/"))
        return (date.fromisoformat(day) - _EPOCH).days * self.buckets + sum(
            map(int, bucket)
        )

    def clause(self, partition_id: int) -> str:
        values = (self.date_of(partition_id).isoformat(), partition_id % self.buckets)
        return ", ".join(
            f"{name} = '{value}'" for name, value in zip(self.columns, values)
        )

    def _number(self, bucket: Column) -> Column:
        return (
            F.unix_date(self.spec.partition_by).cast("bigint") * self.buckets + bucket
        )


def is_in(column: Column, values: Collection[int]) -> Column:
    return column.isin(sorted(values)) if values else F.lit(False)
