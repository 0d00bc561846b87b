"""Crash-safe appends, overwrites and upserts for Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from threading import RLock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.dates import is_in_dates
from batchgate.operators.keyed import (
    collect_distinct_dates,
    split_by_key_filter,
    anti_join,
)
from batchgate.operators.skew import (
    is_broadcastable,
    fits_single_task,
    ensure_parallelism,
)
from batchgate.storage.folder import Folder
from batchgate.storage.lease import lease
from batchgate.storage.partitions import BUCKET_COLUMN, Partitioning, is_in
from batchgate.storage.scratch import frozen_and_measured, write_temp_parquet

# An upsert compacts files below this size with its new rows, so that small files do not accumulate.
MIN_COPIED_FILE_BYTES = 2 * 2**20

_READY_MARKER = "ready"
_PUBLISHED_MARKER = "published"


class StoredTable:
    """A writable Parquet table. Get one from ``Namespace.table``.

    Parquet has no transactions, so writers are serialized with a lease. Spark overwrites a partition
    by deleting it and then moving the new files in, so a rewrite first stages the new rows next to
    the table. If a rewrite is interrupted, the next writer completes it.
    """

    def __init__(
        self, name: str, partitioning: Partitioning, namespace_root: Folder
    ) -> None:
        self.spark = namespace_root.spark
        self.name = name
        self.spec = partitioning.spec
        self.partitioning = partitioning
        self._folder = namespace_root / self.spec.name
        self._staging = namespace_root / f"_staging/{self.spec.name}"
        self._writers = namespace_root / f"_writers/{self.spec.name}"
        self._last_write = namespace_root / f"_last_write/{self.spec.name}"
        self._turn = RLock()
        self._is_held = False

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the write lock. Every write takes it; callers must hold it across a read-modify-write."""
        with self._turn:
            if self._is_held:
                yield
                return
            with lease(self._writers):
                self._register_new_partitions()
                for stage in self._unfinished_stages():
                    self._publish(stage)
                self._is_held = True
                try:
                    yield
                finally:
                    self._is_held = False

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by date. Unfinished rewrites are read from staging."""
        if not self._is_held:
            self._register_new_partitions()
        df = self._scan()
        for stage in [] if self._is_held else self._unfinished_stages():
            staged_df = self._staged_rows(stage)
            if self.spec.partition_by:
                is_replaced = self.partitioning.is_stored_in(
                    self._noted_partitions(stage)[0]
                )
                staged_df = self._scan(~is_replaced).unionByName(staged_df)
            df = staged_df
        return (
            df
            if dates is None
            else df.filter(is_in_dates(dates, self.spec.partition_by))
        )

    def dates(self) -> set[date]:
        """Return the dates that have a partition."""
        with self.exclusive():
            return self.partitioning.dates(self._partitions())

    def last_write(self) -> int | None:
        """Return a watched table's change token, which is updated on every write by any writer."""
        return self._last_write.changed_at()

    def append(self, df: DataFrame) -> None:
        """Append rows. A null in a required column fails the write, and nothing is stored."""
        with self.exclusive():
            self._insert(self._checked(df), overwrite=False)

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table yet, so that replays are idempotent."""
        with self.exclusive():
            if self.dates():
                existing_df = self.read(
                    collect_distinct_dates(df, self.spec.partition_by)
                )
                df = anti_join(df, existing_df, key_cols)
            self.append(df)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        replacing: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Replace all existing rows for each key in ``df``, and insert the rows with new keys.

        Only partitions that contain a matching key are rewritten; the others are appended to.
        ``key_cols`` must include the date and bucketing columns, and ``df`` must not read from this
        table. Pass ``replacing`` to supply the keys separately when ``df`` is expensive to compute or
        some keys should be deleted. Passing the keys' partition ids as ``partitions`` saves a scan.
        """
        keys_df = (df if replacing is None else replacing).select(*key_cols)
        with self.exclusive(), ExitStack() as stack:
            existing_ids = self._partitions()
            if partitions is None:
                partitions = self._partitions_of(keys_df) if existing_ids else ()
            keys_df, matched_ids = self._matches(
                keys_df, existing_ids.intersection(partitions), stack
            )
            if not matched_ids:
                self.append(df)
                return
            # Route null dates to the rewrite, which rejects them before anything is modified.
            is_unmatched = is_in(
                self.partitioning.number_of_key(), matched_ids
            ).eqNullSafe(False)
            self._merge(
                df.filter(~is_unmatched).select(*self.spec.columns),
                keys_df,
                matched_ids,
            )
            if replacing is not None or matched_ids != set(partitions):
                self.append(df.filter(is_unmatched))

    def overwrite(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given dates with ``df``, which must be recomputable after a crash."""
        with self.exclusive():
            if self.dates().isdisjoint(dates):
                self._insert(self._checked(df, dates), overwrite=True)
            else:
                self.rewrite(df, dates)

    def rewrite(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Atomically replace the given dates, or the whole table. ``df`` may read from this table."""
        with self.exclusive():
            date_of = self.partitioning.date_of
            replaced_ids = {
                pid
                for pid in self._partitions()
                if dates is None or date_of(pid) in dates
            }
            self._replace(self._checked(df, dates), replaced_ids)

    def _merge(self, df: DataFrame, keys_df: DataFrame, partitions: set[int]) -> None:
        """Rewrite the given partitions, replacing the rows that match ``keys_df`` with ``df``.

        Existing rows are already grouped by partition, so those known to be unaffected are copied
        without a shuffle, unless their files are small enough to compact.
        """
        existing_df = self._scan(self.partitioning.is_stored_in(partitions))
        if is_broadcastable(existing_df):
            merged_df = anti_join(existing_df, keys_df, keys_df.columns).unionByName(df)
            self._replace(self._checked(merged_df), partitions)
            return
        candidates_df, unchanged_df = split_by_key_filter(
            existing_df, keys_df, keys_df.columns
        )
        is_large_file = F.col("_metadata.file_size") >= MIN_COPIED_FILE_BYTES
        retained_df = anti_join(candidates_df, keys_df, keys_df.columns).unionByName(
            unchanged_df.filter(~is_large_file)
        )
        shuffled_df = self._checked(retained_df.unionByName(df)).withColumn(
            BUCKET_COLUMN, self.partitioning.bucket_of_key()
        )
        shuffled_df = shuffled_df.hint("rebalance", *self.partitioning.columns).drop(
            BUCKET_COLUMN
        )
        self._replace(
            self._checked(unchanged_df.filter(is_large_file)).unionByName(shuffled_df),
            partitions,
            is_grouped=True,
        )

    def _replace(
        self, df: DataFrame, replaced_ids: set[int], is_grouped: bool = False
    ) -> None:
        stage = self._staging.new_child("rewrite")
        partition_id = (
            self.partitioning.number_of_key()
            if self.spec.partition_by
            else F.lit(None).cast("bigint")
        )
        try:
            metrics = write_temp_parquet(
                df, f"{stage.path}/rows", partitions=F.collect_set(partition_id)
            )
        except Exception:
            stage.remove()
            raise
        written_ids = metrics["partitions"] or ()
        id_sets = (
            replaced_ids.union(written_ids),
            replaced_ids.difference(written_ids),
        )
        stage.write_note(
            _READY_MARKER, "\n".join(" ".join(map(str, ids)) for ids in id_sets)
        )
        self._publish(stage, is_grouped)
        stage.remove()

    def _partitions(self) -> set[int]:
        if not self.spec.partition_by:
            return set()
        return {
            self.partitioning.parse(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _register_new_partitions(self) -> None:
        """Recover partitions added by other writers, which a session-scoped catalog does not track."""
        pattern = "/".join(f"{name}=*" for name in self.partitioning.columns)
        if (
            pattern
            and (count := self._folder.count_matches(pattern))
            and count != len(self._partitions())
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def _partitions_of(self, keys_df: DataFrame) -> set[int]:
        return set(
            keys_df.agg(F.collect_set(self.partitioning.number_of_key())).collect()[0][
                0
            ]
        )

    def _matches(
        self, keys_df: DataFrame, partitions: set[int], stack: ExitStack
    ) -> tuple[DataFrame, set[int]]:
        """Return the keys (only existing ones if too large to broadcast) and the matching partition ids."""
        if not partitions:
            return keys_df, set()
        existing_df = self._scan(self.partitioning.is_stored_in(partitions)).select(
            *keys_df.columns
        )
        if is_broadcastable(keys_df):
            return keys_df, self._partitions_of(
                existing_df.join(keys_df, keys_df.columns, "left_semi")
            )
        partition_id = self.partitioning.number_of_key()
        keys_df = keys_df.filter(is_in(partition_id, partitions))
        candidates_df, _ = split_by_key_filter(existing_df, keys_df, keys_df.columns)
        matched_df = candidates_df.distinct().join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        matched_df, metrics = stack.enter_context(
            frozen_and_measured(matched_df, partitions=F.collect_set(partition_id))
        )
        return matched_df, set(metrics["partitions"] or ())

    def _scan(self, partitions: Column | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.read.table(self.name)
        return (df if partitions is None else df.filter(partitions)).selectExpr(
            *self.spec.columns
        )

    def _unfinished_stages(self) -> list[Folder]:
        stages = self._staging.children()
        return [
            stage
            for stage in stages
            if (stage / _READY_MARKER).exists()
            and not (stage / _PUBLISHED_MARKER).exists()
        ]

    def _staged_rows(self, stage: Folder) -> DataFrame:
        return self.spark.read.schema(self.spec.ddl).parquet(f"{stage.path}/rows")

    @staticmethod
    def _noted_partitions(stage: Folder) -> list[set[int]]:
        """Return the partition ids that a staged rewrite replaces, and the subset that it leaves empty."""
        return [
            set(map(int, line.split()))
            for line in stage.read_note(_READY_MARKER).split("\n")
        ]

    def _publish(self, stage: Folder, is_grouped: bool = False) -> None:
        self._insert(self._staged_rows(stage), overwrite=True, is_grouped=is_grouped)
        for emptied_id in self._noted_partitions(stage)[1]:
            self._overwrite_with_nothing(emptied_id)
        stage.write_note(_PUBLISHED_MARKER)

    def _overwrite_with_nothing(self, partition_id: int) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips partitions with no new rows."""
        nulls = ", ".join(["NULL"] * (len(self.spec.columns) - 1))
        partition_spec = self.partitioning.clause(partition_id)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} LIMIT 0"
        )

    def _insert(self, df: DataFrame, overwrite: bool, is_grouped: bool = False) -> None:
        """Insert ``df`` into the table. Set ``is_grouped`` if its rows are already grouped by partition."""
        if partition_cols := self.partitioning.columns:
            # insertInto resolves columns by position, with the partition columns last.
            df = df.withColumn(BUCKET_COLUMN, self.partitioning.bucket_of_key())
            df = df.selectExpr(
                *[name for name in self.spec.columns if name not in partition_cols],
                *partition_cols,
            )
            # Every case keeps the file count per partition low. Rebalancing also splits a large partition
            # across tasks, but for a small write it would leave a single task creating all the files.
            if fits_single_task(df):
                df = df.coalesce(1)
            elif is_broadcastable(df):
                df = ensure_parallelism(df, *partition_cols)
            elif not is_grouped:
                df = df.hint("rebalance", *partition_cols)
        df.write.insertInto(self.name, overwrite=overwrite)
        if self.spec.is_watched:
            self._last_write.touch()

    def _checked(
        self, df: DataFrame, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Cast to the declared schema, failing on a null required value or a date outside ``dates``."""
        table_name = self.spec.name
        partition_col = self.spec.partition_by
        select_exprs = []
        for name, data_type in self.spec.columns.items():
            expr = f"CAST({name} AS {data_type})"
            if name in self.spec.required or name == partition_col:
                expr = f"coalesce({expr}, raise_error('{table_name}.{name} cannot be null'))"
            select_exprs.append(f"{expr} AS {name}")
        df = df.selectExpr(*select_exprs)
        if dates is None:
            return df
        date_error = F.raise_error(
            f"{table_name}.{partition_col} is not a date being replaced"
        )
        validated_date = F.when(
            is_in_dates(dates, partition_col), F.col(partition_col)
        ).otherwise(date_error)
        return df.withColumn(partition_col, validated_date)
