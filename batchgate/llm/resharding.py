"""Reshard Parquet document files while minimizing the number of bytes moved.

A *layout* maps each file to a shard. Files are split into blocks, a min-cost flow is solved from the
current shard sizes to the target capacities, and blocks are assigned according to that flow. Only files
with a reassigned block are rewritten, to a new folder and without a shuffle. Existing files are never
modified or deleted, so the old layout stays valid until its readers have migrated.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchgate.llm.transport import solve_min_cost_flow
from batchgate.operators.sieve import get_unique_column_name

BLOCKS_PER_SHARD = 512
# These limits bound the broadcast plan (one entry per file and block) and the shard-to-shard flow matrix.
MAX_FILES = 1 << 20
MAX_SHARDS = 1024


@dataclass(frozen=True)
class ShardLayout:
    """A mapping from Parquet file URI to shard ID (``shards``), with the files' ``schema``."""

    shards: Mapping[str, int]
    schema: StructType

    def __post_init__(self) -> None:
        if len(self.shards) > MAX_FILES or not set(self.shards.values()) <= set(
            range(MAX_SHARDS)
        ):
            raise ValueError(
                f"A layout has at most {MAX_FILES} files, in shards 0 to {MAX_SHARDS - 1}"
            )

    @classmethod
    def of_folder(
        cls, spark: SparkSession, path: str, shards: int = MAX_SHARDS
    ) -> ShardLayout:
        """Build a layout for an existing table, assigning files to shards round-robin in name order."""
        df = spark.read.parquet(path)
        files = sorted(df.inputFiles())
        return cls(
            {file: index % shards for index, file in enumerate(files)}, df.schema
        )

    def read(self, spark: SparkSession, *columns: Column | str) -> DataFrame:
        """Read the files, returning each row's ``shard`` followed by ``columns``."""
        df, label_col = _read_with_file_labels(
            spark, self.schema, {file: [n] for file, n in self.shards.items()}
        )
        return df.select(label_col[0].cast("int").alias("shard"), *columns)


@dataclass(frozen=True)
class ReshardResult:
    """The new ``layout`` and a matrix of bytes transferred from source (row) to target (column) shards."""

    layout: ShardLayout
    transfers: np.ndarray

    @property
    def moved_bytes(self) -> int:
        return int(self.transfers.sum() - self.transfers.trace())


def document_size() -> Column:
    """Return the text length in bytes plus one, so that empty and null texts have a nonzero size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _read_with_file_labels(
    spark: SparkSession, schema: StructType, labels: Mapping[str, list[int]]
) -> tuple[DataFrame, Column]:
    """Read the files in ``labels``; return the DataFrame and a column of each row's source file labels."""
    df = spark.read.schema(schema).parquet(*map(unquote, labels))
    uri_col = get_unique_column_name(df, "uri")
    label_col = get_unique_column_name(df, "label")
    lookup = {
        uri_col: pa.array(iter(labels), pa.string()),
        label_col: pa.array(labels.values(), pa.list_(pa.int64())),
    }
    # Normalize the join keys: Spark formats hostless URIs with either one slash or three.
    left_key, right_key = (
        F.regexp_replace(name, ":/+", ":/") for name in ("_metadata.file_path", uri_col)
    )
    labelled_df = df.join(
        F.broadcast(spark.createDataFrame(pa.table(lookup))),
        left_key == right_key,
        "left",
    )
    return labelled_df, F.coalesce(
        label_col, F.raise_error("A layout must name files as inputFiles() does")
    )


class _FileBlocks:
    """Splits each file into blocks by text hash, so that identical texts within a file stay co-located.

    The upper 32 bits of a block ID hold the file index. To limit skew, rows in a block larger than half
    the average target shard are redistributed across the file's blocks by a hash of the row index.
    """

    def __init__(
        self, spark: SparkSession, layout: ShardLayout, num_target_shards: int
    ) -> None:
        self._spark = spark
        self._layout = layout
        self._files = list(layout.shards)
        files_per_shard = Counter(layout.shards.values())
        blocks_per_shard = BLOCKS_PER_SHARD * max(
            1, num_target_shards / max(1, len(files_per_shard))
        )
        self._labels = {
            file: [index, math.ceil(blocks_per_shard / files_per_shard[shard])]
            for index, (file, shard) in enumerate(layout.shards.items())
        }
        self._dissolved: list[int] = []
        self.sizes = self._measure()
        max_block_size = sum(self.sizes.values()) / num_target_shards / 2
        self._dissolved = [
            block for block, size in self.sizes.items() if size > max_block_size
        ]
        if self._dissolved:
            self.sizes = self._measure()

    def file_of(self, block: int) -> str:
        return self._files[block >> 32]

    def shard_of(self, block: int) -> int:
        return self._layout.shards[self.file_of(block)]

    def rewrite(
        self, files: Collection[str], targets: Mapping[int, int], output_path: str
    ) -> dict[str, int]:
        """Rewrite ``files`` partitioned by target shard and return the shard ID of each new file."""
        df, block_id = self._read(files)
        block_col = get_unique_column_name(df, "block")
        shard_col = get_unique_column_name(df, "shard")
        plan_df = self._spark.createDataFrame(
            pa.table({block_col: list(targets), shard_col: list(targets.values())})
        )
        assigned_df = df.join(F.broadcast(plan_df), block_id == F.col(block_col))
        temp_cols = set(assigned_df.columns) - {*self._layout.schema.names, shard_col}
        assigned_df.drop(*temp_cols).write.partitionBy(shard_col).parquet(output_path)
        output_files = (
            self._spark.read.schema(self._layout.schema)
            .parquet(output_path)
            .inputFiles()
        )
        return {
            file: int(file.rsplit("/", 2)[1].partition("=")[2])
            for file in sorted(output_files)
        }

    def _measure(self) -> dict[int, int]:
        df, block_id = self._read(self._files)
        return dict(sorted(df.groupBy(block_id).agg(F.sum(document_size())).collect()))

    def _read(self, files: Iterable[str]) -> tuple[DataFrame, Column]:
        labels = {file: self._labels[file] for file in files}
        df, label_col = _read_with_file_labels(self._spark, self._layout.schema, labels)
        id_by_text, id_by_row_index = (
            F.shiftleft(label_col[0], 32) + F.pmod(F.xxhash64(column), label_col[1])
            for column in ("text", "_metadata.row_index")
        )
        return df, F.when(id_by_text.isin(self._dissolved), id_by_row_index).otherwise(
            id_by_text
        )


def _assign_blocks_to_shards(blocks: _FileBlocks, flows: np.ndarray) -> dict[int, int]:
    """Return the target shard of each block.

    Whole files stay in their current shard as long as they fit. The other blocks are assigned greedily,
    largest first, to the target with the most remaining flow from their source shard.
    """
    remaining_flow = flows.copy()
    targets = {}
    sizes_by_file = defaultdict(dict)
    for block, size in blocks.sizes.items():
        sizes_by_file[blocks.file_of(block)][block] = size
    for block_sizes in sorted(
        sizes_by_file.values(), key=lambda sizes: -sum(sizes.values())
    ):
        shard = blocks.shard_of(min(block_sizes))
        size = sum(block_sizes.values())
        if shard < remaining_flow.shape[1] and size <= remaining_flow[shard, shard]:
            remaining_flow[shard, shard] -= size
            targets.update(dict.fromkeys(block_sizes, shard))
    for block in sorted(
        blocks.sizes.keys() - targets.keys(),
        key=lambda block: (-blocks.sizes[block], block),
    ):
        shard = blocks.shard_of(block)
        targets[block] = int(remaining_flow[shard].argmax())
        remaining_flow[shard, targets[block]] -= blocks.sizes[block]
    return targets


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: Sequence[float],
    output_path: str,
    cost_fn: Callable[[int, int], int] = lambda src, dst: src != dst,
) -> ReshardResult:
    """Rebalance shards in proportion to ``capacities``, rewriting affected files to a new ``output_path``.

    ``cost_fn`` returns the per-byte cost of moving data from a source shard to a target shard; by default,
    all moves cost the same. Shard sizes, measured by ``document_size``, are within a few blocks of their
    targets. Every row, including nulls and duplicates, ends up in exactly one shard with all its columns.
    """
    if (
        not 0 < len(capacities) <= MAX_SHARDS
        or min(capacities) < 0
        or sum(capacities) <= 0
    ):
        raise ValueError(
            f"Give 1 to {MAX_SHARDS} capacities, none negative and not all zero"
        )
    blocks = _FileBlocks(spark, layout, len(capacities))
    supplies = np.zeros(max(layout.shards.values(), default=0) + 1, np.int64)
    for block, size in blocks.sizes.items():
        supplies[blocks.shard_of(block)] += size
    scale = int(supplies.sum()) / sum(map(Fraction, capacities))
    quotas = np.array(
        [math.ceil(Fraction(capacity) * scale) for capacity in capacities]
    )
    costs = np.array(
        [
            [cost_fn(src, dst) for dst in range(len(quotas))]
            for src in range(len(supplies))
        ],
        int,
    )
    targets = _assign_blocks_to_shards(
        blocks, solve_min_cost_flow(supplies, quotas, costs)
    )

    transfers = np.zeros_like(costs)
    affected_files = set()
    for block, target in targets.items():
        transfers[blocks.shard_of(block), target] += blocks.sizes[block]
        if target != blocks.shard_of(block):
            affected_files.add(blocks.file_of(block))
    unchanged = {
        file: n
        for file, n in layout.shards.items()
        if file not in affected_files and n < len(quotas)
    }
    rewritten = (
        blocks.rewrite(sorted(affected_files), targets, output_path)
        if affected_files
        else {}
    )
    return ReshardResult(ShardLayout(unchanged | rewritten, layout.schema), transfers)
