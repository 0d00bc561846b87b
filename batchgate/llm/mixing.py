"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source is treated as a stream of words: its documents in a seeded order, repeated once per epoch
and split into fixed-size blocks. Blocks are allocated to sources by highest quotient. Raising the total
never reduces an allocation (house monotonicity), so apportioning cumulatively over the shards gives each
shard integer quotas that preserve the mixture. Each shard starts reading where the previous one ended.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.texts import WORD_PATTERN
from batchgate.operators.ordered import RunningSum, with_window_measures
from batchgate.operators.sieve import get_unique_column_name
from batchgate.storage.scratch import materialize

# The plan holds one quota per source and shard. It is built on the driver and broadcast.
MAX_QUOTAS = 1 << 20

Source = str | None


@dataclass(frozen=True)
class MixPlan:
    """Each source's actual and target word counts, and its per-shard ``quotas`` in blocks."""

    sources: list[Source]
    sizes: np.ndarray
    targets: np.ndarray
    quotas: np.ndarray
    block_words: int
    max_epochs: int


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null text) for each row."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return materialize(
        documents.select(
            "doc_id",
            F.col("source").cast("string"),
            word_count.cast("long").alias("size"),
        )
    )


def collect_source_sizes(sizes_df: DataFrame) -> dict[Source, int]:
    """Collect word counts per source, in code point order. Null is a separate source and sorts last."""
    totals = sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_QUOTAS + 1)
    if len(totals) > MAX_QUOTAS:
        raise ValueError(f"A mix cannot have more than {MAX_QUOTAS} sources")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def allocate_capped_shares(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a limit to the uncapped shares."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return shares


def apportion_sainte_lague(
    weights: np.ndarray, total: int, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` units by highest quotient ``weights / (2 * allocated + 1)``, capped at ``limits``.

    Ties go to the lowest index. Bisection finds a common quotient threshold for the bulk of the
    allocation, so only the last few units are assigned one at a time.
    """
    limits = np.where(weights > 0, limits, 0)
    if total >= limits.sum():
        return limits

    def allocate_above(quotient: float) -> np.ndarray:
        return np.minimum(np.ceil((weights / quotient - 1) / 2), limits).astype(
            np.int64
        )

    low, high = 0.0, float(weights.max())
    while high - low > high * 1e-14:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if allocate_above(middle).sum() > total else (low, middle)
        )
    allocated = allocate_above(high * (1 + 1e-13))
    for _ in range(total - allocated.sum()):
        allocated[
            np.where(allocated < limits, weights / (2 * allocated + 1), -1).argmax()
        ] += 1
    return allocated


def plan_mix(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    *,
    max_epochs: int = 2,
    shards: int = 8,
    block_words: int = 32,
) -> MixPlan:
    """Apportion ``total_words`` by ``weights``, using each source at most ``max_epochs`` times.

    Missing weights default to zero. If the sources cannot supply the total, the mix is smaller.
    """
    if (
        min(max_epochs, shards, block_words) < 1
        or min([total_words, *weights.values()]) < 0
    ):
        raise ValueError(
            "Epochs, shards and block length must be positive, and no weight or total negative"
        )
    if len(sizes) * shards > MAX_QUOTAS:
        raise ValueError(f"Sources times shards cannot exceed {MAX_QUOTAS}")
    word_counts = np.array(list(sizes.values()), np.int64)
    source_weights = np.array([weights.get(source, 0) for source in sizes], float)
    targets = allocate_capped_shares(
        total_words, source_weights, max_epochs * word_counts
    )
    total_blocks = round(targets.sum() / block_words)
    max_blocks = -(-max_epochs * word_counts // block_words)
    cumulative = [
        apportion_sainte_lague(targets, total_blocks * shard // shards, max_blocks)
        for shard in range(shards + 1)
    ]
    return MixPlan(
        list(sizes),
        word_counts,
        targets,
        np.diff(cumulative, axis=0).T,
        block_words,
        max_epochs,
    )


def _sampling_key(seed: Column) -> Column:
    """Return the seeded hash that orders documents within a source."""
    return F.xxhash64(seed, "doc_id")


def select_blocks(sizes_df: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``pieces``, ``taken`` and ``seed`` to ``compute_document_sizes`` output.

    Each piece is a span of ``words`` words starting at ``first_word``, assigned to a ``shard`` in an
    ``epoch``; ``taken`` is their total word count. Rows without words have no pieces, and duplicate rows
    count separately. The plan must be built from the same rows. Results are deterministic for a given seed.
    """
    bounds = np.cumsum(np.pad(plan.quotas, [(0, 0), (1, 0)]), axis=1) * plan.block_words
    plan_columns = {
        "planned": pa.array(plan.sources, pa.string()),
        "stream": np.arange(len(plan.sources)),
        "source_size": plan.sizes,
        "target": plan.targets,
        "bounds": pa.array(list(bounds), pa.list_(pa.int64())),
    }
    plan_df = F.broadcast(sizes_df.sparkSession.createDataFrame(pa.table(plan_columns)))
    keyed_df = sizes_df.join(plan_df, F.expr("source <=> planned")).select(
        *sizes_df.columns, "stream", _sampling_key(F.lit(seed)).alias("draw")
    )
    cumulative_df = with_window_measures(
        keyed_df, ["stream"], ["draw", "doc_id", "size"], filled=RunningSum("size")
    )

    doc_start = "(epoch * source_size + filled - size)"
    start = f"greatest({doc_start}, bounds[shard])"
    end = f"least({doc_start} + size, bounds[shard + 1])"
    piece_fields = f"shard AS shard, epoch AS epoch, {start} - {doc_start} AS first_word, {end} - {start} AS words"
    overlapping_shards = (
        f"filter(sequence(0, size(bounds) - 2), shard -> {start} < {end})"
    )
    epoch_pieces = f"transform({overlapping_shards}, shard -> struct({piece_fields}))"
    pieces_expr = f"flatten(transform(sequence(0, {plan.max_epochs - 1}), epoch -> {epoch_pieces})) AS pieces"
    return (
        cumulative_df.join(plan_df, "stream")
        .selectExpr(*sizes_df.columns, "source_size", "target", pieces_expr)
        .withColumn(
            "taken",
            F.expr("aggregate(pieces, 0L, (words, piece) -> words + piece.words)"),
        )
        .withColumn("seed", F.lit(seed))
    )


def resample_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Repeat each row, with all its columns, as many times as ``select_blocks`` selected it.

    ``selection`` must be the complete selection for these rows. Each source has at most one partially
    selected document, whose copy count is rounded to the nearest integer. Rows with the same source and
    ID, including nulls, get their mean copy count. Rows without words are dropped.

    Within a source, the copy count is constant up to a cutoff sampling key and one lower after it.
    Only the cutoffs are broadcast, one row per source, which avoids shuffling the text.
    """
    cutoff_col = get_unique_column_name(documents, "cut")
    copy_col = get_unique_column_name(documents, "copy")
    cutoffs_df = materialize(
        selection.filter("size > 0")
        .groupBy("source", "seed", _sampling_key(F.col("seed")).alias("draw"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
        .groupBy("source")
        .agg(F.max(F.struct("copies", "draw", "seed", "source")).alias(cutoff_col))
        .select(cutoff_col)
    )
    cutoff = F.col(cutoff_col)
    num_copies = cutoff["copies"] - (
        _sampling_key(cutoff["seed"]) > cutoff["draw"]
    ).cast("int")
    return (
        documents.filter(F.col("text").rlike(WORD_PATTERN))
        .join(
            F.broadcast(cutoffs_df),
            F.col("source").cast("string").eqNullSafe(cutoff["source"]),
        )
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), num_copies)))
        .drop(cutoff_col, copy_col)
    )
