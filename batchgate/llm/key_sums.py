"""Helpers for count-based models of any size: count keys in a corpus and sum key values per document."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import KeyIndex, to_list_array, run_start_mask, segment_sum
from batchgate.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_texts,
    iter_text_slices,
)
from batchgate.llm.texts import TextBuffer
from batchgate.storage.scratch import materialize

# Returns the concatenated 64-bit keys of a batch of texts and the number of keys per text.
KeyExtractor = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray]]

KEYS_PER_PARTIAL_COUNT = 1 << 22


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_keys(documents: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each ``key`` in the documents with its ``count``, pre-aggregating within each task."""

    def count_partition(batches: Batches) -> Batches:
        partial_counts = []
        for batch in iter_text_slices(batches):
            keys, _ = extract_keys(TextBuffer.of(batch["text"]))
            partial_counts.append(np.unique(keys.view(np.int64), return_counts=True))
            if (
                sum(len(keys) for keys, _ in partial_counts)
                > KEYS_PER_PARTIAL_COUNT // 2
            ):
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > KEYS_PER_PARTIAL_COUNT // 4:
                    yield pa.record_batch(
                        list(partial_counts.pop()), names=["key", "count"]
                    )
        if partial_counts:
            yield pa.record_batch(
                list(_merge_counts(partial_counts)), names=["key", "count"]
            )

    partition_counts = map_batches(
        select_id_and_text(documents), count_partition, "key long, count long"
    )
    return partition_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _select_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` frequent keys, using a histogram to avoid sorting all keys in one task."""
    bucket = F.floor(F.log2("count") * 8)
    min_bucket = None
    for row in (
        counts.groupBy(bucket.alias("grade")).count().orderBy(F.desc("grade")).take(512)
    ):
        limit -= row["count"]
        if limit < 0:
            break
        min_bucket = row.grade
    return counts.filter(bucket >= F.lit(min_bucket)).select("key")


def sum_key_values(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    counts: DataFrame,
    add_values: Callable[[DataFrame], DataFrame],
    broadcast_keys: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_keys`` and the sum of each value over its keys for each row of ``documents``.

    ``add_values`` adds double columns to a DataFrame of distinct keys, which may be absent from
    ``counts``. Values for at most ``broadcast_keys`` frequent keys are broadcast and summed during the
    scan. All other occurrences are joined to their values, so the limit affects cost but not the result.
    """
    frequent_values = add_values(
        _select_frequent_keys(counts, broadcast_keys)
    ).toArrow()
    value_cols = [name for name in frequent_values.column_names if name != "key"]
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            KeyIndex(frequent_values["key"].to_numpy()),
            {name: np.append(frequent_values[name], 0.0) for name in value_cols},
        )
    )

    def sum_frequent_values(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, values = broadcast_lookup.value
        keys, sizes = extract_keys(TextBuffer.of(batch["text"]))
        positions = index.find(keys)
        rare_indices = np.flatnonzero(positions < 0)
        rare_sizes = np.diff(np.searchsorted(rare_indices, np.cumsum(sizes)), prepend=0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_keys": sizes,
                "rare": to_list_array(keys[rare_indices].view(np.int64), rare_sizes),
                **{
                    name: segment_sum(values[name][positions], sizes)
                    for name in value_cols
                },
            }
        )

    schema = ", ".join(
        [
            "doc_id long, n_keys long, rare array<long>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partial_sums = map_texts(select_id_and_text(documents), sum_frequent_values, schema)
    # Materialize the row ids so that a recomputed task cannot change them.
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    occurrences = partial_sums.select("row", F.explode("rare").alias("key"))
    # Materializing both join sides lets Spark split a key that is rare in the model but skewed here.
    rare_values = materialize(add_values(occurrences.select("key").distinct()))
    rare_terms = occurrences.join(rare_values, "key").drop("key")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_terms, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_keys").alias("n_keys"),
            *[F.sum(name).alias(name) for name in value_cols],
        )
        .drop("row")
    )
