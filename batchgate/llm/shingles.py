"""Word shingle sets, and a lossless prefilter that prunes most sets that have no near-duplicate.

Shingles are 64-bit hashes. A set can be similar to another only if few of its shingles are unique to it.
The prefilter checks shingles in a fixed part of the hash range against the whole corpus and assumes
that all others are shared. It can therefore produce false positives, but no false negatives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from batchgate.llm.arrays import (
    GOLDEN_RATIO,
    segment_unique,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sum,
)
from batchgate.llm.tasks import map_groups, map_texts
from batchgate.llm.texts import TextBuffer

POSTINGS_PER_BUCKET = 1 << 19
POSTING_BYTES = 8 << 20

_SEVERAL_SETS = 0
_CREDITS = ["set_key", "n_shared", "anchor"]


def build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    texts = TextBuffer.of(column).lowered()
    words = texts.words()
    offsets = sizes_to_offsets(words.per_text + width - 1)
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.per_text)] = texts.hashes(
        words.starts, words.lengths
    )
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO + padded_hashes[shift : shift + offsets[-1]]
        )
    sizes = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return segment_unique(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], sizes)]).view(np.int64), sizes
    )


def hash_sets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one hash per shingle set."""
    return segment_sum(shingles, sizes)


def _is_sampled(shingles: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Sample by hash at 1.8 times the fraction of unique shingles that the similarity threshold allows."""
    return shingles & 0xFFFF < 0x10000 * 1.8 * (100 - threshold_pct) / 100


def profile_sets(documents: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return each row's ``doc_id``, ``set_key``, ``n_shingles`` and sampled shingle count ``n_screened``."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = build_shingle_sets(batch["text"], width)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "set_key": hash_sets(shingles, sizes),
                "n_shingles": sizes,
                "n_screened": segment_sum(
                    _is_sampled(shingles, threshold_pct).astype(np.int64), sizes
                ),
            }
        )

    return map_texts(
        documents,
        profile_batch,
        "doc_id long, set_key long, n_shingles long, n_screened long",
    )


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per bucket, collecting its values from each column into a list."""
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.table({"bucket": unique_buckets, **list_columns})


def _find_shared(
    codes: np.ndarray, set_keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Deduplicate postings by code, and count the codes that each set shares with other sets."""
    order = np.argsort(codes)
    codes, set_keys = codes[order], set_keys[order]
    starts = np.flatnonzero(run_start_mask(codes))
    has_single_set = np.minimum.reduceat(set_keys, starts) == np.maximum.reduceat(
        set_keys, starts
    )
    owner_keys = np.where(has_single_set, set_keys[starts], _SEVERAL_SETS)
    is_shared = np.repeat(
        owner_keys == _SEVERAL_SETS, np.diff(starts, append=len(codes))
    )
    should_count = is_shared & (set_keys != _SEVERAL_SETS)
    keys, first_idx, counts = np.unique(
        set_keys[should_count], return_index=True, return_counts=True
    )
    shared_counts = _pack_by_bucket(
        keys % buckets,
        set_key=keys,
        n_shared=counts,
        anchor=codes[should_count][first_idx],
    )
    return codes[starts], owner_keys, shared_counts


def _sum_shared_counts(rows: pa.Table) -> pa.Table:
    shared_counts = pa.table({name: pc.list_flatten(rows[name]) for name in _CREDITS})
    totals = shared_counts.group_by("set_key", use_threads=False).aggregate(
        [("n_shared", "sum"), ("anchor", "min")]
    )
    return totals.rename_columns(_CREDITS)


def count_shared_shingles(
    documents: DataFrame, width: int, threshold_pct: int, num_sampled: int
) -> DataFrame:
    """Return, per ``set_key``, an upper bound ``n_shared`` on its sampled shingles that occur in other sets.

    ``anchor`` is a MinHash of those shingles and usually matches between similar sets. Sets that share
    none are omitted. Postings are deduplicated per batch slice, so frequent shingles do not skew buckets.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, math.ceil(num_sampled / POSTINGS_PER_BUCKET))

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = build_shingle_sets(batch["text"], width)
        in_sample = _is_sampled(shingles, threshold_pct)
        set_keys = hash_sets(shingles, sizes)[sizes_to_segment_ids(sizes)[in_sample]]
        shingles = shingles[in_sample]
        # A code packs a bucket ID with 32 bits of the shingle hash. Collisions only loosen the bound.
        codes = (mix64(shingles.view(np.uint64)) % buckets).view(np.int64) << 32
        codes, owner_keys, shared_counts = _find_shared(
            codes | shingles >> 32 & 0xFFFFFFFF, set_keys, buckets
        )
        postings = _pack_by_bucket(
            codes >> 32, codes=codes.astype(np.int32), holders=owner_keys
        )
        combined = pa.concat_tables(
            [shared_counts, postings], promote_options="default"
        )
        return pa.record_batch(
            [column.combine_chunks() for column in combined.columns],
            combined.column_names,
        )

    def count_shared_in_bucket(rows: pa.Table) -> pa.Table:
        codes, owner_keys = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("codes", "holders")
        )
        codes = np.int64(rows["bucket"][0].as_py() << 32) | codes.view(np.uint32)
        _, _, shared_counts = _find_shared(codes, owner_keys, buckets)
        return pa.concat_tables(
            [shared_counts, rows.select(shared_counts.column_names).drop_null()]
        )

    counts_schema = ", ".join(
        ["bucket long", *(f"{name} array<long>" for name in _CREDITS)]
    )
    postings_df = map_texts(
        documents,
        build_postings,
        f"{counts_schema}, codes array<int>, holders array<long>",
        POSTING_BYTES,
    )
    counts_df = map_groups(
        postings_df, ["bucket"], count_shared_in_bucket, counts_schema
    )
    return map_groups(
        counts_df,
        ["bucket"],
        _sum_shared_counts,
        ", ".join(f"{name} long" for name in _CREDITS),
    )
