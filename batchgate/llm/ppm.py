"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest context it followed in training. Every longer observed context
contributes an escape probability, estimated by method D (Howard, 1993), and its bytes are excluded from
shorter contexts. The model is pretrained and static, so a byte's cost depends only on its *n-gram*: the
context and the byte, packed into one integer with the oldest byte least significant.

The context trie is keyed from the most recent byte backwards. Its top levels (the trunk) are broadcast.
The subtrees below them, each at most three bytes deep, are hash-partitioned across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import KeyIndex, sizes_to_offsets, concat_ranges, segment_sum
from batchgate.llm.key_sums import count_keys, sum_key_values
from batchgate.llm.tasks import map_groups
from batchgate.llm.texts import (
    LOW_BYTE_MASKS,
    TextBuffer,
    uint64_windows,
    is_whitespace,
)
from batchgate.operators.skew import get_shuffle_partitions
from batchgate.storage.scratch import materialize

# Up to this order, each level of the trunk or of a subtree has at most 256 ** 3 entries.
MAX_ORDER = 5
GRAMS_PER_TASK = 1 << 18

_SPACE, _END = ord(" "), ord("\n")


@dataclass(frozen=True)
class PpmModel:
    """The training ``count`` of each n-gram (``key``), from which lower-order counts are derived."""

    order: int
    counts: DataFrame

    @property
    def trunk_depth(self) -> int:
        return max(1, self.order - 2)


class _TrieLevel:
    """Trie nodes for contexts of a single length. Each entry is a (context, next byte) pair."""

    def __init__(
        self,
        depth: int,
        entries: np.ndarray,
        counts: np.ndarray,
        parent: _TrieLevel | None,
    ) -> None:
        contexts, node_indices = np.unique(
            entries & LOW_BYTE_MASKS[depth], return_inverse=True
        )
        self.entries = KeyIndex(entries)
        self.contexts = KeyIndex(contexts)
        # Each array ends with a sentinel so that lookups of unseen entries or contexts return zero.
        self.counts = np.append(counts, 0)
        sum_by_node = partial(np.bincount, node_indices, minlength=len(contexts) + 1)
        self.totals = sum_by_node(counts)
        self.kinds = sum_by_node()
        self.totals_in_parent = sum_by_node(
            parent.counts_of(entries >> 8) if parent else counts
        )

    def counts_of(self, entries: np.ndarray) -> np.ndarray:
        return self.counts[self.entries.find(entries)]


def _extend_trie(
    trie: list[_TrieLevel], entry_counts: pa.Table, depth: int
) -> list[_TrieLevel]:
    """Extend a trie to ``depth`` using the counts of the distinct entries at that depth.

    With update exclusion, a shorter context counts a byte only after an escape from a longer context,
    which happens once per distinct longer entry.
    """
    levels = [
        (
            entry_counts["key"].to_numpy().view(np.uint64),
            entry_counts["count"].to_numpy(),
        )
    ]
    for _ in range(len(trie), depth):
        levels.append(np.unique(levels[-1][0] >> 8, return_counts=True))
    trie = list(trie)
    for entries, counts in reversed(levels):
        trie.append(_TrieLevel(len(trie), entries, counts, trie[-1] if trie else None))
    return trie


def _log10_probabilities(trie: list[_TrieLevel], grams: np.ndarray) -> np.ndarray:
    result, excluded_total, excluded_distinct = np.zeros((3, len(grams)))
    pending = np.ones(len(grams), bool)
    entries = grams
    for depth, level in reversed(list(enumerate(trie))):
        node = level.contexts.find(entries & LOW_BYTE_MASKS[depth])
        count = level.counts_of(entries)
        total = level.totals[node] - excluded_total
        num_distinct = level.kinds[node] - excluded_distinct
        active = pending & (num_distinct > 0)
        result[active] += np.log10(
            np.where(count > 0, count - 0.5, num_distinct / 2)[active] / total[active]
        )
        pending &= count == 0
        # A node's bytes are a superset of its children's, so exclusions need not be accumulated.
        excluded_total = level.totals_in_parent[node]
        excluded_distinct = level.kinds[node]
        entries = entries >> 8
    result[pending] -= np.log10(256 - excluded_distinct[pending])
    return result


def _extract_ngrams(order: int, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams and the n-gram count of each text.

    Words are lowercased and followed by one space. The end symbol terminates and left-pads each text.
    """
    data = np.insert(texts.lowered().data, texts.offsets[1:], _SPACE)
    is_space = is_whitespace(data)
    data[is_space] = _SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    sizes = segment_sum(keep_mask.astype(np.int32), np.diff(texts.offsets) + 1).astype(
        np.int64
    )
    offsets = sizes_to_offsets(sizes)
    padded = np.insert(data[keep_mask], np.repeat(offsets, order), _END)
    positions = concat_ranges(offsets[:-1] + order * np.arange(len(sizes)), sizes + 1)
    return uint64_windows(padded)[positions] & LOW_BYTE_MASKS[order + 1], sizes + 1


def fit_ppm(documents: DataFrame, order: int = MAX_ORDER) -> PpmModel:
    """Fit a PPM model by counting every byte with its ``order``-byte context, without pruning."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    return PpmModel(
        order, materialize(count_keys(documents, partial(_extract_ngrams, order)))
    )


def _build_top_levels(model: PpmModel) -> list[_TrieLevel]:
    suffixes_df = model.counts.select(
        F.shiftright("key", 8 * (model.order - model.trunk_depth)).alias("key")
    )
    counts_df = (
        suffixes_df.distinct().groupBy(F.shiftright("key", 8).alias("key")).count()
    )
    return _extend_trie([], counts_df.toArrow(), model.trunk_depth - 1)


def _score_ngrams(
    model: PpmModel, trunk: Broadcast, tasks: int, grams: DataFrame
) -> DataFrame:
    """Score each n-gram by co-partitioning it with the subtree that contains its context."""
    order, depth = model.order, model.trunk_depth

    def score_group(group: pa.Table) -> pa.Table:
        keys = group.filter(group["count"].is_null())["key"].to_numpy()
        trie = _extend_trie(trunk.value, group.drop_null(), order)
        return pa.table(
            {
                "key": keys,
                "log10_probability": _log10_probabilities(trie, keys.view(np.uint64)),
            }
        )

    subtree_key = F.shiftright("key", 8 * (order - depth)).bitwiseAND(
        int(LOW_BYTE_MASKS[depth])
    )
    combined_df = model.counts.unionByName(grams, allowMissingColumns=True)
    assigned_df = combined_df.withColumn(
        "task", F.pmod(F.xxhash64(subtree_key), F.lit(tasks))
    )
    return map_groups(
        assigned_df, ["task"], score_group, "key long, log10_probability double"
    )


def score_ppm(
    documents: DataFrame, model: PpmModel, broadcast_threshold: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_symbols``, ``log10_probability`` and ``bits`` (code length) for each row.

    Scoring ignores ASCII case and normalizes whitespace. Null or empty text is scored as a single
    end symbol. A model trained on no documents assigns 8 bits per symbol.
    """
    spark = documents.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark), model.counts.count() // GRAMS_PER_TASK
    )
    score_fn = partial(
        _score_ngrams,
        model,
        spark.sparkContext.broadcast(_build_top_levels(model)),
        num_tasks,
    )
    sums_df = sum_key_values(
        documents,
        partial(_extract_ngrams, model.order),
        model.counts,
        score_fn,
        broadcast_threshold,
    )
    return sums_df.select(
        "doc_id",
        F.col("n_keys").alias("n_symbols"),
        "log10_probability",
        (F.col("log10_probability") * -math.log2(10)).alias("bits"),
    )
