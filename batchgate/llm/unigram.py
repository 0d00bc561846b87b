"""Word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.key_sums import count_keys, sum_key_values
from batchgate.llm.texts import TextBuffer
from batchgate.storage.scratch import materialize

_END_KEY = 0


@dataclass(frozen=True)
class UnigramModel:
    """Token counts keyed by 64-bit hash, with the total token count and vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int


def _hash_tokens(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    hashes = texts.lowered().hashes(words.starts, words.lengths)
    return np.insert(hashes, np.cumsum(words.per_text), _END_KEY), words.per_text + 1


def fit_unigram(documents: DataFrame) -> UnigramModel:
    """Count tokens across all rows. Each text yields its ASCII-lowercased words plus an end token."""
    counts = materialize(count_keys(documents, _hash_tokens))
    total_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)


def score_unigram(
    documents: DataFrame,
    model: UnigramModel,
    smoothing: float = 0.1,
    broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the text's ``log10_probability`` for each row.

    ``smoothing`` is added to every count, and all out-of-vocabulary words share one extra entry.
    A null or empty text contains only the end token.
    """
    smoothed_total = model.tokens + smoothing * (model.vocabulary + 1)

    def lookup_token_scores(keys: DataFrame) -> DataFrame:
        return keys.join(model.counts, "key", "left").select(
            "key",
            F.log10((F.coalesce("count", F.lit(0)) + smoothing) / smoothed_total).alias(
                "log10_probability"
            ),
            F.col("count").isNotNull().cast("double").alias("known"),
        )

    return sum_key_values(
        documents, _hash_tokens, model.counts, lookup_token_scores, broadcast_words
    ).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "CAST(known AS BIGINT) AS n_known",
        "log10_probability",
    )
