"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels.

Each sentence is scored by a logistic model over its words and word prefixes. A document is toxic
if any of its sentences is (noisy-OR; Maron and Lozano-Pérez, 1998). Training maximises the
likelihood of the document labels, and the sentence scores then locate the toxic content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import (
    KeyIndex,
    segment_unique,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_start_mask,
    segment_sum,
)
from batchgate.llm.key_sums import count_keys
from batchgate.llm.tasks import select_id_and_text, map_texts
from batchgate.llm.texts import LOW_BYTE_MASKS, Spans, TextBuffer, uint64_windows
from batchgate.storage.scratch import materialize

THRESHOLD = 0.7
# Log-odds of a sentence with no evidence. A document with a million of them stays below the threshold.
BIAS = -14.0
# Prefix lengths in bytes. Prefix features let the model generalise to other forms of a word.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?\n"))
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the sentence-level toxicity classifier.

    A sentence's evidence is the sum of the ``weights`` of its hashed ``features``. Its log-odds are
    ``BIAS + evidence * (1 + context * density)``, where density is the document's length-normalised
    evidence. The learned ``context`` controls how much surrounding toxic words amplify a word's weight.
    """

    features: np.ndarray
    weights: np.ndarray
    context: float


def _word_char_mask(data: np.ndarray) -> np.ndarray:
    """Flag word bytes: ASCII alphanumerics, and non-ASCII except typographic spaces and punctuation."""
    mask = _IS_WORD_BYTE[data]
    # In UTF-8, U+0080 to U+00BF begin with C2, and U+2000 to U+2FFF with E2.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask.put(
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length)),
            False,
            mode="clip",
        )
    return mask


def _sentence_features(texts: TextBuffer) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the spans of sentences with words, their features in order, and each feature's sentence ID."""
    texts = texts.lowered()
    segments = texts.runs(~_IS_SENTENCE_TERMINATOR[texts.data])
    words = texts.runs(_word_char_mask(texts.data))
    segment_ids = np.searchsorted(segments.starts, words.starts, "right") - 1
    is_first_word = run_start_mask(segment_ids)
    starts = words.starts[is_first_word]
    ends = (segments.starts + segments.lengths)[segment_ids[is_first_word]]
    sentences = Spans(
        starts, ends - starts, np.diff(np.searchsorted(starts, texts.offsets))
    )

    prefix_lengths = np.array([0, *STEM_BYTES])
    features = (
        uint64_windows(texts.data)[words.starts, None] & LOW_BYTE_MASKS[prefix_lengths]
    )
    features[:, 0] = texts.hashes(words.starts, words.lengths)
    counts = np.searchsorted(prefix_lengths, words.lengths)
    return (
        sentences,
        features[words.lengths[:, None] > prefix_lengths],
        np.repeat(np.cumsum(is_first_word) - 1, counts),
    )


def _known_features(
    texts: TextBuffer, index: KeyIndex
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Like ``_sentence_features``, but map features to positions in ``index`` and drop unknown ones."""
    sentences, features, sentence_ids = _sentence_features(texts)
    feature_ids = index.find(features)
    known_indices = np.flatnonzero(feature_ids >= 0)
    return sentences, feature_ids[known_indices], sentence_ids[known_indices]


def _document_features(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    sentences, features, sentence_ids = _sentence_features(texts)
    sizes = segment_sum(
        np.bincount(sentence_ids, minlength=len(sentences.starts)), sentences.per_text
    )
    return segment_unique(features, sizes)


def _select_top_features(examples: DataFrame, limit: int) -> pa.Table:
    """Return the features (``key``) most associated with toxicity and their log-likelihood ``ratio``."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic_counts, clean_counts = (
        count_keys(examples.filter(condition), _document_features).withColumnRenamed(
            "count", name
        )
        for name, condition in (("toxic", "toxic"), ("clean", "NOT toxic"))
    )
    toxic = F.col("toxic")
    clean = F.coalesce("clean", F.lit(0)) + 0.5
    toxic_rate = toxic / (toxic + clean)
    ratio = toxic * F.log(toxic_rate / prior) + clean * F.log(
        (1 - toxic_rate) / (1 - prior)
    )
    feature_counts = toxic_counts.filter(toxic > 1).join(clean_counts, "key", "left")
    candidates = feature_counts.filter(toxic / prior > 4 * clean / (1 - prior)).select(
        "key", ratio.alias("ratio")
    )
    return candidates.orderBy(F.desc("ratio"), "key").limit(limit).toArrow()


def _smoothed_lengths(texts: TextBuffer) -> np.ndarray:
    """Return text lengths in typical 60-byte sentences, smoothed to limit the density of short texts."""
    return np.diff(texts.offsets) / 60 + 3


def _build_feature_bags(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example's label, smoothed length, and feature occurrences by sentence."""
    index = KeyIndex(features)

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBuffer.of(batch["text"])
        sentences, feature_ids, sentence_ids = _known_features(texts, index)
        text_ids = sizes_to_segment_ids(sentences.per_text)[sentence_ids]
        sizes = np.bincount(text_ids, minlength=len(batch))
        local_sentence_ids = (
            sentence_ids - sizes_to_offsets(sentences.per_text)[text_ids]
        )
        return pa.record_batch(
            {
                "digest": batch["digest"],
                "toxic": batch["toxic"],
                "extent": _smoothed_lengths(texts),
                "features": to_list_array(feature_ids.astype(np.int32), sizes),
                "sentences": to_list_array(local_sentence_ids.astype(np.int32), sizes),
            }
        )

    schema = "digest long, toxic boolean, extent double, features array<int>, sentences array<int>"
    # Drop examples with no selected features, as their scores do not depend on the weights.
    bags = (
        map_texts(examples, featurize_batch, schema)
        .filter("size(features) > 0")
        .toArrow()
    )
    return bags.sort_by([("digest", "ascending"), ("toxic", "ascending")])


def _hazards(evidence: np.ndarray, density: np.ndarray, context: float) -> np.ndarray:
    """Return ``-log P(clean)`` for each sentence. These values are additive under noisy-OR."""
    return np.logaddexp(0, BIAS + evidence * (1 + context * density))


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray, steps: int) -> np.ndarray:
    """Minimise log loss plus L2 ``penalties`` with Adam and return non-negative ``[*weights, context]``."""
    is_toxic = bags["toxic"].to_numpy()
    lengths = bags["extent"].to_numpy()
    feature_lists, sentence_lists = (
        bags[name].combine_chunks() for name in ("features", "sentences")
    )
    feature_ids = feature_lists.flatten().to_numpy()
    sentence_keys, sentence_ids = np.unique(
        sizes_to_segment_ids(feature_lists.value_lengths().to_numpy()) << 32
        | sentence_lists.flatten().to_numpy(),
        return_inverse=True,
    )
    bag_ids = sentence_keys >> 32

    def compute_gradient(weights: np.ndarray, context: float) -> np.ndarray:
        evidence = np.bincount(sentence_ids, weights[feature_ids])
        density = (np.bincount(bag_ids, evidence) / lengths)[bag_ids]
        hazards = _hazards(evidence, density, context)
        bag_hazards = np.bincount(bag_ids, hazards)
        grad_logits = np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
        )[bag_ids] * -np.expm1(-hazards)
        grad_via_density = (
            context * np.bincount(bag_ids, grad_logits * evidence) / lengths
        )
        grad_evidence = (
            grad_logits * (1 + context * density) + grad_via_density[bag_ids]
        )
        grad_weights = np.bincount(
            feature_ids, grad_evidence[sentence_ids], len(weights)
        )
        return np.append(grad_weights, (grad_logits * evidence * density).sum())

    parameters, first_moment, second_moment = np.zeros((3, len(penalties)))
    for step in range(steps):
        gradient = (
            compute_gradient(parameters[:-1], parameters[-1]) + penalties * parameters
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = 0.3 * (1 - step / steps)
        parameters = np.maximum(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            0,
        )
    return parameters


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 10_000,
    max_features: int = 2_000,
    penalty: float = 12.5,
    context_penalty: float = 0.1,
    steps: int = 300,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), using text features only.

    Samples the first ``examples_per_class`` labels of each class in hash order, ignoring null labels
    and deduplicating texts within a class. A model trained without toxic examples flags nothing.
    Each feature's ``penalty`` is divided by the cube of its log-likelihood ratio, to avoid
    overfitting to rare words that appear in toxic documents by chance.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "CAST(toxic AS BOOLEAN) AS toxic"
    ).dropna()
    toxic_labels, clean_labels = (
        valid_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample = select_id_and_text(documents).join(
        F.broadcast(toxic_labels.union(clean_labels).distinct()), "doc_id"
    )
    sample = sample.withColumn("digest", F.xxhash64("text"))
    examples = materialize(sample.dropDuplicates(["digest", "toxic"]))
    features, ratios = (
        column.to_numpy()
        for column in _select_top_features(examples, max_features).columns
    )
    penalties = np.append(penalty / ratios**3, context_penalty)
    parameters = _fit_noisy_or(
        _build_feature_bags(examples, features), penalties, steps
    )
    nonzero_indices = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        features[nonzero_indices], parameters[nonzero_indices], float(parameters[-1])
    )


def _compute_scores(
    texts: TextBuffer, model: ToxicityModel
) -> tuple[np.ndarray, Spans, np.ndarray]:
    """Return the document scores, sentence spans and sentence scores."""
    sentences, feature_ids, sentence_ids = _known_features(
        texts, KeyIndex(model.features)
    )
    evidence = np.bincount(
        sentence_ids, model.weights[feature_ids], len(sentences.starts)
    )
    density = np.repeat(
        segment_sum(evidence, sentences.per_text) / _smoothed_lengths(texts),
        sentences.per_text,
    )
    hazards = _hazards(evidence, density, model.context)
    return (
        1 - np.exp(-segment_sum(hazards, sentences.per_text)),
        sentences,
        -np.expm1(-hazards),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each row.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, in order, each with its
    ``score`` and its ``start`` and ``end`` as Python slice offsets. Null or wordless texts score 0.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBuffer.of(batch["text"])
        scores, sentences, sentence_scores = _compute_scores(texts, model)
        flagged_ids = np.flatnonzero(sentence_scores >= sentence_threshold)
        text_ids = sizes_to_segment_ids(sentences.per_text)[flagged_ids]
        starts = sentences.starts[flagged_ids]
        byte_offsets = np.stack(
            [texts.offsets[text_ids], starts, starts + sentences.lengths[flagged_ids]]
        )
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        offending = pa.StructArray.from_arrays(
            [start - text_start, end - text_start, sentence_scores[flagged_ids]],
            ["start", "end", "score"],
        )
        sizes = np.bincount(text_ids, minlength=len(batch))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores,
                "offending": to_list_array(offending, sizes),
            }
        )

    schema = "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>"
    return map_texts(select_id_and_text(documents), score_batch, schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Requires no shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, _, _ = _compute_scores(TextBuffer.of(batch["text"]), model)
        return batch.filter(pa.array(scores < threshold))

    return map_texts(documents, filter_batch, documents.schema.toDDL())
