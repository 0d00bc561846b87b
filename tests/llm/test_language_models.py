"""Tests for PPM against a byte-by-byte reference coder, and for the unigram baseline against its formula."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from batchgate.llm import queries
from batchgate.llm.ppm import fit_ppm, score_ppm
from batchgate.llm.unigram import fit_unigram, score_unigram
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, tokenize_words

TRAINING_TEXTS = [
    prose(random.Random(seed), 300) for seed in range(20)
] + EDGE_CASE_TEXTS[:7]
SCORING_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, TRAINING_TEXTS[0], prose(random.Random(99), 3_000)]),
    (4, "One"),
    (None, "de fi"),
]


class ReferenceCoder:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][byte] += 1
                    if self.followers[context[start:]][byte] > 1:
                        break

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        stream = (
            "\n" * self.order
            + "".join(f"{word} " for word in tokenize_words(text))
            + "\n"
        ).encode()
        return [
            (stream[i - self.order : i], stream[i])
            for i in range(self.order, len(stream))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))


def test_reference_coder_probabilities_sum_to_one():
    coder = ReferenceCoder(TRAINING_TEXTS, 3)
    for context in (b"\n\n\n", b"bad", b"zba", b"zzz"):
        assert sum(
            coder.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("training", "order", "broadcast_grams"),
    [
        (TRAINING_TEXTS, 5, 1 << 20),
        (TRAINING_TEXTS, 4, 200),
        (TRAINING_TEXTS, 1, 0),
        ([], 5, 9),
    ],
)
def test_ppm_scores_match_reference_regardless_of_broadcast_limit(
    spark, training, order, broadcast_grams
):
    coder = ReferenceCoder(training, order)
    expected = []
    for doc_id, text in SCORING_ROWS:
        log10_prob = sum(
            math.log10(coder.probability(*step)) for step in coder.steps(text)
        )
        expected.append(
            (doc_id, len(coder.steps(text)), log10_prob, -log10_prob / math.log10(2))
        )
    model = fit_ppm(create_documents_df(spark, enumerate(training)), order)
    scores_df = score_ppm(
        create_documents_df(spark, SCORING_ROWS), model, broadcast_grams
    )
    assert_same_rows(list(map(tuple, scores_df.collect())), expected)


@pytest.mark.parametrize(
    ("training", "broadcast_words"), [(TRAINING_TEXTS, 50), ([], 50)]
)
def test_unigram_scores_match_formula(spark, training, broadcast_words):
    counts = Counter(
        token for text in training for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in SCORING_ROWS:
        frequencies = [counts[token] for token in [*tokenize_words(text), None]]
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in frequencies),
            )
        )
    model = fit_unigram(create_documents_df(spark, enumerate(training)))
    scores_df = score_unigram(
        create_documents_df(spark, SCORING_ROWS), model, broadcast_words=broadcast_words
    )
    assert_same_rows(list(map(tuple, scores_df.collect())), expected)


def test_unigram_totals_are_exact_when_task_flushes_partial_counts(spark):
    rows = [
        (doc_id, " ".join(map(str, range(doc_id * 200_000, (doc_id + 2) * 200_000))))
        for doc_id in range(7)
    ]
    model = fit_unigram(create_documents_df(spark, rows, partitions=1))
    assert (model.tokens, model.vocabulary) == (7 * 400_001, 8 * 200_000 + 1)


def test_ppm_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert score_ppm(empty_df, fit_ppm(empty_df)).isEmpty()


def test_query_matches_baseline_sql_and_compresses_held_out_texts(spark, medium_export):
    scores_df = queries.language_model_scores(spark, medium_export)
    assert_matches_sql(
        scores_df.drop("score"), medium_export, queries.UNIGRAM_BASELINE_SQL
    )
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, medium_export, "documents"), "doc_id"
    )
    assert (
        0
        < held_out_df.selectExpr(
            "-sum(score) / log10(2) / sum(octet_length(text))"
        ).first()[0]
        < 3
    )
