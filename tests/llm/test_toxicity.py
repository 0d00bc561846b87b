"""Tests for learning sentence-level toxicity scores from document-level labels."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from batchgate.llm import queries
from batchgate.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose

# Insults made up for the test.
INSULTS = ["zorblax", "zorblaxes", "zorblung", "quimp"]


def make_labelled_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        insult = rng.choice(INSULTS) if doc_id % 5 == 0 else ""
        text = (
            f"{prose(rng, rng.choice([5, 50, 150, 3_000]))} {insult} {prose(rng, 20)}"
        )
        rows.append((doc_id, text, int(bool(insult))))
    return [
        *rows,
        (300, None, 1),
        (301, "", 0),
        (302, "quimp", None),
        (None, "ba de", 1),
        rows[0],
    ]


def fit(spark, rows: list[tuple], partitions: int = 3):
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], "doc_id long, toxic int"
    )
    return fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows], partitions), labels_df
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, make_labelled_rows())


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Lä me no 🙂. Ba “ZORBLAX” lä! Pe ri so\nde zorblings fi? Tu go."
    [row] = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.offending] == [
        "Ba “ZORBLAX” lä",
        "de zorblings fi",
    ]
    [unfiltered_row] = score_toxicity(
        create_documents_df(spark, [(1, text)]), model, sentence_threshold=0
    ).collect()
    assert len(unfiltered_row.offending) == 5
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in unfiltered_row.offending])
    )


def test_long_documents_cause_no_false_negatives_or_positives(spark, model):
    long_text = prose(random.Random(7), 200_000)
    documents_df = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (4, "One"),
            (50, long_text),
            (51, f"{long_text} quimp"),
            (None, "ba"),
        ],
    )
    scores = score_toxicity(documents_df, model).collect()
    assert [row.doc_id for row in scores if row.score >= 0.7] == [51]
    assert {row.score for row in scores if row.doc_id in (0, 1, 2, 3)} == {0.0}
    non_toxic_df = drop_toxic(documents_df, model)
    assert Counter(non_toxic_df.collect()) == Counter(
        row for row in documents_df.collect() if row.doc_id != 51
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = fit(spark, make_labelled_rows()[::-1], partitions=5)
    assert retrained_model.features.tolist() == model.features.tolist()
    assert retrained_model.weights.tolist() == model.weights.tolist()


@pytest.mark.parametrize("rows", [[], [(1, "ba de", 0)], [(1, None, 1)]])
def test_scores_are_low_without_toxic_training_examples(spark, rows):
    untrained_model = fit(spark, rows)
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, "quimp. " * 5_000)]), untrained_model
        )
        .first()
        .score
        < 0.1
    )
    assert score_toxicity(create_documents_df(spark, []), untrained_model).isEmpty()


def test_query_precision_and_recall_on_held_out_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert predictions_pdf.query("predicted == 1")["toxic"].mean() >= 0.95
    assert (
        predictions_pdf.query("toxic == 1 and quality == 1")["predicted"].mean() >= 0.95
    )
    # Some low-quality documents are labelled toxic even though no toxic word remains in their text.
    assert predictions_pdf.query("toxic == 1")["predicted"].mean() >= 0.9
