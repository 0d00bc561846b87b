"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchgate.llm.piece_codec import decode_documents
from batchgate.llm.queries import load_piece_model, read_table
from batchgate.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, tokenize_words


def test_each_stage_produces_expected_output(spark, medium_export):
    documents_df = read_table(spark, medium_export, "documents")
    expected_dtypes, outputs = documents_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, medium_export))
        assert documents_df.dtypes == expected_dtypes
        outputs[name] = documents_df.collect()

    non_toxic_ids = {row.doc_id for row in outputs["toxicity"]}
    confusion_matrix = Counter(
        (row.toxic, row.doc_id in non_toxic_ids)
        for row in read_table(spark, medium_export, "labels").collect()
    )
    assert (
        confusion_matrix[1, False] >= 19 * confusion_matrix[1, True]
        and confusion_matrix[0, True] >= 99 * confusion_matrix[0, False]
    )

    unique_texts = [row.text for row in outputs["near_duplicates"]]
    assert (
        0.8 * len(non_toxic_ids)
        < len(unique_texts)
        == len(set(unique_texts))
        < len({row.text for row in outputs["toxicity"]})
    )

    redacted_texts = [
        re.sub('(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", text)
        for text in unique_texts
    ]
    assert (
        Counter(row.text for row in outputs["secrets"])
        == Counter(redacted_texts)
        != Counter(unique_texts)
    )
    assert all(row.n_chars == len(row.text) for row in outputs["secrets"])

    words_before, words_after = (
        sum(len(tokenize_words(row.text)) for row in outputs[name])
        for name in ("secrets", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)

    decoded_df = decode_documents(
        corpus_pipeline.encoding(spark, documents_df, medium_export), load_piece_model()
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (row.doc_id, row.text) for row in outputs["mixing"]
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "no id")]]
)
def test_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    documents_df.selectExpr("doc_id", "nullif(0, doc_id) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in encoded_rows} == (
        {4, 6, 7, 8, 9, 10, 11, None} if rows else set()
    )
