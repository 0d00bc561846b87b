"""Convert raw documents to token ids: filter toxicity, deduplicate, redact secrets, mix and encode.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``.

Extra columns pass through all stages but the last, and empty input yields empty output. Rows with
null or blank text pass the first three stages and are dropped by mixing, which counts words. The
second stage deduplicates identical rows. A null source is treated as a separate source, and a row
with a null id is never considered a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.jaccard_join import drop_near_duplicates
from batchgate.llm.mixing import resample_documents
from batchgate.llm.piece_codec import encode_documents
from batchgate.llm.queries import load_piece_model, read_table, select_weighted_mix
from batchgate.llm.secret_examples import generate_synthetic_findings
from batchgate.llm.secret_scan import fit_secret_forest, redact_secrets, scan_secrets
from batchgate.llm.toxicity import drop_toxic, fit_toxicity
from batchgate.storage.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it flags as toxic."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    findings = scan_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    return redact_secrets(docs, findings).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each source's weight. Upsampled rows keep their ``doc_id``."""
    return resample_documents(docs, select_weighted_mix(docs))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids (none for null text) and a hash of the decoded text."""
    return encode_documents(docs, load_piece_model(), round_trip=True).selectExpr(
        "doc_id",
        "ids",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
