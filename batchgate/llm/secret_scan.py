"""Detect and redact secrets: regex rules find candidates and a random forest filters out false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.secret_features import SECRET_KEYWORDS, TOKEN_PREFIX, feature_columns
from batchgate.llm.tasks import map_texts
from batchgate.operators.sieve import split_by_bitmap_filter, get_unique_column_name
from batchgate.storage.scratch import materialize

CONTEXT_CHARACTERS = 40
REDACTION = "[SECRET]"

_SECRET_NAME_PATTERN = rf"(?i:{'|'.join(SECRET_KEYWORDS)})\w{{0,20}}"
# Each pattern's capture group is the candidate. If candidates overlap, the earlier rule takes precedence.
RULES = {
    "private_key": r"PRIVATE KEY-----\s{0,4}([A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
    "service_token": rf"\b({TOKEN_PREFIX}[\w.-]{{15,}}\w)",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{6,})@",
    "assignment": _SECRET_NAME_PATTERN
    + r"""["']?[ \t]{0,4}(?::=|=>|[:=])[ \t]{0,4}["']?([^\s"'`,;]{8,})""",
    "long_string": r"([\w+/-]{24,}={0,2})",
}
_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}

_CANDIDATE_SCHEMA = pa.schema(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        *((name, pa.string()) for name in ("rule", "value", "before", "after")),
    ]
)


def _iter_candidates(text: str) -> Iterator[dict]:
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(0, start - CONTEXT_CHARACTERS) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                yield dict(
                    zip(
                        _CANDIDATE_SCHEMA.names,
                        (start, end, rule, match[1], before, after),
                    )
                )


def find_candidates(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per rule match, in the schema used for labelling and classification.

    ``start`` and ``end`` follow Python slice semantics, and ``digest`` is a hash of the text. ``path`` is
    the name of a column holding each document's file name or source.
    """

    def extract_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Prefilter with Arrow's regex engine, which drops texts without a match in one fast pass.
        batch = batch.filter(
            pc.match_substring_regex(batch["text"], "|".join(RULES.values()))
        )
        candidates = [
            (row, match)
            for row, text in enumerate(batch["text"].to_pylist())
            for match in _iter_candidates(text)
        ]
        metadata = batch.drop_columns("text").take(
            pa.array([row for row, _ in candidates], pa.int64())
        )
        matches = pa.RecordBatch.from_pylist(
            [match for _, match in candidates], _CANDIDATE_SCHEMA
        )
        return pa.record_batch(
            [*metadata.columns, *matches.columns],
            [*metadata.column_names, *matches.column_names],
        )

    input_df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = "doc_id long, digest long, path string, start long, end long"
    return map_texts(
        input_df,
        extract_candidates,
        f"{schema}, rule string, value string, before string, after string",
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*feature_columns().values())).alias("features")


def fit_secret_forest(
    findings: DataFrame,
    *,
    max_findings: int = 100_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> RandomForestClassificationModel:
    """Train on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    The training sample is the first ``max_findings`` rows in hash order, which also makes the model
    independent of input partitioning. Unlabelled findings are ignored, and both classes must be
    present.
    """
    labelled_df = findings.select(
        "value",
        "before",
        "after",
        "path",
        F.col("is_secret").cast("double").alias("label"),
    )
    sample_df = (
        labelled_df.dropna(subset="label")
        .orderBy(F.xxhash64(*labelled_df.columns))
        .limit(max_findings)
    )
    train_df = materialize(sample_df.select(_feature_vector(), "label")).coalesce(1)
    if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError("Training needs both secrets and false positives")
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    return classifier.fit(train_df)


def scan_secrets(
    documents: DataFrame,
    model: RandomForestClassificationModel,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Find and score candidate secrets, returning one row per candidate.

    The columns are ``doc_id``, ``digest``, ``start``, ``end``, ``rule``, ``score`` and ``is_secret``;
    the matched values are omitted. Null or empty texts yield no candidates, null IDs and paths are
    allowed, and duplicate rows are reported once per occurrence.
    """
    scored_df = model.transform(
        find_candidates(documents, path).select("*", _feature_vector())
    )
    score = vector_to_array("probability")[1].alias("score")
    findings = scored_df.select("doc_id", "digest", "start", "end", "rule", score)
    return findings.withColumn("is_secret", F.col("score") >= threshold)


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    starts = [span["start"] for span in spans]
    ends = [span["end"] for span in spans]
    return REDACTION.join(
        text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
    )


def redact_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``REDACTION``, preserving all rows and columns.

    Findings apply only to the exact text they were found in. Clean texts are not shuffled.
    """
    key_col = get_unique_column_name(documents, "key")
    spans_col = get_unique_column_name(documents, "spans")
    grouped = findings.filter("is_secret").groupBy("doc_id", "digest")
    secrets_df = materialize(
        grouped.agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_col)
        )
    )
    candidate_df, clean_df = split_by_bitmap_filter(documents, secrets_df, "doc_id")
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    )
    spans_df = secrets_df.select(F.struct("doc_id", "digest").alias(key_col), spans_col)
    joined_df = candidate_df.join(
        spans_df, join_key == F.col(key_col), "left"
    ).withColumn("text", F.make_valid_utf8("text"))

    def redact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            map(_redact_spans, batch["text"].to_pylist(), batch[spans_col].to_pylist()),
            batch["text"].type,
        )
        return batch.drop_columns(spans_col).set_column(
            batch.schema.get_field_index("text"), "text", texts
        )

    return clean_df.union(
        map_texts(joined_df.drop(key_col), redact_batch, documents.schema.toDDL())
    )
