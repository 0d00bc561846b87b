"""License notice detection with MinHash LSH over text windows, using only built-in Spark SQL functions.

Each text is split into three-word shingles, ignoring case and punctuation, and then into sliding windows
with 50% overlap. Templates are split into half-window chunks, so any chunk that occurs in a text is fully
contained in some window. A band collision between a window and a chunk makes the template a candidate,
which is verified by the exact fraction of the template's shingles that occur in the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.tuning import prevent_inlining
from batchgate.llm.license_templates import LicenseTemplate, default_templates
from batchgate.operators.sieve import split_by_bitmap_filter
from batchgate.sources.literals import create_literal_df
from batchgate.storage.scratch import materialize

SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = WINDOW // 2
# Limit the total template size because the templates and their band signatures are broadcast.
MAX_TEMPLATE_CHARACTERS = 1 << 20


def required_band_count(miss_probability: float, rows_per_band: int) -> int:
    """Return the band count that meets ``miss_probability`` even for a one-shingle template in a full window."""
    return math.ceil(math.log(miss_probability) / math.log(1 - WINDOW**-rows_per_band))


def _with_words(df: DataFrame, *keep_cols: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return df.select(*keep_cols, prevent_inlining(words).alias("words")).filter(
        F.size("words") >= SHINGLE_WORDS
    )


def _map_shingles(call_prefix: str) -> Column:
    """Complete the open SQL call ``call_prefix`` for each shingle, with its words as the last arguments."""
    word_args = ", ".join(f"words[at + {offset}]" for offset in range(SHINGLE_WORDS))
    return F.expr(
        f"transform(sequence(0, size(words) - {SHINGLE_WORDS}), at -> {call_prefix}{word_args}))"
    )


def _compute_band_signatures(
    tokenized: DataFrame, id_col: str, length: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute one ``signature`` per band for each window of ``length`` shingles.

    Shingles are expanded into columns and bands into rows so that hashing runs in generated code.
    """
    windows_sql = f"transform(sequence(1, size(hashes), {STRIDE}), at -> slice(hashes, at, {length}))"
    shingle_cols = [f"shingle_{i}" for i in range(length)]
    min_hashes = [
        F.least(
            *[
                F.xxhash64(F.col(name).bitwiseXOR(F.col("band") + row))
                for name in shingle_cols
            ]
        )
        for row in range(rows_per_band)
    ]
    return (
        tokenized.select(
            id_col, prevent_inlining(_map_shingles("xxhash64(")).alias("hashes")
        )
        .selectExpr(id_col, f"explode({windows_sql}) AS cells")
        .selectExpr(
            id_col,
            *[
                f"coalesce(get(cells, {i}), cells[0]) AS {name}"
                for i, name in enumerate(shingle_cols)
            ],
        )
        .withColumn(
            "band",
            F.explode(F.lit(list(range(0, bands * rows_per_band, rows_per_band)))),
        )
        .select(id_col, F.xxhash64(*min_hashes).alias("signature"))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    min_containment: float = 0.85,
    miss_probability: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with ``category`` and maximum ``containment``.

    Containment is the fraction of a template's distinct shingles that occur in the text. It must be at
    least ``min_containment``, or 1 for templates with ``whole`` set. A verbatim notice is missed with
    probability at most ``miss_probability``, and far less often if it has several shingles.
    Texts and templates that are null or shorter than a shingle never match. Rows with the same id,
    including a null id, are aggregated together.
    """
    templates = default_templates() if templates is None else templates
    if (
        sum(len(template.text or "") for template in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    template_rows = [
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    ]
    schema = "template int, license string, category string, text string, whole boolean"
    catalog = create_literal_df(documents.sparkSession, template_rows, schema)
    catalog = _with_words(catalog, "template", "license", "category", "whole")
    documents = documents.select("doc_id", "text")

    band_params = required_band_count(miss_probability, rows_per_band), rows_per_band
    template_bands = _compute_band_signatures(catalog, "template", STRIDE, *band_params)
    doc_bands = _compute_band_signatures(
        _with_words(documents, "doc_id"), "doc_id", WINDOW, *band_params
    )
    collisions = (
        doc_bands.join(F.broadcast(template_bands), "signature")
        .select("doc_id", "template")
        .distinct()
    )
    templates_by_doc = materialize(
        collisions.groupBy("doc_id").agg(F.collect_list("template").alias("templates"))
    )

    prefiltered_docs, _ = split_by_bitmap_filter(documents, templates_by_doc, "doc_id")
    candidates = prefiltered_docs.join(
        templates_by_doc.toDF("retrieved_id", "templates"),
        F.expr("doc_id <=> retrieved_id"),
    )
    shingles = F.array_distinct(_map_shingles("concat_ws(' ', "))
    template_shingles = F.broadcast(
        catalog.withColumn("wanted", shingles).drop("words")
    )
    return (
        _with_words(candidates, "doc_id", "templates")
        .select("doc_id", "templates", prevent_inlining(shingles).alias("present"))
        .withColumn("template", F.explode("templates"))
        .join(template_shingles, "template")
        .withColumn(
            "share",
            prevent_inlining(
                F.size(F.array_intersect("present", "wanted")) / F.size("wanted")
            ),
        )
        .filter(
            F.col("share") >= F.when(F.col("whole"), 1.0).otherwise(min_containment)
        )
        .groupBy("doc_id", "license", "category")
        .agg(F.max("share").alias("containment"))
    )
