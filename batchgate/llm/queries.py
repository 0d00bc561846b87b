"""Queries that run each corpus operator with default settings on the full tables in an export directory."""

from __future__ import annotations

import os
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.embedding_dedup import cluster_embeddings
from batchgate.llm.jaccard_join import cluster_by_jaccard
from batchgate.llm.license_scan import scan_licenses
from batchgate.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    select_blocks,
    collect_source_sizes,
)
from batchgate.llm.piece_codec import encode_documents
from batchgate.llm.piece_model import PieceModel
from batchgate.llm.ppm import fit_ppm, score_ppm
from batchgate.llm.resharding import ShardLayout, document_size, reshard
from batchgate.llm.secret_examples import generate_synthetic_findings
from batchgate.llm.secret_scan import fit_secret_forest, scan_secrets
from batchgate.llm.texts import WORD_PATTERN
from batchgate.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from batchgate.llm.unigram import fit_unigram, score_unigram
from batchgate.operators.ordered import RunningSum, with_window_measures
from batchgate.storage.scratch import materialize, create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"

_LOWERED_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS_SQL = f"regexp_extract_all({_LOWERED_SQL}, '{WORD_PATTERN}')"
# DuckDB has no crc32 function, so compute it bit by bit over the digits of the ID.
_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT >> i & 1 FOR i IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``path``, defaulting to the model in ``TOKENIZER_DIR``."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def select_weighted_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    scale_factor: float = 1.5,
) -> DataFrame:
    """Select a mix of ``scale_factor`` times the corpus size, cycling ``weights`` over the sorted sources."""
    sizes_df = compute_document_sizes(documents)
    source_sizes = collect_source_sizes(sizes_df)
    return select_blocks(
        sizes_df,
        plan_mix(
            source_sizes,
            dict(zip(source_sizes, cycle(weights))),
            scale_factor * sum(source_sizes.values()),
        ),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate secrets, classified by a forest trained on synthetic findings."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    ).drop("digest")


def piece_round_trips(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, load_piece_model(model_path), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Reshard the documents evenly by byte size and return the resulting shard assignments."""
    layout = ShardLayout.of_folder(spark, f"{data_dir}/documents.parquet")
    layout = reshard(
        spark, layout, [1] * num_shards, f"{create_scratch_folder(spark)}/shards"
    ).layout
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded_df = materialize(
        layout.read(spark, "doc_id", document_size().alias("size"), checksum)
    )
    return with_window_measures(
        sharded_df.withColumn("one", F.lit(1)),
        ["shard"],
        ["doc_id"],
        rank=RunningSum("one"),
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "rank - 1 AS slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its connected component and its keep flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    selection = select_weighted_mix(read_table(spark, data_dir, "documents"))
    return selection.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected from the notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and unigram log10 probabilities, holding out 10% from training."""
    documents = read_table(spark, data_dir, "documents")
    train_df = documents.filter(_assign_fold(10) != 0)
    unigram_model = fit_unigram(train_df)
    baseline_df = score_unigram(documents, unigram_model)
    ppm_scores_df = (
        score_ppm(documents, fit_ppm(train_df))
        .groupBy("doc_id")
        .agg(F.max("log10_probability").alias("score"))
    )
    return baseline_df.join(ppm_scores_df, "doc_id", "left").select(
        "doc_id",
        (_assign_fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        "score",
    )


UNIGRAM_BASELINE_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, '')) AS token
    FROM (SELECT *, {_CRC32_SQL} % 10 = 0 AS held_out FROM documents)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       count(*) > 1 AS is_linked
FROM reach r LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentence count, holding out a third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )
