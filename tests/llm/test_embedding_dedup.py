"""Test LSH embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm import queries
from batchgate.llm.embedding_dedup import cluster_embeddings
from batchgate.llm.projections import (
    NO_PASS,
    LshPasses,
    hamming_distances,
    compute_sketches,
)
from tests.llm.corpus import label_connected_components


def create_embeddings_df(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr("*", "0 AS digest", "0 AS node")
        .repartition(3)
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = label_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), label, label == node)
        for node, label in labels.items()
    ]


@pytest.mark.parametrize("window", [4, 32])
def test_cluster_larger_than_window_counts_each_link_once(spark, as_if_large, window):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 24))
    cluster = base[0] + 0.05 * rng.standard_normal((200, 24))
    perturbed = base[1:60] + 0.4 * rng.standard_normal((59, 24))
    vectors = np.concatenate(
        [base, cluster, perturbed, cluster[:20], np.tile(base[1], (30, 1))]
    )
    result = cluster_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors))),
        window=window,
        recall=0.9999,
    )
    assert sorted(map(tuple, result.collect())) == brute_force_dedup(vectors)


def test_high_recall_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.standard_normal((1500, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = cluster_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors))), window=64
    )
    link_counts = np.array([row.n_links for row in sorted(result.collect())])
    assert link_counts[:1000].mean() >= 0.97
    assert link_counts.max() == 1 and not link_counts[1000:1500].any()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [1.0, 1.0, 0.0]),
    ]
    rows += [(5, [-1.0, -1.0]), (None, [1.0, 1.0]), *enumerate(invalid_vectors * 2, 10)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]]
    result = cluster_embeddings(create_embeddings_df(spark, rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        [*[(1, 3, 1, True)] * 2, (2, 3, 1, False), (3, 3, 1, False), *singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).isEmpty()


def test_lsh_passes_maintain_recall_as_table_grows():
    for windows in (0, 100, 1e6):
        passes = LshPasses.reaching(0.99, 0.9, windows, seed=0)
        assert (1 - 0.8564**passes.leading_bits) ** passes.count <= 0.0101


@pytest.mark.parametrize("windows", [100, 1e6])
def test_measured_recall_matches_target(windows):
    num_pairs, rng = 3000, np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    sketches = compute_sketches(
        np.concatenate([base, 0.9 * base + math.sqrt(0.19) * orthogonal]), seed=0
    )
    passes = LshPasses.reaching(0.9, 0.9, windows, seed=0)
    is_candidate = (
        passes.first_agreement(
            sketches, np.arange(num_pairs), num_pairs + np.arange(num_pairs)
        )
        != NO_PASS
    )
    is_close = (
        hamming_distances(sketches[:num_pairs], sketches[num_pairs:]).diagonal()
        <= passes.max_distance
    )
    assert (is_candidate & is_close).mean() == pytest.approx(0.91, abs=0.03)


def test_query_matches_brute_force(spark, medium_export):
    pdf = (
        queries.read_table(spark, medium_export, "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    ids = pdf["vec_id"]
    vectors = np.stack(pdf["embedding"]).astype(np.float64)
    expected = [
        (ids[node], n_links, ids[label], keep)
        for node, n_links, label, keep in brute_force_dedup(vectors)
    ]
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, medium_export).collect()))
        == expected
    )
