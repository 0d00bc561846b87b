"""Tests for the min-cost flow solver against brute force, and for resharded output files."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgate.llm import queries
from batchgate.llm.resharding import ShardLayout, document_size, reshard
from batchgate.llm.transport import solve_min_cost_flow
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose


def get_shard_sizes(spark, layout: ShardLayout) -> list[int]:
    sizes_df = (
        layout.read(spark, document_size().alias("bytes"))
        .groupBy("shard")
        .agg(F.sum("bytes"))
    )
    return [size for _, size in sorted(sizes_df.collect())]


def stored_rows(spark, layout: ShardLayout) -> Counter:
    return Counter(
        row[1:] for row in layout.read(spark, *layout.schema.names).collect()
    )


@pytest.fixture(scope="module")
def old_layout(spark, tmp_path_factory) -> ShardLayout:
    """Create three shards of four files each, where a third of the rows duplicate a single row."""
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("shards") / "old 100% ä")
    rows = [(doc_id, prose(rng, rng.randint(1, 100))) for doc_id in range(2_000)]
    rows += [rows[0]] * 1_000 + [(None, text) for text in EDGE_CASE_TEXTS]
    create_documents_df(spark, rows, partitions=12).write.parquet(path)
    return ShardLayout.of_folder(spark, path, shards=3)


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(60):
        supplies = rng.multinomial(5, [1 / 3] * 3)
        capacities = rng.multinomial(6, [1 / 4] * 4)
        costs = rng.integers(0, 9, (3, 4))
        flows = solve_min_cost_flow(supplies, capacities, costs)
        assert flows.min() >= 0
        assert (flows.sum(axis=1) == supplies).all() and (
            flows.sum(axis=0) <= capacities
        ).all()
        sources, sinks = np.repeat(range(3), supplies), np.repeat(range(4), capacities)
        assert (flows * costs).sum() == min(
            costs[sources, assignment].sum() for assignment in permutations(sinks, 5)
        )


def test_adding_shard_moves_data_only_to_new_shard(spark, old_layout, tmp_path):
    result = reshard(spark, old_layout, [1, 1, 1, 1], str(tmp_path / "new"))
    sizes = get_shard_sizes(spark, result.layout)
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.01)
    assert sizes == result.transfers.sum(axis=0).tolist()
    assert result.moved_bytes == sizes[3]
    assert len(set(old_layout.shards) & set(result.layout.shards)) >= 6
    assert stored_rows(spark, result.layout) == stored_rows(spark, old_layout)

    rerun_result = reshard(spark, result.layout, sizes, str(tmp_path / "again"))
    assert rerun_result.layout == result.layout and not (tmp_path / "again").exists()


def test_removing_shard_rewrites_only_its_data(spark, old_layout, tmp_path):
    result = reshard(spark, old_layout, [0.6, 0.4], str(tmp_path / "new"))
    sizes = get_shard_sizes(spark, result.layout)
    assert sizes[0] / sum(sizes) == pytest.approx(0.6, abs=0.005)
    assert result.moved_bytes == get_shard_sizes(spark, old_layout)[2]
    assert all(
        result.layout.shards.get(file, 2) == shard
        for file, shard in old_layout.shards.items()
    )
    assert stored_rows(spark, result.layout) == stored_rows(spark, old_layout)


def test_hot_key_is_split_across_shards(spark, tmp_path):
    rows = [
        (doc_id, f"text {doc_id if doc_id % 3 else 0:05}") for doc_id in range(9_000)
    ]
    create_documents_df(spark, rows, partitions=1).write.parquet(str(tmp_path / "old"))
    result = reshard(
        spark,
        ShardLayout.of_folder(spark, str(tmp_path / "old")),
        [1] * 8,
        str(tmp_path / "new"),
    )
    assert get_shard_sizes(spark, result.layout) == pytest.approx(
        [9_000 * 11 / 8] * 8, rel=0.01
    )


def test_handles_empty_table_and_rejects_invalid_capacities(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "old"))
    layout = ShardLayout.of_folder(spark, str(tmp_path / "old"))
    assert (
        get_shard_sizes(
            spark, reshard(spark, layout, [1, 1], str(tmp_path / "new")).layout
        )
        == []
    )
    with pytest.raises(ValueError, match="capacities"):
        reshard(spark, layout, [0, 0], str(tmp_path / "new"))


def test_query_produces_eight_balanced_shards_with_contiguous_slots(
    spark, small_export
):
    shards_pdf = queries.balanced_shards(spark, small_export).toPandas()
    assert sorted(shards_pdf["doc_id"]) == sorted(
        queries.read_table(spark, small_export, "documents").toPandas()["doc_id"]
    )
    sizes = shards_pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(8)) and sizes.max() < 1.02 * sizes.min()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards_pdf.groupby("shard")["slot"]
    )
    assert shards_pdf.groupby("text_crc32")["shard"].nunique().max() == 1
