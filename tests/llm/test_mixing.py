"""Tests for source mixing: targets, apportionment and block selection."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from batchgate.llm import queries
from batchgate.llm.mixing import (
    allocate_capped_shares,
    compute_document_sizes,
    plan_mix,
    resample_documents,
    apportion_sainte_lague,
    select_blocks,
    collect_source_sizes,
)
from batchgate.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, tokenize_words


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["hot", "Z", "é", None], [8, 1, 2, 1], k=300)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 120)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 400)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (None, "no id", "hot"),
        (500, None, "void"),
        (501, prose(rng, 20_000), "hot"),
    ]


def test_apportionment_matches_sequential_sainte_lague():
    rng = random.Random(1)
    for _ in range(200):
        votes, limits = (
            [rng.randrange(upper_bound) for _ in range(5)] for upper_bound in (12, 30)
        )
        total_seats, seats = rng.randrange(90), [0] * 5
        for _ in range(total_seats):
            if eligible := [
                party
                for party in range(5)
                if votes[party] and seats[party] < limits[party]
            ]:
                seats[
                    max(
                        eligible,
                        key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                    )
                ] += 1
        assert (
            apportion_sainte_lague(
                np.array(votes, float), total_seats, np.array(limits)
            ).tolist()
            == seats
        )


def test_apportionment_scales_to_large_totals():
    seats = apportion_sainte_lague(
        np.array([5.0, 2, 1]), 8 * 10**12, np.full(3, 10**15)
    )
    assert seats.tolist() == [5 * 10**12, 2 * 10**12, 10**12]


def test_excess_over_caps_is_fully_redistributed():
    shares = allocate_capped_shares(
        100, np.array([5.0, 2, 1, 1, 0]), np.array([10, 40, 99, 99, 99])
    )
    assert shares.tolist() == [10, 40, 25, 25, 0]


@pytest.mark.parametrize("large", [False, True])
def test_selection_fills_shard_quotas_without_replacement_per_epoch(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_mixed_rows()
    doc_sizes_df = compute_document_sizes(create_documents_df(spark, rows))
    source_sizes = collect_source_sizes(doc_sizes_df)
    assert list(source_sizes) == ["Z", "hot", "odd", "void", "é", None]
    plan = plan_mix(
        source_sizes, {"Z": 9, "hot": 3, "é": 1, "void": 1, None: 1}, 25_000, shards=5
    )
    selection = select_blocks(doc_sizes_df, plan).collect()
    assert Counter((row.doc_id, row.size) for row in selection) == Counter(
        (doc_id, len(tokenize_words(text))) for doc_id, text, _ in rows
    )

    word_counts = np.zeros_like(plan.quotas)
    for row in selection:
        positions = [
            (piece.epoch, piece.first_word + offset)
            for piece in row.pieces
            for offset in range(piece.words)
        ]
        assert len(set(positions)) == row.taken and all(
            epoch < 2 and 0 <= word_index < row.size for epoch, word_index in positions
        )
        for piece in row.pieces:
            word_counts[plan.sources.index(row.source), piece.shard] += piece.words
    assert (-(-word_counts // plan.block_words) == plan.quotas).all()
    assert np.ptp(plan.quotas.sum(axis=0)) <= 1
    assert word_counts.sum(axis=1) == pytest.approx(plan.targets, abs=plan.block_words)
    assert (
        plan.targets.sum() == pytest.approx(25_000)
        and plan.targets[0] == 2 * source_sizes["Z"]
    )


def test_selection_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_selection(rows: list[tuple], partitions: int, seed: int) -> Counter:
        doc_sizes_df = compute_document_sizes(
            create_documents_df(spark, rows, partitions)
        )
        plan = plan_mix(collect_source_sizes(doc_sizes_df), {"hot": 1, "é": 1}, 3_000)
        return Counter(
            select_blocks(doc_sizes_df, plan, seed).select("doc_id", "taken").collect()
        )

    rows = make_mixed_rows()
    assert (
        collect_selection(rows, 2, seed=1)
        == collect_selection(rows[::-1], 5, seed=1)
        != collect_selection(rows, 2, seed=2)
    )


def test_resampled_document_counts_match_selection(spark):
    documents_df = create_documents_df(spark, make_mixed_rows())
    selection_df = queries.select_weighted_mix(documents_df)
    resampled_df = resample_documents(documents_df, selection_df)
    assert resampled_df.columns == documents_df.columns
    expected = Counter()
    for row in selection_df.where("size > 0").collect():
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected


@pytest.mark.parametrize("words", [2_000, 20_000, 70_000])
def test_resampling_respects_seed_and_word_budget_without_shuffle(
    spark, as_if_large, capsys, words
):
    documents_df = materialize(
        create_documents_df(spark, make_mixed_rows()).selectExpr(
            "*", "0 AS cut", "0 AS seed"
        )
    )
    doc_sizes_df = compute_document_sizes(documents_df)
    plan = plan_mix(
        collect_source_sizes(doc_sizes_df),
        {"hot": 5, "é": 1, None: 1},
        words,
        max_epochs=3,
    )
    selection_df = materialize(select_blocks(doc_sizes_df, plan, seed=7))
    expected = Counter()
    for row in selection_df.where("size > 0").collect():
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    resampled_df = resample_documents(documents_df, selection_df)
    assert Counter(row.doc_id for row in resampled_df.collect()) == expected
    resampled_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    documents_df = create_documents_df(spark, rows)
    selection_df = queries.select_weighted_mix(documents_df)
    assert [(row.target, row.taken) for row in selection_df.collect()] == [
        (0, 0)
    ] * len(rows)
    assert resample_documents(documents_df, selection_df).isEmpty()


def test_query_meets_source_targets(spark, medium_export):
    mix_pdf = queries.source_mix(spark, medium_export).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        source_stats["size"].equals(source_stats["source_size"])
        and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (source_stats["taken"] - source_stats["target"]).abs().max() <= 32
