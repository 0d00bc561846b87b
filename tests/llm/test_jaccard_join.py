"""Tests for the Jaccard shingle join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from batchgate.llm import jaccard_join, linking, queries, set_groups, shingles
from batchgate.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from batchgate.llm.set_groups import SetGroup
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    label_connected_components,
    prose,
    tokenize_words,
)


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold_pct: int
) -> Counter:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize_words(text) for _, text in rows)
    ]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (100 + threshold_pct) * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    degrees = Counter(node for edge in edges for node in edge)
    labels = label_connected_components(
        [doc_id for doc_id, _ in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return Counter(
        (doc_id, len(shingle_sets[i]), labels[doc_id], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build edit chains, a large near-duplicate cluster, boilerplate-heavy texts and pairs at the threshold."""
    rng = random.Random(1)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
        return " ".join(words)

    cluster_text = prose(rng, 120)
    boilerplate = prose(rng, 90)
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 400),
        *[cluster_text] * 30,
    ]
    texts += [replace_random_words(cluster_text, rng.randint(1, 3)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    for _ in range(4):
        texts.append(prose(rng, 100))
        texts += [replace_random_words(texts[-1], 1)]
        for _ in range(12):
            texts.append(replace_random_words(texts[-1], 2))
    texts += [
        " ".join(f"n{i}" for i in range(num_words)) for num_words in (8, 9, 83, 84, 104)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [*rows, rows[20], rows[-1], (None, cluster_text), (None, None)]


def test_clusters_match_brute_force(spark):
    rows = make_edge_case_rows()
    actual = cluster_by_jaccard(
        create_documents_df(spark, rows), count_links=True
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(rows, 5, 80)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_small_groups_slices_and_blocks_preserve_all_links(
    spark, as_if_large, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 9)
    monkeypatch.setattr(shingles, "POSTING_BYTES", 3_000)
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 2_000)
    monkeypatch.setattr(linking, "EDGES_PER_BLOCK", 700)
    rows = make_edge_case_rows()
    documents_df = create_documents_df(spark, rows)
    expected = brute_force_jaccard_join(rows, width, percent)
    actual_with_counts = cluster_by_jaccard(
        documents_df, width, percent, count_links=True
    ).collect()
    assert Counter(map(tuple, actual_with_counts)) == expected
    actual = cluster_by_jaccard(documents_df, width, percent).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:3], row[3] > 0) for row in expected.elements()
    )


def test_group_is_pruned_unless_its_union_covers_the_query(monkeypatch):
    monkeypatch.setattr(set_groups, "MATRIX_CELLS", 9)

    def make_group(first_node: int, *sets: range) -> SetGroup:
        nodes = first_node + np.arange(len(sets))
        return SetGroup.of(
            nodes,
            np.ones_like(nodes),
            np.array(list(map(len, sets))),
            np.concatenate(sets),
        )

    group = make_group(1, range(10), range(10, 20))
    assert group.links_from(make_group(9, range(13, 23)), 80) is None
    assert group.links_from(make_group(9, range(5, 15)), 80)["node"].tolist() == []
    assert group.links_from(make_group(9, range(12, 20)), 80)["node"].tolist() == [2, 9]


def test_shared_boilerplate_below_threshold_skips_group_pairing(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 4)
    monkeypatch.setattr(
        jaccard_join,
        "_remaining_routes",
        lambda cells: pytest.fail("Groups were paired"),
    )
    boilerplate = " ".join(f"p{i}" for i in range(90))
    rows = [
        (doc_id, boilerplate + "".join(f" own{doc_id}x{i}" for i in range(15)))
        for doc_id in range(80)
    ]
    assert (
        cluster_by_jaccard(create_documents_df(spark, rows))
        .filter("is_linked")
        .isEmpty()
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(random.Random(2), 200)
    other_text = prose(random.Random(3), 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (5, text.upper().replace("Ä", "ä")),
        (8, other_text),
        (8, other_text),
    ]
    documents_df = create_documents_df(
        spark, [*rows, (9, "alone"), (10, ""), (11, None), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 8, 9, 10, 11, None]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_export):
    clusters_df = queries.near_duplicate_classes(spark, medium_export)
    assert_matches_sql(clusters_df, medium_export, queries.NEAR_DUPLICATE_CLASSES_SQL)
