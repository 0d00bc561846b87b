"""Tests for the algebraic properties of the multiset hash."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchgate.llm.fingerprints import (
    subtract_fingerprints,
    fingerprint,
    fingerprint_documents,
    add_fingerprints,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose

PARAGRAPHS = [f"Paragraph {number}, länger." for number in range(200)]


def of(paragraphs: list[str]):
    return fingerprint(F.lit("\n".join(paragraphs)))


def test_hash_lanes_are_sums_of_sha512_words(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (None, "no id"),
        (50, prose(random.Random(0), 100_000)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        digests = [
            hashlib.sha512(line.encode()).digest()
            for line in (text or "").split("\n")
            if line
        ]
        vectors = [struct.unpack(">16I", digest) for digest in [bytes(64), *digests]]
        expected[doc_id, *(sum(lane) % 2**32 for lane in zip(*vectors))] += 1
    actual = fingerprint_documents(create_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, *row.fingerprint[:16]) for row in actual) == expected
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_fingerprint_ignores_order_but_detects_duplicates_and_edits(spark):
    variants = [
        PARAGRAPHS,
        ["", *PARAGRAPHS[::-1]],
        PARAGRAPHS + PARAGRAPHS[:1],
        ["paragraph 0, länger.", *PARAGRAPHS[1:]],
    ]
    original, reordered, duplicated, edited = (
        spark.range(1)
        .select(*[to_hex(of(paragraphs)) for paragraphs in variants])
        .first()
    )
    assert original == reordered and len({original, duplicated, edited}) == 3
    assert len(original) == 640 and bytes.fromhex(original)


def test_fingerprint_supports_incremental_inserts_and_deletes(spark):
    full = of(PARAGRAPHS)
    prefix = of(PARAGRAPHS[:70])
    suffix = of(PARAGRAPHS[70:])
    checks = [
        add_fingerprints(prefix, suffix) == full,
        subtract_fingerprints(full, prefix) == suffix,
        subtract_fingerprints(full, full) == of([]),
    ]
    assert all(spark.range(1).select(*checks).first())


def test_similarity_approximates_paragraph_overlap(spark):
    similarities = [
        fingerprint_similarity(
            of(PARAGRAPHS[:100]), of(PARAGRAPHS[offset : offset + 100])
        )
        for offset in (0, 10, 50, 100)
    ]
    identical, *shifted, both_empty, one_empty = (
        spark.range(1)
        .select(
            *similarities,
            fingerprint_similarity(of([]), of([])),
            fingerprint_similarity(of([]), of(["a"])),
        )
        .first()
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert shifted == pytest.approx([0.9, 0.5, 0], abs=0.2)
