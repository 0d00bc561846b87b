"""Homomorphic multiset hashes of documents, using only built-in Spark SQL functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo powers of two (Bellare and Micciancio, Eurocrypt 1997). Fingerprints are therefore independent of
paragraph order, and a paragraph is inserted or deleted by adding or subtracting its vector.

The hash lanes hold 32 bits each and determine equality. In the sign lanes each paragraph contributes
1 or -1 modulo 2 ** 16, so their inner product estimates how many paragraphs two texts share.
The hash protects against accidental collisions, not adversarial ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.tuning import evaluate_once

HASH_LANES = 16
SIGN_LANES = 128

_MASKS = [(1 << 32) - 1] * HASH_LANES + [(1 << 16) - 1] * SIGN_LANES


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _paragraph_fingerprint(paragraph: Column) -> Column:
    def to_hash_lanes(digest: Column) -> Column:
        hex_chunks = (
            F.substring(digest, 1 + 8 * lane, 8) for lane in range(HASH_LANES)
        )
        return F.array(
            *[F.conv(chunk.cast("string"), 16, 10).cast("long") for chunk in hex_chunks]
        )

    def to_sign_lanes(bits: Column) -> Column:
        bit_masks = _long_array_literal([1 << bit for bit in range(63)] + [-1 << 63])
        return F.transform(
            bit_masks,
            lambda mask: F.when(bits.bitwiseAND(mask) == 0, F.expr("1L")).otherwise(-1),
        )

    signs = [
        evaluate_once(F.xxhash64(F.lit(seed), paragraph), to_sign_lanes)
        for seed in range(SIGN_LANES // 64)
    ]
    return F.concat(
        evaluate_once(F.sha2(paragraph, 512).cast("binary"), to_hash_lanes), *signs
    )


def _mask_lanes(lanes: Column) -> Column:
    return F.zip_with(
        lanes, _long_array_literal(_MASKS), lambda lane, mask: lane.bitwiseAND(mask)
    )


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Compute the fingerprint of a text's non-empty paragraphs, split on the ``separator`` regex.

    Every occurrence of a repeated paragraph counts. Null or empty text yields all zeros.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    return F.aggregate(
        paragraphs,
        _long_array_literal([0] * len(_MASKS)),
        lambda acc, paragraph: F.zip_with(
            acc, _paragraph_fingerprint(paragraph), lambda a, b: a + b
        ),
        _mask_lanes,
    )


def add_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after adding paragraphs whose fingerprint is ``delta``."""
    return _mask_lanes(F.zip_with(base, delta, lambda a, b: a + b))


def subtract_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Return the fingerprint ``base`` after removing paragraphs whose fingerprint is ``delta``."""
    return _mask_lanes(F.zip_with(base, delta, lambda a, b: a - b))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs two texts share, from 0 to 1, accurate to about 0.1.

    Equal fingerprints score 1. Each paragraph is weighted by the square of its occurrence count.
    """

    def decode_sign_lanes(lanes: Column | str) -> Column:
        return F.transform(
            F.slice(lanes, HASH_LANES + 1, SIGN_LANES),
            lambda lane: lane.bitwiseXOR(0x8000) - 0x8000,
        )

    def sum_array(terms: Column) -> Column:
        return F.aggregate(terms, F.expr("0L"), lambda a, b: a + b)

    sq_distance = sum_array(
        F.zip_with(
            decode_sign_lanes(left),
            decode_sign_lanes(right),
            lambda a, b: (a - b) * (a - b),
        )
    )
    sq_norm_sum = sum_array(
        F.zip_with(
            decode_sign_lanes(left),
            decode_sign_lanes(right),
            lambda a, b: a * a + b * b,
        )
    )
    return F.greatest(1 - sq_distance / F.greatest(sq_norm_sum, F.lit(1)), F.lit(0.0))


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    hex_lanes = F.transform(
        lanes,
        lambda lane, i: F.lpad(
            F.hex(lane), F.when(i < HASH_LANES, 8).otherwise(4), "0"
        ),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def fingerprint_documents(documents: DataFrame, separator: str = "\n") -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` for every row, including nulls and duplicates."""
    return documents.select(
        "doc_id", fingerprint("text", separator).alias("fingerprint")
    )
