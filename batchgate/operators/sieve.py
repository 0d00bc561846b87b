"""Prefilter rows by key with a broadcast bitmap to avoid shuffling the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap. Caps the broadcast size regardless of the input.
BITMAP_WORDS = 1 << 20


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be in ``keys_df`` and rows where it definitely is not.

    The keys are hashed into a bitmap that is broadcast to every scan task. The possible matches still
    need an exact join, and false positives increase as the key count reaches the tens of millions.
    """
    word_col = get_unique_column_name(df, "word")
    bits_col = get_unique_column_name(df, "bits")
    hash_sql = f"xxhash64(CAST({key} AS BIGINT))"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 6), {BITMAP_WORDS})")
    bitmask = F.expr(f"shiftleft(1L, CAST({hash_sql} & 63 AS INT))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    might_match = F.coalesce(F.col(bits_col).bitwiseAND(bitmask) != 0, F.lit(False))
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)
