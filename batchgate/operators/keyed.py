"""Key-based deduplication, filtering and join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.functions.tuning import prepend_hash_key
from batchgate.operators.sieve import split_by_bitmap_filter
from batchgate.operators.skew import (
    is_broadcastable,
    skew_join,
    get_row_identity_columns,
)
from batchgate.storage.scratch import materialize


def collect_distinct_dates(
    df: DataFrame, column: Column | str = "batch_date"
) -> list[date]:
    """Collect a column's distinct dates in ascending order. Size is bounded by date range, not row count."""
    return sorted(df.agg(F.collect_set(column)).collect()[0][0])


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle. Ties are broken by the remaining columns, making the result
    deterministic. If a key is a numeric id, list it first: it sorts fastest.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    group_keys = (
        keys if dict(df.dtypes)[keys[0]] == "bigint" else prepend_hash_key(*keys)
    )
    latest = df.groupBy(*group_keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("newest")
    )
    return latest.select(
        *[name if name in keys else f"newest.{name}" for name in df.columns]
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``, preserving duplicates."""
    excluded_keys = other_df.select(*keys)
    if not is_broadcastable(excluded_keys):
        excluded_keys = excluded_keys.distinct()
    return skew_join(
        df, excluded_keys, keys, "left_anti", spread_by=get_row_identity_columns(df)
    ).select(*df.columns)


def split_by_key_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may occur in ``other_df`` and the rest."""
    dtypes = dict(df.dtypes)
    # Cast before hashing: equal values of different types have different hashes.
    cast_keys_sql = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in keys)
    return split_by_bitmap_filter(df, other_df, f"xxhash64({cast_keys_sql})")


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str], flagged: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and all rows of possibly duplicated keys.

    Keys with a ``flagged`` row are treated as possible duplicates. Only key hashes are shuffled to find
    the candidates, so expensive exact processing can be limited to them; a hash collision only adds a
    false positive.
    """
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    key_flags = hashed.groupBy("_key").agg(
        ((F.count("*") > 1) | F.bool_or(F.lit(flagged))).alias("suspect")
    )
    candidate_keys = materialize(key_flags.filter("suspect").select("_key"))
    unique_rows, possible_duplicates = (
        skew_join(
            hashed,
            candidate_keys,
            ["_key"],
            how,
            spread_by=get_row_identity_columns(df),
        ).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, possible_duplicates


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest change for its key loaded on or before the row's batch date.

    Latest means greatest ``change_id``, so a late-arriving change loaded after a newer one never
    takes effect. The result also has ``known_from``, the first date on which the key was loaded.
    A left join keeps the rows whose key was loaded later or never; their attributes are null.

    Changes are first deduplicated to one version per key and date, so both the window size and the
    join fan-out are bounded by the number of dates.
    """
    attributes = [
        name for name in changes.columns if name not in (key, "batch_date", "change_id")
    ]
    history_window = Window.partitionBy(key).orderBy("batch_date")
    daily_changes = get_latest_records(
        changes.filter(F.col(key).isNotNull()), [key, "batch_date"], ["change_id"]
    )
    versions = (
        daily_changes.withColumn("newest", F.max("change_id").over(history_window))
        .filter("change_id = newest")
        .select(
            key,
            *attributes,
            F.min("batch_date").over(history_window).alias("known_from"),
            F.col("batch_date").alias("valid_from"),
            F.lead("batch_date").over(history_window).alias("valid_to"),
        )
    )
    joined = skew_join(df, versions, [key], how, spread_by=spread_by, sized_by=sized_by)
    joined = joined.filter("valid_to IS NULL OR batch_date < valid_to")
    is_effective = F.expr("valid_from <= batch_date")
    if how == "inner":
        joined = joined.filter(is_effective)
    else:
        joined = joined.filter(is_effective | F.expr("valid_from <=> known_from"))
        joined = joined.withColumns(
            {name: F.when(is_effective, F.col(name)) for name in attributes}
        )
    return joined.drop("valid_from", "valid_to")
