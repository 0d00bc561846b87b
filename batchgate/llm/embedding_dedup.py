"""Near-duplicate detection for embeddings using sorted random-projection LSH (Charikar, STOC 2002).

1. Each pass sorts the vectors' sketches by a key of random-hyperplane bits. The shuffle partitions
   them into ranges (``stretch``) by key prefix, and each task sorts its range by the remaining bits.
2. Each sorted range is split into windows. A window is compared with itself, the next window, and any
   later rows with the same leading key bits, so dense buckets lose no edges. A range too large for
   one task is split into chunks, which are compared pairwise. A task's unit of work is a *tile*.
3. Embeddings are joined back only for pairs with close sketches, to compute exact cosine similarity.

Each pair is assigned to the first pass in which its leading bits match, so it is counted once. Incidental
pairs, which sort nearby but never match, are bounded per window and deduplicated by id across passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import to_list_array, run_start_mask
from batchgate.llm.linking import REPORT_SCHEMA, build_edge_report, merge_edge_reports
from batchgate.llm.projections import (
    NO_PASS,
    SKETCH_WORDS,
    LshPasses,
    hamming_distances,
    compute_sketches,
)
from batchgate.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_groups,
    slice_batch,
)
from batchgate.operators.sieve import split_by_bitmap_filter
from batchgate.operators.skew import skew_join
from batchgate.storage.scratch import materialize

# A range averages up to 2 ** RANGE_BITS windows and is split into chunks if it exceeds WINDOWS_PER_CHUNK.
RANGE_BITS = 2
WINDOWS_PER_CHUNK = 8

_TILE_KEY = ["dimensions", "sweep", "stretch", "low", "high"]


def _to_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _scale_vectors(embeddings: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to doubles, each scaled by a power of two so squaring cannot overflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _deduplicate_vectors(df: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``digest``.

    Each has the minimum id (``node``), ``copies``, ``embedding``, ``sketch`` and the join key ``vector``.
    """

    def add_sketches(batches: Batches) -> Batches:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            for dim in np.unique(dimensions):
                dim_batch = batch.filter(pa.array(dimensions == dim))
                for part in slice_batch(
                    dim_batch, dim_batch["dimensions"], SLICE_BYTES // 8
                ):
                    words = compute_sketches(
                        _scale_vectors(part["embedding"]), seed
                    ).ravel()
                    yield part.append_column(
                        "sketch", to_list_array(words, np.full(len(part), SKETCH_WORDS))
                    )

    distinct_df = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumns(
            {"vector": F.xxhash64("digest"), "dimensions": F.size("embedding")}
        )
    )
    return materialize(
        map_batches(
            distinct_df,
            add_sketches,
            f"{distinct_df.schema.toDDL()}, sketch array<long>",
        )
    )


def _assign_tiles(vectors: DataFrame, passes: LshPasses, window: int) -> DataFrame:
    """Replicate each ``sketch`` to its tiles. ``side`` is -1 or 1 in a cross-chunk tile and 0 otherwise."""
    masks = F.lit(passes.masks(max(0, passes.leading_bits - RANGE_BITS)).tolist())
    prefix_sql = ", ".join(
        f"sketch[{word}] & mask[{word}]" for word in range(SKETCH_WORDS)
    )
    partitioned = vectors.select(
        "*", F.posexplode(masks).alias("sweep", "mask")
    ).selectExpr(
        "dimensions", "sweep", f"xxhash64({prefix_sql}) AS stretch", "vector", "sketch"
    )
    range_key = ["dimensions", "sweep", "stretch"]
    chunk_counts = partitioned.groupBy(*range_key).agg(
        F.ceil(F.count("*") / (WINDOWS_PER_CHUNK * window)).alias("pieces")
    )
    return (
        skew_join(
            partitioned,
            materialize(chunk_counts.filter("pieces > 1")),
            range_key,
            "left",
            spread_by=["vector"],
        )
        .fillna({"pieces": 1})
        .selectExpr(
            "*",
            "pmod(vector, pieces) AS own",
            "explode(sequence(0, pieces - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .selectExpr(
            *_TILE_KEY, "CAST(sign(own - other) AS INT) AS side", "vector", "sketch"
        )
    )


def _iter_candidate_pairs(
    tile: pa.Table, passes: LshPasses, are_similar: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(left, right, is_incidental)`` for this pass's similar pairs, per window of a sorted tile."""
    pass_index = tile["sweep"][0].as_py()
    sketches = _to_matrix(tile["sketch"])
    windows = tile["window"].to_numpy()
    sides = tile["side"].to_numpy()
    prefixes = passes.keys(sketches, pass_index, passes.leading_bits)
    for start, end in pairwise([*np.flatnonzero(run_start_mask(windows)), len(tile)]):
        next_window_end = np.searchsorted(windows, windows[start] + 1, "right")
        bucket_end = np.searchsorted(prefixes, prefixes[end - 1], "right")
        queries = slice(start, end)
        targets = slice(start, max(next_window_end, bucket_end))
        left, right = np.nonzero(
            np.triu(are_similar(queries, targets), 1)
            & (sides[queries, None] == -sides[targets])
        )
        first_pass = passes.first_agreement(sketches[targets], left, right)
        should_emit = (first_pass == pass_index) | (first_pass == NO_PASS)
        yield start + left[should_emit], start + right[should_emit], first_pass[
            should_emit
        ] == NO_PASS


def _prefilter_tile(passes: LshPasses, window: int, tile: pa.Table) -> pa.Table:
    """Return the rows that may have a match in this tile, with sort position (``place``) and ``window``."""
    keys = passes.keys(_to_matrix(tile["sketch"]), tile["sweep"][0].as_py())
    positions = np.arange(len(tile))
    tile = tile.take(np.lexsort((tile["vector"].to_numpy(), keys)))
    tile = tile.append_column("place", [positions]).append_column(
        "window", [positions // window]
    )
    sketches = _to_matrix(tile["sketch"])
    is_candidate = np.zeros(len(tile), bool)

    def are_similar(queries: slice, targets: slice) -> np.ndarray:
        return (
            hamming_distances(sketches[queries], sketches[targets])
            <= passes.max_distance
        )

    for left, right, _ in _iter_candidate_pairs(tile, passes, are_similar):
        is_candidate[left] = is_candidate[right] = True
    return tile.filter(is_candidate)


def _verify_candidates(passes: LshPasses, threshold: float, tile: pa.Table) -> pa.Table:
    """Check exact cosine similarity within a prefiltered tile and return edge reports.

    A row with ``repeatable`` set is one endpoint of a single pair, which other passes may also report.
    """
    tile = tile.sort_by("place")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _scale_vectors(tile["embedding"])
    sq_norms = np.einsum("vd,vd->v", vectors, vectors)

    def are_similar(queries: slice, targets: slice) -> np.ndarray:
        return (
            vectors[queries]
            @ vectors[targets].T
            / np.sqrt(sq_norms[queries, None] * sq_norms[targets])
            >= threshold
        )

    def to_report_table(report: dict[str, np.ndarray], repeatable: bool) -> pa.Table:
        return pa.table(
            {**report, "repeatable": np.full(len(report["node"]), repeatable)}
        )

    reports = []
    for left, right, is_incidental in _iter_candidate_pairs(tile, passes, are_similar):
        reports.append(
            to_report_table(
                build_edge_report(
                    nodes, copies, left[~is_incidental], right[~is_incidental]
                ),
                False,
            )
        )
        endpoints = np.stack([left[is_incidental], right[is_incidental]])
        src = endpoints.ravel()
        dst = endpoints[::-1].ravel()
        reports.append(
            to_report_table(
                {"node": nodes[src], "root": nodes[dst], "links": copies[dst]}, True
            )
        )
    return pa.concat_tables(reports).combine_chunks()


def _find_similarity_edges(
    vectors: DataFrame, passes: LshPasses, threshold: float, window: int
) -> DataFrame:
    """Find edges between distinct vectors and aggregate them with ``merge_edge_reports``."""
    tiles = _assign_tiles(vectors, passes, window)
    candidate_schema = f"{tiles.schema.toDDL()}, place int, window int"
    candidates = materialize(
        map_groups(
            tiles, _TILE_KEY, partial(_prefilter_tile, passes, window), candidate_schema
        )
    )
    candidate_vectors, _ = split_by_bitmap_filter(
        vectors.select("vector", "node", "copies", "embedding"), candidates, "vector"
    )
    verify = partial(_verify_candidates, passes, threshold)
    output_schema = f"{REPORT_SCHEMA}, repeatable boolean"
    reports = materialize(
        map_groups(
            candidates.join(candidate_vectors, "vector"),
            _TILE_KEY,
            verify,
            output_schema,
        )
    )
    return merge_edge_reports(
        reports.filter("NOT repeatable").union(reports.filter("repeatable").distinct())
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is found to
    be at least ``threshold``. A pair at the threshold is found with probability ``recall``, closer pairs
    with higher probability, and identical vectors always. A component is identified by its minimum
    ``vec_id``, whose row is flagged as ``kept``. Rows with a null id, and vectors that are null, zero or
    contain a null or non-finite value, are never linked. Vectors of different dimensions are never
    linked to each other.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "The threshold must be in (0, 1], the recall in (0, 1) and the window positive"
        )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < CAST('Infinity' AS DOUBLE))"
    )
    digest = F.when(
        is_valid, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    )
    hashed = embeddings.select(F.col("vec_id").cast("long"), "embedding").withColumn(
        "digest", digest
    )
    vectors = _deduplicate_vectors(hashed, seed)
    passes = LshPasses.reaching(recall, threshold, vectors.count() / window, seed)
    clusters = vectors.join(
        _find_similarity_edges(vectors, passes, threshold, window), "node", "left"
    ).selectExpr(
        "digest",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    joined = skew_join(
        hashed.drop("embedding"),
        clusters.filter("links > 0"),
        ["digest"],
        "left",
        spread_by=["vec_id"],
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
