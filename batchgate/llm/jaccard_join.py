"""Exact Jaccard self-join of word shingle sets using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (VLDB 2021).

1. Identical sets are deduplicated, and sets that provably have no match are pruned.
2. The rest are partitioned by MinHash into groups of bounded size, each with its token union.
3. The token-group matrix identifies the groups that contain one of a set's rarest tokens.
4. The set is routed to those groups as a query. Its overlap with the union bounds its similarity to
   every member, and members are compared only if the group passes this bound.
5. The largest of those groups are queried first, and the others only where components still differ
   and the set sizes allow a match.

Grouping affects only performance. Candidates are never capped, and pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.arrays import to_list_array
from batchgate.llm.linking import merge_edge_reports
from batchgate.llm.set_groups import GROUP_TYPE, PROBE_FIELDS, SetGroup
from batchgate.llm.shingles import (
    count_shared_shingles,
    profile_sets,
    hash_sets,
    build_shingle_sets,
)
from batchgate.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    map_rows,
    iter_text_slices,
)
from batchgate.operators.sieve import split_by_bitmap_filter
from batchgate.operators.skew import skew_join, get_row_identity_columns
from batchgate.storage.scratch import materialize

GROUP_SHINGLES = 1 << 18
GROUP_MEMBERS = 256

_SET = ["set_key", "n_shingles"]


def _assign_groups(
    distinct_sets: DataFrame, shared_counts: DataFrame, percent: int
) -> DataFrame:
    """Assign a ``group`` to each distinct set that may have a match. Large buckets are split by hash."""
    n_unshared = F.col("n_screened") - F.coalesce("n_shared", F.lit(0))
    candidates = materialize(
        distinct_sets.join(shared_counts, "set_key", "left")
        .filter(100 * n_unshared <= (100 - percent) * F.col("n_shingles"))
        .select(
            *_SET, "node", "copies", F.coalesce("anchor", "set_key").alias("family")
        )
    )
    load = F.greatest(F.col("n_shingles") / GROUP_SHINGLES, F.lit(1 / GROUP_MEMBERS))
    large_buckets = (
        candidates.groupBy("family")
        .agg(F.ceil(F.sum(load)).alias("pieces"))
        .filter("pieces > 1")
    )
    group_id = F.xxhash64("family", F.pmod(F.xxhash64(*_SET), "pieces")).alias("group")
    with_split_counts = skew_join(
        candidates, materialize(large_buckets), ["family"], "left", spread_by=_SET
    )
    return with_split_counts.select(
        F.col("node").alias("doc_id"), "set_key", "copies", group_id
    )


def _build_groups(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    def extract_sets(batches: Batches) -> Batches:
        # Several rows may share a member's id. Each task emits only one whose set hash matches the member's.
        seen_keys: set[int] = set()
        for batch in iter_text_slices(batches):
            shingles, sizes = build_shingle_sets(batch["text"], width)
            key_pairs = zip(
                batch["set_key"].to_pylist(), hash_sets(shingles, sizes).tolist()
            )
            new_rows = {
                key: row
                for row, (key, actual) in enumerate(key_pairs)
                if key == actual and key not in seen_keys
            }
            seen_keys.update(new_rows)
            sets = batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingles, sizes)
            )
            yield sets.take(pa.array(new_rows.values(), pa.int64()))

    def build_group(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.unique(rows["set_key"].to_numpy(), return_index=True)[1])
        sets = rows["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        group = SetGroup.of(
            rows["doc_id"].to_numpy(),
            rows["copies"].to_numpy(),
            sizes,
            sets.flatten().to_numpy(),
        )
        return pa.table({"group": rows["group"][:1], "sets": [vars(group)]})

    candidate_docs, _ = split_by_bitmap_filter(documents, members, "doc_id")
    schema = "doc_id long, set_key long, copies long, group long, shingles array<long>"
    sets = map_batches(candidate_docs.join(members, "doc_id"), extract_sets, schema)
    return materialize(
        map_groups(sets, ["group"], build_group, f"group long, sets {GROUP_TYPE}")
    )


def _with_probes(groups: DataFrame, percent: int) -> DataFrame:
    """Return groups in which a member's rarest tokens occur in another group, with those probe tokens."""
    matrix = groups.select("group", F.explode("sets.tokens").alias("token"))
    frequencies = materialize(matrix.groupBy("token").count().filter("count > 1"))
    shared_tokens = (
        matrix.join(frequencies, "token")
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "count")))
    )

    def build_probes(
        group_id: pa.Int64Scalar, sets: pa.StructScalar, token_counts: pa.ListScalar
    ) -> dict | None:
        group = SetGroup.from_arrow(sets)
        tokens, counts = (field.to_numpy() for field in token_counts.values.flatten())
        frequencies = np.ones(len(group.tokens), np.int64)
        frequencies[np.searchsorted(group.tokens, tokens)] = counts
        probes = group.probes(frequencies, np.zeros_like(group.nodes), percent)
        if not len(probes["token"]):
            return None
        return {
            "group": group_id,
            "sets": vars(group),
            "frequencies": frequencies,
            **probes,
        }

    schema = f"group long, sets {GROUP_TYPE}, frequencies array<long>, token array<long>, lanes array<long>"
    return materialize(
        map_rows(groups.join(shared_tokens, "group"), build_probes, schema)
    )


def _explode_probes(probe_groups: DataFrame) -> DataFrame:
    """Explode each ``group`` into probe ``token`` and ``lanes`` rows. ``standing`` orders groups by size."""
    return probe_groups.selectExpr(
        "group",
        "struct(size(sets.nodes), group) AS standing",
        "inline(arrays_zip(token, lanes))",
    )


def _build_all_pairs_routes(probes: DataFrame) -> DataFrame:
    """Route the smaller group to the larger for every pair of groups that share a probe token."""
    targets = probes.selectExpr(
        "token", "group AS target", "standing AS target_standing"
    )
    return probes.join(targets, "token").filter("standing < target_standing")


def _build_hub_routes(probes: DataFrame) -> DataFrame:
    """Route each group to the hub of each of its probe tokens: the largest group probing with that token."""
    hubs = probes.groupBy("token").agg(F.max("standing")["group"].alias("target"))
    return skew_join(probes, hubs, ["token"], spread_by=["group"]).filter(
        "group <> target"
    )


def _probes_by_component(
    probe_groups: DataFrame, node_components: DataFrame, percent: int
) -> DataFrame:
    """Return the ``SetGroup.probes`` entries of each ``group``, using the components found so far."""
    members = probe_groups.selectExpr(
        "group", "posexplode(sets.nodes) AS (member, node)"
    )
    member_label = F.struct(
        "member", F.coalesce("component", "node").alias("component")
    )
    labels = (
        members.join(node_components, "node", "left")
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(member_label))["component"].alias("components")
        )
    )

    def build_probes(
        group_id: pa.Int64Scalar,
        sets: pa.StructScalar,
        frequencies: pa.ListScalar,
        components: pa.ListScalar,
    ) -> dict:
        probe_args = frequencies.values.to_numpy(), components.values.to_numpy()
        return {
            "group": group_id,
            **SetGroup.from_arrow(sets).probes(*probe_args, percent),
        }

    schema = ", ".join(
        ["group long", *(f"{name} array<long>" for name in PROBE_FIELDS)]
    )
    probe_arrays = map_rows(
        probe_groups.select("group", "sets", "frequencies").join(labels, "group"),
        build_probes,
        schema,
    )
    return materialize(
        probe_arrays.select("group", F.inline(F.arrays_zip(*PROBE_FIELDS)))
    )


def _find_unresolved_cells(probes: DataFrame) -> DataFrame:
    """Return the matrix cells, by group (row) and token (``column``), that could still merge components.

    Tokens confined to one component are pruned, as are probes with no size-compatible probe on the same
    token. Tokens with the same groups and components, such as those of a shared passage, collapse into
    one column. For each token, the component with the most members sends no queries (``asks`` is false):
    any edge it is still missing is found from the other endpoint.
    """
    sole_component = F.expr(
        "if(min(component) = max(component), min(component), NULL) AS sole"
    )
    token_stats = probes.groupBy("token").agg(
        sole_component,
        F.expr("min(struct(-members, component)).component AS widest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.bit_xor(F.xxhash64("group", "component")).alias("column"),
    )
    return materialize(
        skew_join(
            probes,
            materialize(token_stats.filter("sole IS NULL")),
            ["token"],
            spread_by=["group", "component"],
        )
        .filter("size <= greatest_reach AND least_size <= reach")
        .groupBy("column", "group", F.expr("component <> widest AS asks"))
        .agg(
            sole_component,
            F.bit_or("lanes").alias("lanes"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
    )


def _remaining_routes(cells: DataFrame) -> DataFrame:
    """Route each querying cell to size-compatible cells in its column, in one direction if both query."""
    return (
        cells.alias("own")
        .join(cells.alias("other"), "column")
        .filter(
            "own.asks AND if(other.asks, own.group < other.group, own.group <> other.group)"
        )
        .filter(
            "own.size <= other.reach AND other.size <= own.reach AND (own.sole = other.sole) IS NOT TRUE"
        )
        .selectExpr("own.group", "own.lanes", "other.group AS target")
    )


def _route_queries(
    routes: DataFrame, probe_groups: DataFrame, percent: int
) -> DataFrame:
    """Query each ``target`` with the sets in the ``lanes`` of ``group``, in one batch per pair of groups."""

    def pack_queries(
        target: pa.Int64Scalar, lanes: pa.Int64Scalar, sets: pa.StructScalar
    ) -> dict:
        group = SetGroup.from_arrow(sets)
        return {
            "group": target,
            "queries": vars(group.subset(group.lanes & lanes.as_py() != 0)),
        }

    def match_queries(sets: pa.StructScalar, queries: pa.StructScalar) -> dict | None:
        return SetGroup.from_arrow(sets).links_from(
            SetGroup.from_arrow(queries), percent
        )

    group_sets = probe_groups.select("group", "sets")
    outgoing = (
        routes.groupBy("group", "target")
        .agg(F.bit_or("lanes").alias("lanes"))
        .join(group_sets, "group")
    )
    query_batches = map_rows(
        outgoing.select("target", "lanes", "sets"),
        pack_queries,
        f"group long, queries {GROUP_TYPE}",
    )
    return _build_edge_reports(
        query_batches.join(group_sets, "group").select("sets", "queries"), match_queries
    )


def _build_edge_reports(
    blocks: DataFrame, compare: Callable[..., dict | None]
) -> DataFrame:
    report_arrays = map_rows(
        blocks, compare, "node array<long>, root array<long>, links array<long>"
    )
    return report_arrays.selectExpr("inline(arrays_zip(node, root, links))")


def _find_group_edges(groups: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Find edges within and across groups and aggregate them with ``merge_edge_reports``.

    Without ``count_links``, ``links`` only indicates that a node has edges and is not an exact count.
    """
    multi_member = groups.filter("size(sets.nodes) > 1").select("sets")
    local_reports = _build_edge_reports(
        multi_member, lambda sets: SetGroup.from_arrow(sets).links_within(percent)
    )
    probe_groups = _with_probes(groups, percent)
    if count_links:
        return merge_edge_reports(
            local_reports.union(
                _route_queries(
                    _build_all_pairs_routes(_explode_probes(probe_groups)),
                    probe_groups,
                    percent,
                )
            )
        )
    hub_routes = _build_hub_routes(_explode_probes(probe_groups))
    node_components = materialize(
        merge_edge_reports(
            local_reports.union(_route_queries(hub_routes, probe_groups, percent))
        )
    )
    cells = _find_unresolved_cells(
        _probes_by_component(probe_groups, node_components, percent)
    )
    if cells.isEmpty():
        return node_components
    remaining_reports = materialize(
        _route_queries(_remaining_routes(cells), probe_groups, percent)
    )
    if remaining_reports.isEmpty():
        return node_components
    return merge_edge_reports(
        remaining_reports.union(node_components.select("node", "component", "links"))
    )


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``is_linked`` for each row. With
    ``count_links``, ``n_links`` replaces ``is_linked``.

    Two rows are linked when their sets of ``width``-word shingles, after ASCII lowercasing, have a
    Jaccard similarity of at least ``percent``. A component is identified by its minimum ``doc_id``.
    Duplicate rows are linked to each other; rows with no words or a null id are never linked. Different
    texts with the same id share their component and link count.

    Components are exact in both modes. ``count_links`` must compare every pair of groups in a cluster
    of near-duplicates, which is not needed for components alone.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive and the similarity from 1 to 100 percent"
        )
    documents = select_id_and_text(documents)
    profiles = materialize(profile_sets(documents, width, percent))
    distinct_sets = (
        profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy(*_SET, "n_screened")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    shared_counts = count_shared_shingles(
        documents, width, percent, profiles.agg(F.sum("n_screened")).first()[0] or 0
    )
    groups = _build_groups(
        documents, _assign_groups(distinct_sets, shared_counts, percent), width
    )

    clusters = distinct_sets.join(
        _find_group_edges(groups, percent, count_links), "node", "left"
    ).selectExpr(
        *_SET,
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    joined = skew_join(
        profiles,
        clusters.filter("links > 0"),
        _SET,
        "left",
        spread_by=get_row_identity_columns(profiles),
    )
    link_count_sql = "nvl2(doc_id, coalesce(links, 0), 0)"
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl2(doc_id, coalesce(component, doc_id), NULL) AS component_id",
        (
            f"{link_count_sql} AS n_links"
            if count_links
            else f"{link_count_sql} > 0 AS is_linked"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component, the one with the minimum ``doc_id``, preserving all columns.

    Unlinked rows are always kept. Retained texts are not shuffled, except for bitmap filter false
    positives and rows with duplicate ids.
    """
    ids_to_dedupe = materialize(
        cluster_by_jaccard(documents, width, percent)
        .filter("is_linked")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.expr("doc_id = component_id")).alias("keeps_one"),
        )
        .filter("rows > 1 OR NOT keeps_one")
    )
    candidate_docs, unmatched_docs = split_by_bitmap_filter(
        documents, ids_to_dedupe, "doc_id"
    )
    retained_docs = unmatched_docs.unionByName(
        candidate_docs.join(ids_to_dedupe, "doc_id", "left_anti")
    )
    duplicate_roots = ids_to_dedupe.filter("keeps_one")
    if duplicate_roots.isEmpty():
        return retained_docs
    return retained_docs.unionByName(
        candidate_docs.join(duplicate_roots, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )
