"""Compute edge counts and connected components from verified pairs without emitting a row per pair.

Each task reports every endpoint once: its ``node``, the minimum node it is connected to within that
task (``root``), and its edge count (``links``). A clique of n duplicates therefore produces n rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.tasks import map_groups
from batchgate.operators.components import connected_components
from batchgate.storage.scratch import materialize

REPORT_SCHEMA = "node long, root long, links long"
EDGES_PER_BLOCK = 1 << 20


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def build_edge_report(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Summarize edges between positions in ``ids``. An edge counts once per copy of its other endpoint."""
    n_nodes = len(ids)
    labels = _label_components(n_nodes, left, right)
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    degrees = np.bincount(left, copies[right], n_nodes) + np.bincount(
        right, copies[left], n_nodes
    )
    has_edges = degrees > 0
    return {
        "node": ids[has_edges],
        "root": roots[labels[has_edges]],
        "links": degrees[has_edges].astype(np.int64),
    }


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    ids, positions = np.unique(endpoints, return_inverse=True)
    return pa.table(
        {
            "node": ids,
            "neighbor": ids[_label_components(len(ids), *np.split(positions, 2))],
        }
    )


def merge_edge_reports(reports: DataFrame) -> DataFrame:
    """Return each reported ``node`` with its total ``links`` and the minimum node of its ``component``.

    Bounded blocks of edges are first contracted to star graphs, which avoids most global iterations.
    """
    reports = materialize(
        reports.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    n_blocks = max(1, math.ceil(reports.count() / EDGES_PER_BLOCK))
    partitioned = reports.select(
        "node", "root", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).alias("block")
    )
    star_edges = materialize(
        map_groups(partitioned, ["block"], _contract_edges, "node long, neighbor long")
    )
    degrees = reports.groupBy("node").agg(F.sum("links").alias("links"))
    return degrees.join(connected_components(star_edges), "node")
