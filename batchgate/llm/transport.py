"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost integer flow matrix from supplies (rows) to capacities (columns)."""
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"Capacities of {capacities.sum()} cannot hold {supplies.sum()}"
        )
    flows = np.zeros(costs.shape, np.int64)
    remaining_supply = supplies.astype(np.int64)
    remaining_capacity = capacities.astype(np.int64)
    while remaining_supply.any():
        rows, columns = _find_augmenting_path(
            flows, costs, remaining_supply > 0, remaining_capacity > 0
        )
        path_flow = min(
            [
                remaining_supply[rows[-1]],
                remaining_capacity[columns[0]],
                *flows[rows[:-1], columns[1:]],
            ]
        )
        flows[rows, columns] += path_flow
        flows[rows[:-1], columns[1:]] -= path_flow
        remaining_supply[rows[-1]] -= path_flow
        remaining_capacity[columns[0]] -= path_flow
    return flows


def _find_augmenting_path(
    flows: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual network and return the shortest path, last column first."""
    row_dist = np.where(has_supply, 0.0, np.inf)
    column_dist = np.full(len(has_capacity), np.inf)
    row_parent = np.full(len(has_supply), -1)
    column_parent = np.full(len(has_capacity), -1)
    while True:
        forward_dist = row_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < column_dist
        column_dist[improved] = forward_dist.min(axis=0)[improved]
        column_parent[improved] = forward_dist.argmin(axis=0)[improved]
        reverse_dist = np.where(flows > 0, column_dist - costs, np.inf)
        improved = reverse_dist.min(axis=1) < row_dist
        if not improved.any():
            break
        row_dist[improved], row_parent[improved] = (
            reverse_dist.min(axis=1)[improved],
            reverse_dist.argmin(axis=1)[improved],
        )

    rows, columns = [], []
    column = np.where(has_capacity, column_dist, np.inf).argmin()
    while column >= 0:
        columns.append(column)
        rows.append(column_parent[column])
        column = row_parent[rows[-1]]
    return np.array(rows), np.array(columns)
